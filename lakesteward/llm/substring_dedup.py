"""Removal of word sequences that occur anywhere else in the corpus.

Windows of ``window`` consecutive words are compared exactly. Each window belongs to the bucket of
its minimiser, the least hash among its short word sequences. Consecutive windows with the same
minimiser travel to that bucket as one packed string, where sorting the windows brings equal ones
together.

Scale: a minimiser that occurs once in the corpus can hold no repeated window, so its string
never travels. A minimiser of many documents is spread over several buckets of bounded size; what
each finds only once is matched between these buckets by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.repeats import covered, with_repeats
from lakesteward.llm.text import ROW_KEY, gram_hashes, keyed, minimisers, sliding, texts, word_hashes

# Strings that share a minimiser and are compared in one group; more are spread over buckets.
GROUP_SIZE = 4000


def _minima(text: bytes, window: int, gram: int) -> np.ndarray:
    """The minimiser of each window of a text."""
    return sliding(gram_hashes(word_hashes(text), gram), window - gram + 1)


def _pack(window: int, gram: int):
    """Cut out the packed string of each run of windows whose minimiser is repeated."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(c).to_pylist() for c in ROW_KEY)
            rows = {c: [] for c in (*ROW_KEY, "key", "salt", "start", "words")}
            for i, text in enumerate(texts(batch)):
                least = _minima(text, window, gram).view(np.int64)
                times = dict(zip(batch.column("key")[i].as_py(), batch.column("n")[i].as_py()))
                words = text.split()
                edges = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1], [True]))).tolist()
                for start, end in zip(edges, edges[1:]):
                    key = int(least[start])
                    if key in times:
                        for name, value in zip(rows, (ids[i], hashes[i], key,
                                                      (hashes[i] + start) % (times[key] // GROUP_SIZE + 1)
                                                      + (times[key] >= GROUP_SIZE), start,
                                                      b" ".join(words[start:end + window - 1]))):
                            rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [(c, pa.int64()) for c in (*ROW_KEY, "key", "salt")] + [("start", pa.int32()), ("words", pa.binary())]))
    return packed


def _count(window: int):
    """Find the windows that a bucket holds twice or more.

    Rows arrive sorted by bucket. A bucket with salt 0 has all strings of its minimiser. The
    others also report each different window by digest, to be matched with their sister buckets:
    with its place where it was found once, without where it is known to repeat.
    """
    schema = pa.schema([(c, pa.int64()) for c in ROW_KEY] + [("start", pa.int32()), ("end", pa.int32()),
                                                             ("digest", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for (_, salt), bucket in groupby(rows(batches), key=lambda row: row[2:4]):
            windows = []
            for row_id, row_hash, _, _, start, words in bucket:
                words = words.split()
                windows += [(b" ".join(words[i:i + window]), row_id, row_hash, start + i)
                            for i in range(len(words) - window + 1)]
            if len(windows) == 1 and not salt:
                continue
            windows.sort()
            places = []
            for text, same in groupby(windows, key=lambda w: w[0]):
                same = list(same)
                if len(same) > 1:
                    places += [w[1:] for w in same]
                if salt:
                    place = same[0][1:] if len(same) == 1 else (None, None, None)
                    out.append((*place, None if place[2] is None else place[2] + window, md5(text).digest()))
            places.sort()
            for row_id, row_hash, start in places:  # neighbouring windows join up
                last = out[-1] if out else None
                if last and last[4] is None and last[:2] == (row_id, row_hash) and last[2] <= start < last[3]:
                    out[-1] = (*last[:3], start + window, None)
                else:
                    out.append((row_id, row_hash, start, start + window, None))
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return counted


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, starts, ends in zip(texts(batch), batch.column("starts"), batch.column("ends")):
            words = text.split()
            n_words.append(len(words))
            if starts.is_valid:
                gone = covered(len(words), starts.as_py(), ends.as_py())
                words = [word for word, out in zip(words, gone.tolist()) if not out]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_windows(docs: DataFrame, window: int = 35, gram: int = 8) -> DataFrame:
    """Remove every word that lies in a window of words found anywhere else, same text included.

    Returns doc_id, n_words, n_removed and kept_text (the words left, joined by one blank), one
    row per document. Windows are judged on the input, so all copies of a passage go.

    A null text has no words. Texts shorter than a window stay whole. Repeated rows are copies of
    each other and lose all their windows. Null and repeated ids are kept as they are. An empty
    table gives an empty result; further columns are ignored.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must be between 1 and window")
    docs = keyed(docs)

    def keys(text: bytes) -> np.ndarray:
        grams = gram_hashes(word_hashes(text), gram)
        return grams[minimisers(grams, window - gram + 1)]

    packed = with_repeats(docs, keys, ["n"]).mapInArrow(
        _pack(window, gram), "_id long, _hash long, key long, salt long, start int, words binary")
    found = (packed.repartition("key", "salt").sortWithinPartitions("key", "salt")
             .mapInArrow(_count(window), "_id long, _hash long, start int, end int, digest binary"))
    # Places of one document, or of one window that several buckets of a minimiser report.
    own = F.col("digest").isNull()
    spans = (found.groupBy("digest", *(F.when(own, F.col(c)).alias(f"of{c}") for c in ROW_KEY))
             .agg(F.count("*").alias("n"), F.collect_list(F.struct(*ROW_KEY, "start", "end")).alias("places"))
             .filter(own | (F.col("n") > 1))
             .select(F.inline("places")).filter("start is not null")
             .groupBy(*ROW_KEY).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    # collect_list keeps both lists in the order of the rows it reads.
    return (docs.join(spans, ROW_KEY, "left").select("doc_id", "text", "starts", "ends")
            .mapInArrow(_remove, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept_text string"))
