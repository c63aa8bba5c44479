"""Sampling of documents that resemble a target collection, by importance resampling.

Both collections are described by hashed word sequences. What a document gains from a sequence is the
log ratio of its bucket's share in the target and in the corpus; the mean over the document is its weight.
Adding Gumbel noise to the weights and keeping the highest draws documents with chances in proportion to
their exponential, without replacement.

Words are interned in each task before anything else: a table in NumPy with open addressing gives every
distinct word sequence of a batch one slot, found by XXH64 and checked byte by byte. The bucket of a
sequence is computed once per slot, and the slot numbers of all occurrences fetch counts and gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakesteward.llm.text import stored, texts

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a blank.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Bytes of text that share one table.
BLOCK = 1 << 23


class Interned:
    """The distinct byte strings among ``features``, each with a slot.

    ``slots`` has the slot of every feature, ``used`` the slots taken, and ``bucket`` and ``count`` what
    belongs to each slot.
    """

    def __init__(self, features: list[bytes], buckets: int):
        n = len(features)
        size = 1 << max(4, (2 * n).bit_length())
        keys = np.fromiter(map(xxh64_intdigest, features), np.uint64, n)
        data = np.frombuffer(b"".join(features) + bytes(8), np.uint8)
        lengths = np.fromiter(map(len, features), np.int64, n)
        starts = np.cumsum(lengths) - lengths
        owner = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(n)
        while len(left):
            slot = self.slots[left]
            free = owner[slot] < 0
            owner[slot[free]] = left[free]  # one of those that want the slot gets it
            held = owner[slot]
            same = (keys[held] == keys[left]) & (lengths[held] == lengths[left])
            same[same] = _equal(data, starts[held[same]], starts[left[same]], lengths[left[same]])
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) % size
        self.used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[self.used] = [zlib.crc32(features[i]) % buckets for i in owner[self.used].tolist()]
        self.count = np.bincount(self.slots, minlength=size)


def _equal(data: np.ndarray, ones: np.ndarray, others: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether ranges of ``data`` of the same lengths hold the same bytes, eight at a time."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same, left, at = ones == others, np.flatnonzero(ones != others), 0
    while len(left):
        rest = np.minimum(lengths[left] - at, 8)
        differ = eight[ones[left] + at] ^ eight[others[left] + at]
        equal = (differ << ((8 - rest) * 8).astype(np.uint64)) == 0
        at += 8
        more = lengths[left] > at
        same[left[equal & ~more]] = True
        left = left[equal & more]
        if at == 64:  # few words are longer
            spans = zip(ones[left].tolist(), others[left].tolist(), lengths[left].tolist())
            same[left] = [np.array_equal(data[a:a + n], data[b:b + n]) for a, b, n in spans]
            break
    return same


def _features(batch: pa.RecordBatch, ngram: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """The features of a batch in blocks, each with its document's row, and how many words each row has in the block.

    Longer texts are cut between words and continue in the next block, so a block never outgrows ``BLOCK`` by much.
    """
    features, rows, sizes, size = [], [], [], 0
    n_words = np.zeros(batch.num_rows, np.int64)
    for row, text in enumerate(texts(batch)):
        plain, start, last = text.translate(PLAIN), 0, []
        while start < len(plain):
            end = plain.find(b" ", start + BLOCK)
            end = len(plain) if end < 0 else end
            words = last + plain[start:end].split()
            n_words[row] += len(words) - len(last)
            for n in range(1, ngram + 1):
                runs = range(max(0, len(last) - n + 1), len(words) - n + 1)
                features += words[len(last):] if n == 1 else [b" ".join(words[i:i + n]) for i in runs]
                rows.append(row)
                sizes.append(len(runs))
            last = words[len(words) - ngram + 1:] if len(words) >= ngram else words[:ngram - 1]
            size += end - start
            start = end
            if size >= BLOCK:
                yield features, np.repeat(rows, sizes), n_words
                features, rows, sizes, size = [], [], [], 0
                n_words = np.zeros(batch.num_rows, np.int64)
    yield features, np.repeat(np.array(rows, np.int64), sizes), n_words


def bucket_counts(table: DataFrame, ngram: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features, _, _ in _features(batch, ngram):
                known = Interned(features, buckets)
                np.add.at(total, known.bucket[known.used], known.count[known.used])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    found = table.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one per bucket
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, ngram: int) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of its features rounded down, of each document."""
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n, total = np.zeros((3, batch.num_rows), np.int64)
            for features, row, words in _features(batch, ngram):
                known = Interned(features, len(gain))
                np.add.at(total, row, gain[known.bucket][known.slots])
                n += np.bincount(row, minlength=len(n))
                n_words += words
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(weights, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long"))


def _noise(doc_id: Column, seed: int) -> Column:
    """A thousand times the Gumbel noise that the seed gives a document, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.left(F.sha2(text, 256), F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int, ngram: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more so that they resemble ``target``.

    Features are all runs of 1 to ``ngram`` words. Returns every document's doc_id, n_features, weight, score
    and rank, which is null for those not drawn. Equal scores are ranked by doc_id.

    A null text has no words; its weight is 0. A null id takes part like any other, after the rest where scores are
    equal. Rows of one id are ranked one by one. An empty table gives an empty result, an empty target weighs
    every word against its frequency; further columns are ignored.
    """
    gain = gains(bucket_counts(docs, ngram, buckets), bucket_counts(target, ngram, buckets))
    scored = (weigh(docs, gain, ngram).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
              .withColumn("fit", F.col("n_words") >= min_words))
    # Sorted ranges, numbered each by itself from where the ones before it end: one short row per range.
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranges = stored(stored(scored, "scores").repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"), F.count_if("fit").alias("n_fit"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = (sizes.agg(F.sum("n_fit")).first()[0] or 0) * percent // 100
    rank = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    return (ranges.join(sizes.select("range", before.alias("before")), "range").withColumn("rank", rank)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")))
