"""Repeated passages by a sparse suffix array over the whole corpus.

Suffixes are kept only where they start at a content-selected place: a word sequence with the
least hash among its neighbours. Equal passages select equal places, so every passage of
``min_words`` words has a kept suffix near its start. Suffixes whose first words no other suffix
shares have no equal neighbour and drop out. The others are sorted, once by the words that follow
and once by the words before them, and each is compared with its neighbours to extend the match to
the right and to the left. What is cut is extended only by matches with earlier documents.

A match to one side is a repeated passage where it is long enough by itself. Where it takes both sides, they
may come from different documents, such as two quotes joined by a third author. So the windows of
``min_words`` words across such a match are counted, and only those that stand in two places are reported.

Scale: the sort is by range over all machines, with ties broken by row, so a passage in very many
documents spreads over many tasks. Neighbours that meet across tasks are compared afterwards,
from a few rows at both ends of each task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.repeats import covered, with_repeats
from lakesteward.llm.text import ROW_KEY, gram_hashes, keyed, minimisers, stored, texts, word_hashes

GRAM = 8
WORD = re.compile(rb"[^ \t-\r]+")
# A span of words, whether an earlier copy exists, and for the sort: the side on which to extend
# the span (1 right, -1 left, 0 done), the hash of the suffix's first words and the words beyond. Spans
# shorter than a passage also carry their own words. Once extended, key is the side, beyond what was added.
_SPAN = pa.schema([("_id", pa.int64()), ("_hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                   ("spare", pa.bool_()), ("side", pa.int32()), ("key", pa.int64()), ("beyond", pa.binary()), ("inside", pa.binary())])
_SPAN_DDL = "_id long, _hash long, start int, end int, spare boolean, side int, key long, beyond binary, inside binary"
_WINDOW = pa.schema([("_id", pa.int64()), ("_hash", pa.int64()), ("start", pa.int32()), ("window", pa.int64())])
_ORDER = ["side", "key", "beyond", *ROW_KEY, "start"]


def _lengths(min_words: int) -> tuple[int, int]:
    """Words compared from a kept suffix, and places of which one at least is kept."""
    prefix = min_words // 2 + 1
    return prefix, min_words - prefix + 1


def _suffixes(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the kept suffixes of a text start, and the hash of their first words."""
    prefix, reach = _lengths(min_words)
    keys = gram_hashes(words, prefix)
    at = minimisers(gram_hashes(words, GRAM), reach)
    at = at[at < len(keys)]
    return at, keys[at]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SPAN)], schema=_SPAN)


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values two arrays share."""
    size, at, most = 64, 0, min(len(one), len(other))
    while at < most:
        differ = np.flatnonzero(one[at:at + size][:most - at] != other[at:at + size][:most - at])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return most


def _both(words: np.ndarray, one: int, other: int, min_words: int) -> list[tuple[int, int, bool]]:
    """The passage that a text has around both of these places, if it is long enough; the later one is spare."""
    after, before = _common(words[one:], words[other:]), _common(words[:one][::-1], words[:other][::-1])
    return [(at - before, at + after, at == other) for at in (one, other)] if before + after >= min_words else []


def _mark(min_words: int):
    """The matched suffixes of each text, with the words after and before their first words.

    Neighbouring suffixes found in the same documents travel as one span, which is extended from
    its last suffix to the right and from its first one to the left.
    """
    prefix, reach = _lengths(min_words)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids, hashes = (batch.column(c).to_pylist() for c in ROW_KEY)
            for i, text in enumerate(texts(batch)):
                words = word_hashes(text)
                at, keys = _suffixes(words, min_words)
                known = dict(zip(batch.column("key")[i].as_py(),
                                 zip(batch.column("first")[i].as_py(), batch.column("holders")[i].as_py())))
                codes = (words >> np.uint64(32)).astype(">u4")
                spans, seen, last = [], {}, None
                for start, key in zip(at.tolist(), keys.view(np.int64).tolist()):
                    kind = None
                    if key in known:
                        first, holders = known[key]
                        kind = (holders, not first or key in seen)
                        if key in seen and kind != last:
                            for place, other, spare in _both(words, seen[key], start, min_words):
                                rows.append((ids[i], hashes[i], place, other, spare, 0, None, None, None))
                        seen[key] = start
                        if kind == last:
                            spans[-1][1:3] = start + prefix, key
                        else:
                            spans.append([start, start + prefix, key, key, kind[1]])
                    last = kind
                for start, end, right, left, spare in spans:
                    own = (ids[i], hashes[i], start, end, spare)
                    inside = codes[start:end].tobytes() if end - start < min_words else None
                    rows.append((*own, 1, right, codes[end:end + reach].tobytes(), inside))
                    rows.append((*own, -1, left, codes[max(0, start - reach):start][::-1].tobytes(), inside))
                if len(rows) > 50_000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)
    return marked


def _shared(one: bytes, other: bytes) -> int:
    """How many leading four-byte words two strings share."""
    if one == other:
        return len(one) // 4
    n = min(len(one), len(other)) // 4
    return next((i for i in range(n) if one[4 * i:4 * i + 4] != other[4 * i:4 * i + 4]), n)


class _Suffix:
    """A sorted suffix: the words it shares with any other, with an earlier row, and with the newest suffix."""

    __slots__ = "row", "any", "earlier", "newest", "edge"

    def __init__(self, row: tuple, before: int, earlier: int, edge: bool):
        self.row, self.any, self.earlier, self.newest, self.edge = row, before, earlier, len(row[7]) // 4, edge

    def spans(self) -> Iterator[tuple]:
        """The extended span. A spare one grows only by what an earlier row has, so that one copy stays."""
        one, text, start, end, spare, side, _, beyond, inside = self.row
        grown = lambda more, spare: (one, text, start - more * (side < 0), end + more * (side > 0), spare, 0, side,
                                     beyond[:4 * more] if inside and more else None, inside)
        if spare and (self.earlier or side > 0):
            yield grown(self.earlier, True)
        if self.any > self.earlier * spare or side > 0 and not spare:
            yield grown(self.any, False)
        if self.edge:
            yield self.row


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each sorted suffix by what it shares with others, and with rows before its own.

    The longest match of any kind is next to a suffix. The longest one with an earlier row is the
    nearest earlier row on either side, so suffixes wait in ``open`` until one follows. Of those that
    share equally many words with the newest suffix only the earliest can still matter: no more
    wait than there are words to compare. Suffixes that may have a match in another task are also
    returned as they came.
    """
    out, open, last, first_group = [], [], None, True
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if not row[5]:
                out.append(row)
                continue
            shared = 0
            if last is not None and row[5:7] == last.row[5:7]:
                shared = _shared(last.row[7], row[7])
                last.any = max(last.any, shared)
                if row[:3] == last.row[:3]:  # a repeated row, with the same spans
                    continue
                for suffix in open:
                    suffix.newest = min(suffix.newest, shared)
                while open and open[-1].row[:3] > row[:3]:
                    suffix = open.pop()
                    suffix.earlier = max(suffix.earlier, suffix.newest)
                    out.extend(suffix.spans())
                while len(open) > 1 and open[-1].newest == open[-2].newest:
                    out.extend(open.pop().spans())
            elif last is not None:
                first_group = False
                for suffix in open:
                    out.extend(suffix.spans())
                open = []
            last = _Suffix(row, shared, open[-1].newest if open else 0, first_group and not open)
            open.append(last)
            if len(out) > 50_000:
                yield _batch(out)
                out = []
    for suffix in open:
        suffix.edge = True
        out.extend(suffix.spans())
    if out:
        yield _batch(out)


def _windows(min_words: int):
    """Every window that reaches beyond both sides of a short span, with where it starts and a hash of its words."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, inside, right = (batch.column(c).to_pylist() for c in ("left", "inside", "right"))
            first, before, own, after = (batch.column("first").to_numpy(), *(np.array([*map(len, c)], np.int64) // 4 for c in (left, inside, right)))
            codes = b"".join(part for row in zip((np.frombuffer(x, ">u4")[::-1].tobytes() for x in left), inside, right) for part in row)
            hashes = gram_hashes(np.frombuffer(codes, ">u4").astype(np.uint64), min_words)
            sizes = before + own + after
            low, high = np.maximum(before + own - min_words + 1, 0), np.minimum(before, sizes - min_words + 1)
            count = np.maximum(high - low, 0)
            row = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ROW_KEY), pa.array((first - before)[row] + at, pa.int32()),
                 pa.array(hashes[(np.cumsum(sizes) - sizes)[row] + at].view(np.int64))], schema=_WINDOW)
    return windows


def _confirmed(extended: DataFrame, min_words: int) -> DataFrame:
    """The windows across short spans that stand in two places, as spans; spare where that isn't the first one."""
    added = F.when(F.col("key") < 0, 1) * F.octet_length("beyond") / 4
    after = F.when(F.col("key") > 0, 1) * F.octet_length("beyond") / 4
    longest = lambda side: F.max_by(F.when(F.col("key") == side, F.col("beyond")), F.when(F.col("key") == side, F.octet_length("beyond")))
    both = (extended.filter("beyond is not null")
            .groupBy(*ROW_KEY, (F.col("start") + F.coalesce(added, F.lit(0))).cast("int").alias("first"),
                     (F.col("end") - F.coalesce(after, F.lit(0))).cast("int").alias("last"))
            .agg(longest(-1).alias("left"), F.first("inside").alias("inside"), longest(1).alias("right"))
            .filter(F.octet_length("left") + F.octet_length("inside") + F.octet_length("right") >= 4 * min_words))
    windows = stored(both.mapInArrow(_windows(min_words), "_id long, _hash long, start int, window long"), "windows")
    place = F.struct(*ROW_KEY, "start")
    twice = windows.groupBy("window").agg(F.min(place).alias("least"), F.max(place).alias("greatest")).filter("least != greatest")
    return windows.join(twice, "window").select(
        *ROW_KEY, "start", (F.col("start") + min_words).alias("end"), (F.col("least") != place).alias("spare"))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The words of every document that belong to passages found elsewhere, same text included.

    ``docs`` has a row key and text. Returns the row key and the arrays ``starts``, ``ends`` and
    ``spare`` of its spans; all words of a spare span are also in an earlier copy, by document id.
    Together the spans cover each repeated passage of at least ``min_words`` words, and nothing else.
    """
    if min_words < 2 * GRAM:
        raise ValueError(f"min_words must be at least {2 * GRAM}")
    matched = with_repeats(docs, lambda text: _suffixes(word_hashes(text), min_words)[1], ["first", "holders"])
    marks = matched.mapInArrow(_mark(min_words), _SPAN_DDL)
    spans = stored(marks.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(_extend, _SPAN_DDL),
                   "passages")
    # A few rows per task: small enough for one task.
    across = spans.filter("side != 0").coalesce(1).sortWithinPartitions(*_ORDER).mapInArrow(_extend, _SPAN_DDL)
    extended = spans.union(across).filter("side = 0")
    long = extended.filter(F.col("end") - F.col("start") >= min_words).select(*ROW_KEY, "start", "end", "spare")
    return (long.union(_confirmed(extended, min_words)).groupBy(*ROW_KEY)
            .agg(F.collect_list(F.struct("start", "end", "spare")).alias("spans"))
            .select(*ROW_KEY, F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"), "spans.spare"))


def _runs(mask: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8))).tolist()
    return [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]


def _cut(min_words: int):
    """List the repeated passages of each text and cut the spare ones out of it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages, kept = [], []
            for i, text in enumerate(texts(batch)):
                found = []
                if batch.column("starts")[i].is_valid:
                    starts, ends, spare = (np.array(batch.column(c)[i].as_py()) for c in ("starts", "ends", "spare"))
                    places = [m.span() for m in WORD.finditer(text)]
                    found = _runs(covered(len(places), starts, ends, min_words))
                    left, pieces = 0, []
                    for run in _runs(covered(len(places), starts[spare], ends[spare], min_words)):
                        pieces.append(text[left:places[run["start"]][0]])
                        left = places[run["end"]][0] if run["end"] < len(places) else len(text)
                    text = b"".join((*pieces, text[left:]))
                passages.append(found)
                kept.append(text)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            rest = [c for c in batch.schema.names if c not in (*ROW_KEY, "text", "starts", "ends", "spare")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(passages, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                names=[*rest, "passages", "kept_text"])
    return cut


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find passages of ``min_words`` or more words that occur more than once; keep one copy.

    Returns one row per document: doc_id, ``passages`` (every repeated passage in it, as start and
    end in words) and ``kept_text``, the text without those passages that an earlier document, or
    an earlier place in the same one, has. White space around what is left stays as it was.

    A null text has no words and gives an empty ``kept_text``. Texts under ``min_words`` words stay
    whole. Repeated rows share id and text, so each keeps what the first copy keeps. An empty table
    gives an empty result; further columns are ignored.
    """
    return _cut_all(keyed(docs), min_words)


def _cut_all(docs: DataFrame, min_words: int) -> DataFrame:
    found = repeated_passages(docs, min_words)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields
                       if f.name not in (*ROW_KEY, "text"))
    return docs.join(found, ROW_KEY, "left").mapInArrow(
        _cut(min_words), f"{fields}, passages array<struct<start:int,end:int>>, kept_text string")


def keep_one_copy(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents without spare copies of repeated passages, in the columns that they had.

    ``n_chars``, where there is such a column, follows the new text. Documents of which nothing but white
    space is left are dropped. Otherwise as ``remove_repeated_passages``.
    """
    rest = [c for c in docs.columns if c != "text"]
    own = docs.select(F.struct(*rest).alias("row"), "doc_id", "text")
    kept = _cut_all(keyed(own, keep=["row"]), min_words).filter(F.col("kept_text").rlike(r"[^ \t-\r]"))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns))
