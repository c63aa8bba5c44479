"""Packing of documents into training sequences with a controlled mixture of sources.

Sources are queues of tokens. Each sequence has a few slots of equal size, and deficit round-robin
deals the slots out: every source earns credit at its target share of the tokens, and the one
whose credit has been due longest fills the next slot. Credit that a source could not spend in
one sequence is carried to the next. Since the credit of a source depends only on how much of
its queue has gone, the place of any slot can be computed from its place in its own queue. So
every partition packs its documents on its own, and deficits carry over between partitions as well.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.llm.text import stored

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Sources with a queue of their own, besides those with a share of their own; the smallest ones beyond share one.
MAX_QUEUES = 1000
SLOTS = 4
# Names of the queues of rows without a source and of the smallest sources.
NULL, OTHER = "\0null", "\0other"


def load_encoder(path: str, markers: bool = False) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for a byte-level BPE vocabulary in a tokenizer JSON file.

    With ``markers``, the strings of special tokens in a text become those tokens; otherwise they are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    model, special = whole["model"], {token["content"]: token["id"] for token in whole["added_tokens"] if markers}
    # The vocabulary writes bytes that don't print as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte for c in token)
             and not re.fullmatch(r"<\|.*\|>", token)}
    encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        marked = any(marker in text for marker in special)
        return np.array(encoding.encode(text, allowed_special="all") if marked else encoding.encode_ordinary(text), dtype="<u4")
    return encode


def _tokenize(path: str, end_id: int):
    """Token ids of each document, its queue, and where it starts among this task's rows of the queue."""
    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, places = load_encoder(path, markers=True), TaskContext.get().partitionId(), {}
        for batch in batches:
            ids, starts = [], []
            for text, queue in zip(batch.column("text"), batch.column("queue").to_pylist()):
                ids.append(np.append(encode(text.as_py() or ""), np.uint32(end_id)))
                starts.append(places.get(queue, 0))
                places[queue] = starts[-1] + len(ids[-1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "queue")), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "queue", "part", "place", "n_tokens", "ids"])
    return tokenized


class Schedule:
    """Where the slots of each queue go when queues take turns by deficit round-robin.

    ``tokens`` has the length of each queue, ``shares`` what part of every sequence it should
    fill. Slot k of a queue with share s is due at time (k + 1/2) / s; slots are served in that
    order, queues in the given order where times are equal. What is left of each queue below a
    whole slot comes after all slots, one queue behind the other.
    """

    def __init__(self, tokens: Mapping[str, int], shares: Mapping[str, float], slot: int):
        self.names = {name: i for i, name in enumerate(tokens)}
        self.slot = slot
        sizes = np.array([*tokens.values()], np.int64)
        self.slots, rest = np.divmod(sizes, slot)
        self.shares = np.array([shares[name] for name in tokens], float)
        self.rest = self.slots.sum() * slot + np.cumsum(rest) - rest

    def _due(self, queues: int | slice, k: np.ndarray) -> np.ndarray:
        return (k + 0.5) / self.shares[queues]

    def place(self, name: str, slots: np.ndarray) -> np.ndarray:
        """The place in the whole output of the first token in each of these slots of a queue."""
        own, every = self.names[name], slice(None)
        due = self._due(own, slots)[:, None]
        # How many slots of each queue are due earlier, corrected for rounding.
        n = np.floor(due * self.shares + 0.5).astype(np.int64)
        tied_first = np.arange(len(self.shares)) < own
        earlier = lambda k: (self._due(every, k) < due) | (tied_first & (self._due(every, k) == due))
        n -= ~earlier(n - 1)
        n += earlier(n)
        n[:, own] = slots
        before = np.minimum(n, self.slots).sum(1)
        return np.where(slots < self.slots[own], before * self.slot, self.rest[own])


def _cut(schedule: Schedule, length: int, keep_ids: bool):
    """Cut documents at the ends of slots and sequences, and say where each piece goes."""
    slot_size = schedule.slot

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, n_tokens = (batch.column(c).to_numpy() for c in ("first", "n_tokens"))
            # One row for each slot that a document has a part of.
            low, high = firsts // slot_size, (firsts + n_tokens - 1) // slot_size
            doc = np.repeat(np.arange(len(firsts)), high - low + 1)
            slot = np.arange(len(doc)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[doc]
            goes = np.zeros(len(doc), np.int64)
            queues = np.array(batch.column("queue").to_pylist(), object)[doc]
            for queue in set(queues):
                own = queues == queue
                goes[own] = schedule.place(queue, slot[own])
            starts = np.maximum(slot * slot_size - firsts[doc], 0)
            ends = np.minimum((slot + 1) * slot_size - firsts[doc], n_tokens[doc])
            goes += firsts[doc] + starts - slot * slot_size
            rows, tokens, last = [], None, -1
            for i, start, end, to in zip(doc.tolist(), starts.tolist(), ends.tolist(), goes.tolist()):
                if i != last:
                    tokens, last = batch.column("ids")[i].as_py(), i
                while start < end:  # the last, joined parts of queues may cross a sequence's end
                    more = min(end - start, length - to % length)
                    ids = tokens[4 * start:4 * (start + more)]
                    rows.append((i, start, more, zlib.crc32(ids), len(tokens) // 4, to // length, to % length,
                                 ids if keep_ids else None))
                    start, to = start + more, to + more
            if rows:
                source, *longs, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(source)), *(pa.array(c, pa.int64()) for c in longs),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
    return pieces


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, shares: Mapping[str, float] | None = None,
         end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Each document is its token ids and ``end_id``; strings of special tokens in a text become those tokens. ``shares`` gives the part of each sequence that
    a source should fill, in any unit; without it, sources fill their share of all tokens, so
    all run out together; each source that it doesn't name gets the least share in it. When a source
    runs out, the others take its slots, so every token is packed once.

    Returns one row per piece: doc_id, ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` and ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. Only the last sequence can be short. Without ``keep_ids``, ``ids`` is null.

    A null text is empty and gives its end token alone; a null source is a source. Repeated rows
    and ids are packed like others. An empty table gives an empty result; further columns are
    ignored.
    """
    if length % SLOTS:
        raise ValueError(f"length must be a multiple of {SLOTS}")
    queue = F.coalesce(F.col("source").cast("string"), F.lit(NULL))
    kind = dict(docs.dtypes)["doc_id"]
    tokens = stored(docs.select("doc_id", "text", queue.alias("queue")).mapInArrow(
        _tokenize(tokenizer, end_id), f"doc_id {kind}, queue string, part int, place long, n_tokens long, ids binary"),
        "tokens")
    cells = tokens.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n_tokens"))
    totals = cells.groupBy("queue").agg(F.sum("n_tokens").alias("n_tokens"))
    named = {NULL if name is None else name: share for name, share in (shares or {}).items()}
    if shares is not None and (not named or min(named.values()) <= 0):
        raise ValueError("shares must be positive")
    own = totals.orderBy(F.desc("n_tokens"), "queue").limit(MAX_QUEUES).union(totals.filter(F.col("queue").isin(*named)))
    largest = {r.queue: r.n_tokens for r in own.collect()}
    rest = (totals.agg(F.sum("n_tokens")).first()[0] or 0) - sum(largest.values())
    queues = dict(sorted(largest.items())) | ({OTHER: rest} if rest else {})
    wanted = queues
    if shares is not None:
        least = min(named.values())
        wanted = {q: named.get(q, least) for q in queues}
        if rest:
            wanted[OTHER] = least * (totals.count() - len(largest))
    schedule = Schedule(queues, wanted, length // SLOTS)
    # Where the documents of each task start in their queue: one short row per task and source.
    joint = F.when(F.col("queue").isin(*largest), F.col("queue")).otherwise(OTHER) if rest else F.col("queue")
    before = Window.partitionBy("joint").orderBy("part", "queue").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("joint", joint).select(
        "queue", "part", "joint", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return (tokens.join(starts, ["queue", "part"])
            .select("doc_id", F.col("joint").alias("queue"), (F.col("before") + F.col("place")).alias("first"),
                    "n_tokens", "ids")
            .mapInArrow(_cut(schedule, length, keep_ids),
                        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                        "sequence_id long, offset long, ids binary"))
