"""Keys of word sequences that occur more than once in a corpus.

Operators that look for repeated passages first hash short, content-selected word sequences. A
passage can only repeat where such a key does, so only documents with repeated keys, and in
them only the places of those keys, take part in the exact comparison that follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.text import ROW_KEY, texts

KEYS_OF = Callable[[bytes], np.ndarray]


def repeated_keys(docs: DataFrame, keys_of: KEYS_OF, facts: Sequence[str]) -> DataFrame:
    """Per document, its keys that occur at least twice in the corpus.

    ``docs`` has a row key and text; ``keys_of`` gives the keys of a text, repeats included.
    Returns the row key and ``repeats``, an array of the key and the ``facts`` asked for: ``n``, how
    often the key occurs; ``first``, whether this document is the first that has it; ``holders``, a
    hash of all documents that have it, equal for keys of the same documents. Counts are combined
    in each task before they are shuffled, so a key in every document is no hot key.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times = [], []
            for text in texts(batch):
                key, n = np.unique(keys_of(text).view(np.int64), return_counts=True)
                keys.append(key)
                times.append(n)
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = [np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64) for part in (keys, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ROW_KEY] + [pa.ListArray.from_arrays(ends, x) for x in flat],
                names=[*ROW_KEY, "keys", "times"])

    each = (docs.select(*ROW_KEY, "text")
            .mapInArrow(found, "_id long, _hash long, keys array<long>, times array<long>")
            .select(*ROW_KEY, F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("times").alias("n")))))
    row = F.struct(*ROW_KEY)
    repeated = (each.groupBy("key")
                .agg(F.sum("n").alias("n"), F.min(row).alias("least"), F.bit_xor(F.xxhash64(*ROW_KEY, "n")).alias("all"))
                .filter("n > 1")
                .select("key", "n", "least", F.xxhash64("n", "least", "all").alias("holders")))
    known = {"n": F.col("n"), "first": (F.col("least") == row).alias("first"), "holders": F.col("holders")}
    return (each.select(*ROW_KEY, "key").join(repeated, "key")
            .groupBy(*ROW_KEY)
            .agg(F.collect_set(F.struct("key", *(known[fact] for fact in facts))).alias("repeats")))


def with_repeats(docs: DataFrame, keys_of: KEYS_OF, facts: Sequence[str]) -> DataFrame:
    """The documents that have repeated keys, with arrays of these, ``key``, and of each of the ``facts``.

    All columns of ``docs`` are kept, so that a later join of the same documents can use the same shuffle.
    """
    return (docs.join(repeated_keys(docs, keys_of, facts), ROW_KEY)
            .select(*docs.columns, *(F.col(f"repeats.{c}").alias(c) for c in ("key", *facts))))


def covered(n_words: int, starts: list[int], ends: list[int], least: int = 1) -> np.ndarray:
    """Which words lie in a span; joined spans of fewer than ``least`` words don't count."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    mask = np.cumsum(change[:-1]) > 0
    if least > 1 and mask.any():
        edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start < least:
                mask[start:end] = False
    return mask
