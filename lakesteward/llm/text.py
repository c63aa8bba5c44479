"""Words and hashes of texts, shared by the operators that compare passages.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return: what ``bytes.split()`` returns for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.session import fresh_run_dir

WHITE_SPACE = b" \t\n\x0b\f\r"
# Key columns that identify a row by its id and text, so that joins back to the documents stay
# many-to-one when ids are null or repeated.
ROW_KEY = ["_id", "_hash"]

_BASE = 0x9E3779B97F4A7C15
_TOP = (1 << 64) - 1
_BYTES = np.random.default_rng(7).integers(1, _TOP, 256, dtype=np.uint64)
_BLANK = np.zeros(256, dtype=np.int8)
_BLANK[list(WHITE_SPACE)] = 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(max(n, 1 << 16), base, np.uint64)
            row[0] = 1
            _powers[i] = np.cumprod(row)
    return _powers[0][:n], _powers[1][:n]


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of values, whatever its place."""
    power, inverse = _power(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    found = (total[ends] - total[starts]) * inverse[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    raw = np.frombuffer(text, np.uint8)
    blank = np.ones(len(raw) + 2, np.int8)
    blank[1:-1] = _BLANK[raw]
    edges = np.flatnonzero(np.diff(blank))
    return _ranges(_BYTES[raw], edges[::2], edges[1::2])


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; empty when there are fewer."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _ranges(words, starts, starts + size)


def sliding(values: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """The least (or greatest) value in each window of ``size`` values."""
    if len(values) < size:
        return values[:0]
    span = 1
    while span < size:
        step = min(span, size - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def minimisers(values: np.ndarray, size: int) -> np.ndarray:
    """Where ``values`` has the least value of some window of ``size`` values; ties all count."""
    least = sliding(values, size)
    if not len(least):
        return np.zeros(0, np.int64)
    edge = np.zeros(size - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate((edge, least, edge)), size, np.maximum) == values)


def keyed(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The id, text, row key and ``keep`` columns of every document; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *keep, text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("_id"),
                       F.xxhash64("doc_id", text).alias("_hash"))


def word_array(text: Column) -> Column:
    """The words of a text as an array, with Spark's own functions; null text gives no words."""
    plain = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE.decode(), " " * len(WHITE_SPACE))
    return F.array_remove(F.split(plain, " "), "")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    What follows then reads files that outlive any executor instead of computing it again.
    """
    path = fresh_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(batch: pa.RecordBatch, column: str = "text"):
    """The UTF-8 bytes of a text column, one at a time."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py()
