"""Column expressions for object names, sizes, fingerprints and times."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_of(name: str | Column) -> Column:
    """Top-level zone of an object: the text before the first '/', or 'root' without one."""
    n = _col(name)
    return F.when(F.instr(n, "/") > 0, F.substring_index(n, "/", 1)).otherwise(F.lit("root"))


def extension_of(name: str | Column) -> Column:
    """Lower-cased text after the last '.' of the whole name, or 'unknown' without one.

    The whole name is used, slashes included, so 'v1.2/readme' gives '2/readme'.
    """
    n = _col(name)
    return F.when(F.instr(n, ".") > 0, F.lower(F.substring_index(n, ".", -1))) \
        .otherwise(F.lit("unknown"))


def base_name(name: str | Column) -> Column:
    """The last path segment: the text after the last '/', or the whole name."""
    return F.substring_index(_col(name), "/", -1)


def name_token(file_name: str | Column) -> Column:
    """The company token of a report file name: the text before the first '_'."""
    return F.substring_index(_col(file_name), "_", 1)


def sha256_hex(content: str | Column) -> Column:
    """Lower-case hex SHA-256 of the bytes (empty bytes hash as the empty message)."""
    return F.sha2(_col(content), 256)


def mb_thousandths(size: str | Column) -> Column:
    """Size in thousandths of a MB (10^6 bytes), rounded half-up; a null size counts as 0.

    Integer arithmetic keeps the rounding identical in every engine.
    """
    s = F.coalesce(_col(size), F.lit(0)).cast("long")
    return F.floor((s + 500) / 1000).cast("long")


def mb_2dp(total_bytes: str | Column) -> Column:
    """A byte total in MB rounded half-up to 2 decimals; null counts as 0."""
    b = F.coalesce(_col(total_bytes), F.lit(0)).cast("long")
    return (F.floor((b + 5000) / 10000).cast("long") / F.lit(100.0)).cast("double")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def to_utc(as_of: datetime) -> datetime:
    """Read a naive datetime as UTC; convert an aware one to UTC."""
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def epoch_micros(as_of: datetime) -> int:
    delta = to_utc(as_of) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_of_literal(as_of: datetime) -> Column:
    """A timestamp literal for a run time, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(as_of)))
