"""The type 2 history of collection rollups over the company ledgers.

A version is (collection_name, company, total_files, total_companies, last_hash) valid from
``valid_from`` until ``valid_to`` (null while current). Each run uses one ``as_of`` for closing
and opening, so consecutive versions of a key touch exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.functions import as_of_literal, name_token, utc_date
from lakesteward.functions.columns import MICROS_PER_DAY
from lakesteward.schemas import COLLECTION_HISTORY
from lakesteward.sources.tables import union_all

KEY = ("collection_name", "company")
ATTRS = ("total_files", "total_companies", "last_hash")
HISTORY_COLUMNS = tuple(f.name for f in COLLECTION_HISTORY)


def union_ledgers(ledgers: Mapping[str, DataFrame] | DataFrame) -> DataFrame:
    """All company ledgers as one set of rows tagged with their company; duplicates stay.

    Takes either a mapping of company label to ledger, or one ledger that already carries a
    ``company`` column (the union stored as one table).
    """
    cols = ["collection_name", "file_name", "file_hash"]
    if isinstance(ledgers, DataFrame):
        return ledgers.select(*cols, "company")
    return union_all(df.select(*cols, F.lit(label).alias("company"))
                     for label, df in ledgers.items())


def collection_rollup(tagged: DataFrame) -> DataFrame:
    """Per (collection_name, company) as stored: total_files (rows), total_companies (distinct
    file-name tokens before the first '_'), last_hash (greatest hash in binary order)."""
    return tagged.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_distinct(name_token("file_name")).alias("total_companies"),
        F.max("file_hash").alias("last_hash"))


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], COLLECTION_HISTORY)


def _opened(rollup: DataFrame, as_of: datetime) -> DataFrame:
    return rollup.select(*KEY, *ATTRS, as_of_literal(as_of).alias("valid_from"),
                         F.lit(None).cast("timestamp").alias("valid_to"),
                         F.lit(True).alias("is_current"))


def scd2_close(history: DataFrame, as_of: datetime) -> DataFrame:
    """Close every current version at ``as_of``; rows flagged false or null are untouched."""
    current = F.col("is_current")
    return history.select(
        *[F.col(c) for c in HISTORY_COLUMNS if c not in ("valid_to", "is_current")],
        F.when(current, as_of_literal(as_of)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(current, F.lit(False)).otherwise(current).alias("is_current"))


def scd2_refresh(history: DataFrame, rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Close all current versions and open one new version per rollup row, changed or not."""
    return scd2_close(history, as_of).unionByName(_opened(rollup, as_of))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def scd2_merge(history: DataFrame, rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert form: only keys whose rollup changed get a new version.

    A current version whose attributes all equal the rollup's stays open; a changed one is
    closed at ``as_of`` and a new one opens; a new key opens; a key missing from the rollup is
    closed. Closed versions pass unchanged. A rerun with the same input changes nothing.
    """
    current = history.where(F.col("is_current"))
    settled = history.where(~F.coalesce(F.col("is_current"), F.lit(False)))
    cur = current.select(*[F.col(c).alias(f"h_{c}") for c in HISTORY_COLUMNS])
    new = rollup.select(*[F.col(c).alias(f"r_{c}") for c in (*KEY, *ATTRS)])
    cond = _same(F.col("h_collection_name"), F.col("r_collection_name")) \
        & _same(F.col("h_company"), F.col("r_company"))
    both = cur.join(new, cond, "full_outer")
    in_history = F.col("h_valid_from").isNotNull()
    in_rollup = F.col("r_collection_name").isNotNull()
    unchanged = in_history & in_rollup
    for a in ATTRS:
        unchanged = unchanged & _same(F.col(f"h_{a}"), F.col(f"r_{a}"))
    stamp = as_of_literal(as_of)
    kept_or_closed = both.where(in_history).select(
        *[F.col(f"h_{c}").alias(c) for c in HISTORY_COLUMNS if c not in ("valid_to", "is_current")],
        F.when(unchanged, F.col("h_valid_to")).otherwise(stamp).alias("valid_to"),
        F.when(unchanged, F.lit(True)).otherwise(F.lit(False)).alias("is_current"))
    opened = both.where(in_rollup & ~unchanged).select(
        *[F.col(f"r_{c}").alias(c) for c in (*KEY, *ATTRS)], stamp.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
    return settled.select(*HISTORY_COLUMNS).unionByName(kept_or_closed).unionByName(opened)


def history_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """The version of each key valid at ``at`` (valid_from <= at < valid_to)."""
    t = as_of_literal(at)
    return history.where((F.col("valid_from") <= t)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > t))) \
        .select(*KEY, *ATTRS)


def rebuild_collection_history(tagged_ledger: DataFrame) -> DataFrame:
    """The history a nightly merge refresh would have built, replayed from the ledger.

    ``tagged_ledger`` holds collection_name, company, file_name, file_hash and processed_at.

    The refresh after UTC day D runs at midnight T = D + 1 over rows with processed_at < T. A
    key's rollup only changes on a night following a day with rows of that key (its file count
    grows), so its versions start at those nights, and each version holds the running totals
    up to then. Everything is computed from per-(key, day) aggregates, whose number is bounded by
    the days in the ledger, not by its rows: no loop over days and no group of raw rows.
    """
    rows = tagged_ledger.where(F.col("processed_at").isNotNull()) \
        .select(*KEY, "file_hash", name_token("file_name").alias("_token"),
                utc_date("processed_at").alias("_day"))
    daily = rows.groupBy(*KEY, "_day").agg(F.count(F.lit(1)).alias("_files"),
                                           F.max("file_hash").alias("_max_hash"))
    first_seen = rows.where(F.col("_token").isNotNull()).groupBy(*KEY, "_token") \
        .agg(F.min("_day").alias("_day")) \
        .groupBy(*KEY, "_day").agg(F.count(F.lit(1)).alias("_new_tokens"))
    d, t = daily.alias("d"), first_seen.alias("t")
    same_key = [F.col(f"d.{k}").eqNullSafe(F.col(f"t.{k}")) for k in KEY]
    per_day = d.join(t, [*same_key, F.col("d._day") == F.col("t._day")], "left").select(
        *[F.col(f"d.{k}").alias(k) for k in KEY], F.col("d._day").alias("_day"),
        "d._files", "d._max_hash", F.coalesce(F.col("t._new_tokens"), F.lit(0)).alias("_new"))
    upto = Window.partitionBy(*KEY).orderBy("_day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nights = F.timestamp_micros((F.unix_date(F.col("_day")) + 1).cast("long") * MICROS_PER_DAY)
    versions = per_day.select(
        *KEY, F.sum("_files").over(upto).cast("long").alias("total_files"),
        F.sum("_new").over(upto).cast("long").alias("total_companies"),
        F.max("_max_hash").over(upto).alias("last_hash"), nights.alias("valid_from"))
    following = Window.partitionBy(*KEY).orderBy("valid_from")
    return versions.select(*KEY, *ATTRS, "valid_from",
                           F.lead("valid_from").over(following).alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())
