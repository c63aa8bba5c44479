"""Quality gates, duplicate accounting and completeness profiles of the metric tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakesteward import policy
from lakesteward.functions.columns import to_utc
from lakesteward.sources.tables import union_all


def _gate(df: DataFrame, name: str, matching: Column, passed) -> DataFrame:
    agg = df.agg(matching.alias("matching_rows"), F.count(F.lit(1)).alias("_rows"))
    return agg.select(F.lit(name).alias("check"), F.col("matching_rows").cast("long"),
                      passed(F.col("matching_rows"), F.col("_rows")).alias("passed"))


def check_freshness(fiscal_years: DataFrame, as_of: datetime, year_col: str = "Year",
                    lag_years: int = 1) -> DataFrame:
    """Passes when some row has a year no older than ``year(as_of) - lag_years``.

    The check is by fiscal year, not by days; null years never match; an empty table fails.
    """
    threshold = to_utc(as_of).year - lag_years
    return _gate(fiscal_years, "freshness", F.count_if(F.col(year_col) >= threshold),
                 lambda m, n: m > 0)


def check_not_null(fiscal_years: DataFrame, col: str = "Year") -> DataFrame:
    """Passes when any row has a non-null value (an empty table fails)."""
    return _gate(fiscal_years, "not_null", F.count(col), lambda m, n: m > 0)


def check_not_null_all(fiscal_years: DataFrame, col: str = "Year") -> DataFrame:
    """Strict form: passes when the table has rows and none of them is null."""
    return _gate(fiscal_years, "not_null_all", F.count_if(F.col(col).isNull()),
                 lambda m, n: (n > 0) & (m == 0))


def duplicate_counts(df: DataFrame, key: str = "Hash") -> DataFrame:
    """One row: rows, distinct non-null keys, distinct whole rows.

    ``duplicates_found`` (rows minus distinct keys) counts revisions, null keys and copies alike;
    ``rows_removed`` (rows minus distinct rows) is what whole-row deduplication removes. The
    rows are first grouped by every column (copies collapse map-side, before the shuffle), and
    the three counts come from those groups: the distinct keys of the distinct rows are the
    distinct keys of the table.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.sum("_copies").cast("long").alias("rows"),
                      F.count_distinct(key).alias("keys"),
                      F.count(F.lit(1)).alias("distinct_rows")) \
        .select(F.coalesce("rows", F.lit(0)).alias("rows"), "keys", "distinct_rows")


def key_duplicates(df: DataFrame, key: str = "Hash") -> DataFrame:
    """One row: rows and duplicates_found (rows minus distinct non-null keys), from the key column alone."""
    rows = F.count(F.lit(1))
    return df.agg(rows.alias("rows"), (rows - F.count_distinct(key)).alias("duplicates_found"))


def duplicate_report(tables: Mapping[str, DataFrame], key: str = "Hash",
                     errors: Mapping[str, str] | None = None) -> DataFrame:
    """Per table: table_name, duplicates_found, rows_removed, status ('ok' or 'error')."""
    parts = []
    for name, df in tables.items():
        c = duplicate_counts(df, key)
        parts.append(c.select(F.lit(name).alias("table_name"),
                              (F.col("rows") - F.col("keys")).alias("duplicates_found"),
                              (F.col("rows") - F.col("distinct_rows")).alias("rows_removed"),
                              F.lit("ok").alias("status")))
    frame = union_all(parts)
    for name in (errors or {}):
        frame = frame.unionByName(frame.sparkSession.createDataFrame(
            [(name, None, None, "error")],
            "table_name string, duplicates_found bigint, rows_removed bigint, status string"))
    return frame


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (nulls equal to nulls); idempotent."""
    return df.distinct()


HASH_CHARS = "0123456789abcdef"


def quarantine_reasons(hash_col: str = "Hash", year_col: str = "Year") -> Column:
    """Array of reasons a metric row is unfit for keyed processing (empty when fit).

    'null_hash': no report hash; 'bad_hash': not exactly 64 lower-case hex characters (upper
    case and blanks fail); 'null_year': no fiscal year.
    """
    h = F.col(hash_col)
    bad = h.isNotNull() & ((F.length(h) != 64) | (F.translate(h, HASH_CHARS, "") != ""))
    return F.array_compact(F.array(
        F.when(h.isNull(), F.lit("null_hash")),
        F.when(bad, F.lit("bad_hash")),
        F.when(F.col(year_col).isNull(), F.lit("null_year"))))


def split_metric_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with a ``reasons`` array)."""
    tagged = df.withColumn("reasons", quarantine_reasons())
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return clean, tagged.where(F.size("reasons") > 0)


def validation_counts(quarantined: DataFrame) -> DataFrame:
    """Per table_name and reason of quarantined rows: bad_rows (a row counts under each reason)."""
    return quarantined.select("table_name", F.explode("reasons").alias("reason")) \
        .groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("bad_rows"))


def _is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, NumericType)


def metric_null_profile(tables: Mapping[str, DataFrame], sentinel: int = policy.SENTINEL
                        ) -> DataFrame:
    """Per table and column: total_rows, null_rows and sentinel_rows (numeric columns only).

    Each table is scanned once: one aggregate computes every column's counts, then the single
    row is unfolded into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_total")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            aggs.append((F.count_if(F.col(c) == sentinel) if _is_numeric(df, c)
                         else F.lit(0).cast("long")).alias(f"_s{i}"))
        row = df.agg(*aggs)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(f"_n{i}").alias("null_rows"),
                                   F.col(f"_s{i}").alias("sentinel_rows"))
                          for i, c in enumerate(df.columns)])
        parts.append(row.select(F.lit(name).alias("table_name"), F.col("_total"),
                                F.inline(cells))
                     .select("table_name", "column_name", F.col("_total").alias("total_rows"),
                             F.col("null_rows").cast("long"), F.col("sentinel_rows").cast("long")))
    return union_all(parts)


def freshness_by_table(tables: Mapping[str, DataFrame], as_of: datetime,
                       lag_years: int = 1) -> DataFrame:
    """Per table: max_year, last_processed_at, recent_rows (Year >= year(as_of) - lag), fresh."""
    threshold = to_utc(as_of).year - lag_years
    parts = [df.agg(F.max("Year").alias("max_year"),
                    F.max("processed_at").alias("last_processed_at"),
                    F.count_if(F.col("Year") >= threshold).alias("recent_rows"))
             .select(F.lit(name).alias("table_name"), F.col("max_year").cast("long"),
                     "last_processed_at", F.col("recent_rows").cast("long"),
                     (F.col("recent_rows") > 0).alias("fresh"))
             for name, df in tables.items()]
    return union_all(parts)


def _row_id(values: Sequence[Column]) -> tuple[Column, Column]:
    """128 bits, as ``_row_a`` and ``_row_b``, that stand for all values of a row.

    Equal rows have equal bits; two different rows share them with a chance of about 1 in 10^38. Whether a value is
    null is hashed beside it, since the hash passes over nulls. Rows are so compared by 16 bytes, however wide they are.
    """
    parts = [part for value in values for part in (value.isNull(), value)]
    return F.xxhash64(*parts).alias("_row_a"), F.xxhash64(F.lit("b"), *parts).alias("_row_b")


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_added and rows_removed from ``before`` to ``after``, as multisets of whole
    rows (nulls equal to nulls). Both sides are tagged +1 and -1 and grouped by the hashes of the
    rows in one shuffle; copies combine map-side."""
    cols = before.columns
    tagged = before.select(*cols, F.lit(-1).alias("_d")) \
        .unionByName(after.select(*cols, F.lit(1).alias("_d")))
    net = tagged.select(*_row_id([F.col(c) for c in cols]), "_d").groupBy("_row_a", "_row_b").agg(F.sum("_d").alias("_net"))
    return net.agg(
        F.coalesce(F.sum(F.when(F.col("_net") > 0, F.col("_net"))), F.lit(0)).cast("long")
        .alias("rows_added"),
        F.coalesce(F.sum(F.when(F.col("_net") < 0, -F.col("_net"))), F.lit(0)).cast("long")
        .alias("rows_removed"))


def rows_without_match(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The rows that no row of ``others`` equals in all of their columns, nulls equal to nulls.

    Repeats in ``others`` are dropped first, so that copies of one row don't meet in one task. Where ``others`` lacks a
    column, no row has a match. Counting the result moves only the rows' hashes.
    """
    if not set(rows.columns) <= set(others.columns):
        return rows
    others = others.select(*rows.columns)
    common = rows.unionByName(others).schema  # equal values of different types have different hashes
    values = [F.col(f.name).cast(f.dataType) for f in common]
    known = others.select(*_row_id(values)).distinct()
    return rows.select("*", *_row_id(values)).join(known, ["_row_a", "_row_b"], "left_anti").select(*rows.columns)
