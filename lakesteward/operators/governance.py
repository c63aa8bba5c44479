"""Lake and warehouse inventories, classification, the data catalog and retention."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.functions import (as_of_literal, extension_of, mb_2dp, mb_thousandths,
                                   utc_date, zone_of)
from lakesteward.functions.columns import to_utc
from lakesteward.schemas import CLASSIFICATION_RULE, DATA_CATALOG
from lakesteward.sources.tables import union_all


def inventory_by_prefix(listing: DataFrame) -> DataFrame:
    """Per top-level zone: object_count and size_mb.

    Each size is rounded half-up to thousandths of a MB before summing (a null size is 0), so
    many small objects may add up to 0.0. Partial aggregation keeps the shuffle to one row per
    zone and task.
    """
    return listing.groupBy(zone_of("name").alias("prefix")).agg(
        F.count(F.lit(1)).alias("object_count"),
        (F.sum(mb_thousandths("size")) / F.lit(1000.0)).alias("size_mb"))


def inventory_by_extension(listing: DataFrame) -> DataFrame:
    """Per lower-cased extension of the whole name ('unknown' without a '.'): object_count."""
    return listing.groupBy(extension_of("name").alias("extension")) \
        .agg(F.count(F.lit(1)).alias("object_count"))


def inventory_totals(listing: DataFrame) -> DataFrame:
    """One row: total_objects, total_size_mb (summed, then rounded to 2 decimals), and the
    oldest and newest non-null creation times. An empty lake gives 0, 0.0, null, null."""
    return listing.agg(F.count(F.lit(1)).alias("total_objects"),
                       mb_2dp(F.sum("size")).alias("total_size_mb"),
                       F.min("time_created").alias("oldest_file"),
                       F.max("time_created").alias("newest_file"))


def lake_growth_by_day(listing: DataFrame) -> DataFrame:
    """Per (UTC creation day, zone): objects and bytes (null size as 0)."""
    return listing.groupBy(utc_date("time_created").alias("day"),
                           zone_of("name").alias("prefix")) \
        .agg(F.count(F.lit(1)).alias("objects"),
             F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("long").alias("bytes"))


def policy_frame(spark: SparkSession, classification: Mapping[str, str] | None = None
                 ) -> DataFrame:
    rules = classification if classification is not None else policy.CLASSIFICATION
    return spark.createDataFrame(sorted(rules.items()), CLASSIFICATION_RULE)


def classify_tables(tables: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``classification`` by exact, case-sensitive name; 'UNKNOWN' when not in the policy.

    The policy is configuration with one row per named table, so it is broadcast.
    """
    return tables.join(F.broadcast(rules), "name", "left") \
        .withColumn("classification",
                    F.coalesce(F.col("classification"), F.lit(policy.UNCLASSIFIED)))


def profile_tables(frames: Mapping[str, DataFrame],
                   stats: Mapping[str, tuple[int, datetime | None, str]]) -> DataFrame:
    """Per table: name, row_count, size_mb, schema_fields, modified, description.

    Row counts come from one aggregate per table (Parquet answers them from footers). Stored
    bytes, change time and description come from the storage listing in ``stats``.
    """
    parts = []
    for name, df in frames.items():
        size, modified, description = stats[name]
        modified_col = as_of_literal(modified) if modified else F.lit(None).cast("timestamp")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), "row_count",
            mb_2dp(F.lit(int(size))).alias("size_mb"),
            F.lit(len(df.schema.fields)).cast("long").alias("schema_fields"),
            modified_col.alias("modified"), F.lit(description or "").alias("description")))
    return union_all(parts)


def build_catalog(prefixes: DataFrame, tables: DataFrame, as_of: datetime,
                  bucket: str = policy.LAKE_BUCKET, project: str = policy.WAREHOUSE_PROJECT,
                  dataset: str = policy.WAREHOUSE_DATASET,
                  owner: str = policy.CATALOG_OWNER) -> DataFrame:
    """The data catalog: one entry per lake zone (from inventory_by_prefix) and per warehouse
    table (from profile_tables with its classification), in one 11-column shape."""
    now = as_of_literal(as_of)
    lake = prefixes.select(
        F.concat(F.lit("gcs_"), "prefix").alias("catalog_id"), F.lit("DATA_LAKE").alias("layer"),
        F.concat(F.lit(f"gs://{bucket}/"), "prefix", F.lit("/")).alias("object_name"),
        F.lit("GCS_PREFIX").alias("object_type"), F.lit("PUBLIC").alias("classification"),
        F.col("object_count").alias("row_count"), "size_mb",
        F.lit(0).cast("long").alias("schema_fields"), now.alias("last_updated"),
        F.concat(F.lit(policy.PREFIX_DESCRIPTION.format(prefix="")), "prefix")
        .alias("description"),
        F.lit(owner).alias("owner"))
    warehouse = tables.select(
        F.concat(F.lit("bq_"), "name").alias("catalog_id"),
        F.lit("DATA_WAREHOUSE").alias("layer"),
        F.concat(F.lit(f"{project}.{dataset}."), "name").alias("object_name"),
        F.lit("BIGQUERY_TABLE").alias("object_type"), "classification", "row_count", "size_mb",
        "schema_fields", F.coalesce(F.col("modified"), now).alias("last_updated"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.lit(owner).alias("owner"))
    out = lake.unionByName(warehouse)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in DATA_CATALOG])


def retention_rules(spark: SparkSession, as_of: datetime,
                    rules: Mapping[str, int] | None = None) -> DataFrame:
    """The lifecycle rules with the cutoff each implies: prefix, max_days, cutoff."""
    rules = rules if rules is not None else policy.RETENTION_DAYS
    now = to_utc(as_of)
    rows = [(prefix, int(days), now - timedelta(days=int(days))) for prefix, days in rules.items()]
    return spark.createDataFrame(rows, "prefix string, max_days int, cutoff timestamp")


def expired_objects(listing: DataFrame, rules: DataFrame) -> DataFrame:
    """Objects under ``prefix + '/'`` created strictly before their rule's cutoff.

    An object at the cutoff or without a creation time is kept. The rules are a handful of
    configured rows, broadcast to every task; the listing is streamed past them once.
    """
    r = F.broadcast(rules.select("prefix", "cutoff")).alias("r")
    o = listing.where(F.col("time_created").isNotNull()).alias("o")
    cond = F.col("o.name").startswith(F.concat(F.col("r.prefix"), F.lit("/"))) \
        & (F.col("o.time_created") < F.col("r.cutoff"))
    return o.join(r, cond, "inner").select("r.prefix", "o.name", "o.time_created")


def retention_summary(expired: DataFrame, rules: DataFrame,
                      incoming: str = policy.INCOMING_PREFIX.rstrip("/")) -> DataFrame:
    """One row per rule, zero included: expired_count, and stale_incoming for the incoming zone."""
    counts = expired.groupBy("prefix").agg(F.count(F.lit(1)).alias("expired_count"))
    return rules.select("prefix", "max_days").join(counts, "prefix", "left").select(
        "prefix", "max_days",
        F.coalesce(F.col("expired_count"), F.lit(0)).cast("long").alias("expired_count"),
        ((F.col("prefix") == incoming) & (F.coalesce(F.col("expired_count"), F.lit(0)) > 0))
        .alias("stale_incoming"))
