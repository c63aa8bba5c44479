"""Cross-checks between the lake, the ledger and the warehouse, and ingestion activity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.functions import as_of_literal, base_name, sha256_hex, utc_date
from lakesteward.functions.columns import MICROS_PER_DAY, epoch_micros, to_utc
from lakesteward.operators.ingest import known_hashes
from lakesteward.sources.tables import union_all


def content_hashes(objects: DataFrame) -> DataFrame:
    """Distinct content hashes of lake objects (column ``file_hash``)."""
    return objects.select(sha256_hex("content").alias("file_hash")).distinct()


def content_digests(objects: DataFrame) -> DataFrame:
    """name, file_hash and length of every object: what finding copies needs of its bytes."""
    return objects.select("name", sha256_hex("content").alias("file_hash"),
                          F.octet_length("content").cast("long").alias("length"))


def _repeated_contents(digests: DataFrame) -> DataFrame:
    """Per content of two or more objects: _hash, copies and wasted_bytes ((copies - 1) x length)."""
    return digests.groupBy(F.col("file_hash").alias("_hash")) \
        .agg(F.count(F.lit(1)).alias("copies"), F.max("length").alias("_length")) \
        .where(F.col("copies") >= 2) \
        .select("_hash", "copies", ((F.col("copies") - 1) * F.col("_length")).alias("wasted_bytes"))


def duplicate_content_groups(digests: DataFrame) -> DataFrame:
    """Groups of two or more objects with identical bytes: file_hash, copies, names (sorted
    ascending) and wasted_bytes. Objects without content form a group of their own.

    Takes :func:`content_digests`. Only names of repeated contents are gathered.
    """
    repeated = _repeated_contents(digests)
    return digests.join(repeated, F.col("file_hash").eqNullSafe(F.col("_hash"))) \
        .groupBy("file_hash", "copies", "wasted_bytes") \
        .agg(F.array_sort(F.collect_list("name")).alias("names")) \
        .select("file_hash", "copies", "names", "wasted_bytes")


def ledger_repeat_hashes(ledger: DataFrame) -> DataFrame:
    """Hashes with two or more ledger rows: entries, distinct_names, companies, first and last
    processed_at."""
    return ledger.where(F.col("file_hash").isNotNull()).groupBy("file_hash").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("file_name").alias("distinct_names"),
        F.count_distinct("company").alias("companies"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at")).where(F.col("entries") >= 2)


def orphan_ledger_entries(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Ledger rows (repeats kept) whose hash matches the content of no lake object."""
    return ledger.join(content_hashes(objects), "file_hash", "left_anti") \
        .select(*ledger.columns)


def unregistered_archived_reports(objects: DataFrame, ledger: DataFrame,
                                  prefix: str = policy.ARCHIVE_PREFIX) -> DataFrame:
    """Archived objects whose content hash no ledger row records: name, file_hash, time_created."""
    archived = objects.where(F.col("name").startswith(prefix)) \
        .select("name", sha256_hex("content").alias("file_hash"), "time_created")
    return archived.join(known_hashes(ledger), "file_hash", "left_anti") \
        .select("name", "file_hash", "time_created")


def stale_unseen_incoming(objects: DataFrame, ledger: DataFrame, as_of: datetime,
                          days: int = policy.RETENTION_DAYS["incoming"],
                          prefix: str = policy.INCOMING_PREFIX,
                          suffix: str = policy.REPORT_SUFFIX) -> DataFrame:
    """New incoming reports that the incoming retention rule already expires.

    name, file_hash, time_created and age_days (whole days to ``as_of``, rounded down).
    """
    cutoff = to_utc(as_of) - timedelta(days=days)
    candidates = objects.where(F.col("name").startswith(prefix) & F.col("name").endswith(suffix)
                               & (F.col("time_created") < as_of_literal(cutoff))) \
        .select("name", sha256_hex("content").alias("file_hash"), "time_created")
    age = F.floor((F.lit(epoch_micros(as_of)) - F.unix_micros("time_created"))
                  / F.lit(MICROS_PER_DAY)).cast("long")
    return candidates.join(known_hashes(ledger), "file_hash", "left_anti") \
        .select("name", "file_hash", "time_created", age.alias("age_days"))


def changed_in_place(fingerprints: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fingerprinted files whose name the ledger knows under other bytes only.

    name, file_name, file_hash, known_versions (distinct hashes the ledger holds for the name).
    """
    names = ledger.where(F.col("file_name").isNotNull()).groupBy("file_name") \
        .agg(F.count_distinct("file_hash").alias("known_versions"))
    versions = ledger.where(F.col("file_hash").isNotNull()) \
        .select("file_name", "file_hash").distinct()
    return fingerprints.join(names, "file_name") \
        .join(versions, ["file_name", "file_hash"], "left_anti") \
        .select("name", "file_name", "file_hash", "known_versions")


def orphan_metric_rows(tables: Mapping[str, DataFrame], known: DataFrame,
                       key: str = "Hash") -> DataFrame:
    """Per metric table: orphan_rows and orphan_hashes (non-null hashes, as stored, matching no
    known hash), null_hash_rows.

    Each table is first reduced to one row per hash (map-side), so the join with the known
    hashes sees unique keys on both sides however skewed the table is.
    """
    k = known.select(F.col("file_hash").alias("_known")).distinct()
    parts = []
    for name, df in tables.items():
        per_hash = df.groupBy(F.col(key).alias("_h")).agg(F.count(F.lit(1)).alias("_rows"))
        joined = per_hash.join(k, F.col("_h") == F.col("_known"), "left")
        orphan = F.col("_h").isNotNull() & F.col("_known").isNull()
        parts.append(joined.agg(
            F.sum(F.when(orphan, F.col("_rows")).otherwise(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).cast("long").alias("orphan_hashes"),
            F.sum(F.when(F.col("_h").isNull(), F.col("_rows")).otherwise(0)).cast("long")
            .alias("null_hash_rows"))
            .select(F.lit(name).alias("table_name"),
                    F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"),
                    "orphan_hashes",
                    F.coalesce("null_hash_rows", F.lit(0)).alias("null_hash_rows")))
    return union_all(parts)


def report_coverage(tables: Mapping[str, DataFrame], key: str = "Hash") -> DataFrame:
    """Per non-null report hash: tables_present, missing (table names without it, sorted) and
    rows_total. Each table is reduced to (hash, rows) first; a hash then gathers at most one
    entry per table."""
    names: Sequence[str] = sorted(tables)
    per_table = union_all(df.where(F.col(key).isNotNull()).groupBy(key)
                          .agg(F.count(F.lit(1)).alias("_rows"))
                          .select(key, F.lit(name).alias("_table"), "_rows")
                          for name, df in tables.items())
    return per_table.groupBy(key).agg(
        F.count(F.lit(1)).alias("tables_present"),
        F.array_except(F.array(*[F.lit(n) for n in names]), F.collect_set("_table"))
        .alias("missing"),
        F.sum("_rows").cast("long").alias("rows_total"))


def ingestion_daily_counts(ledger: DataFrame) -> DataFrame:
    """Per (UTC day of processed_at, company): files (rows) and distinct_hashes."""
    return ledger.groupBy(utc_date("processed_at").alias("day"), "company").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("file_hash").alias("distinct_hashes"))


def inventory_by_company(objects: DataFrame, suffix: str = policy.REPORT_SUFFIX) -> DataFrame:
    """Per company token of report file names ('.pdf' in any case): objects, bytes and
    distinct_contents."""
    reports = objects.where(F.lower(F.col("name")).endswith(suffix.lower()))
    return reports.groupBy(F.substring_index(base_name("name"), "_", 1).alias("token")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("long").alias("bytes"),
        F.count_distinct(sha256_hex("content")).alias("distinct_contents"))


def normalized_text(col: str) -> Column:
    """Lower case without surrounding blanks: the form two spellings of one name share."""
    return F.lower(F.trim(F.col(col)))


def collection_name_variants(ledger: DataFrame) -> DataFrame:
    """Collections stored under more than one spelling (case or surrounding blanks).

    collection (the normalised name), spellings (the stored forms, sorted), variants (their
    number) and rows (ledger rows under any of them). Rows are reduced to one per spelling first,
    so a collection gathers only its distinct spellings.
    """
    spellings = ledger.where(F.col("collection_name").isNotNull()) \
        .groupBy("collection_name").agg(F.count(F.lit(1)).alias("_rows"))
    grouped = spellings.groupBy(normalized_text("collection_name").alias("collection")).agg(
        F.array_sort(F.collect_list("collection_name")).alias("spellings"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("_rows").cast("long").alias("rows"))
    return grouped.where(F.col("variants") > 1)


def repairable_metric_hashes(tables: Mapping[str, DataFrame], known: DataFrame,
                             key: str = "Hash") -> DataFrame:
    """Metric rows whose hash matches no known report as stored but does once trimmed and
    lower-cased: table_name, Hash (as stored), repaired_hash, rows."""
    k = known.select(F.col("file_hash").alias("_known")).distinct()
    parts = []
    for name, df in tables.items():
        per_hash = df.where(F.col(key).isNotNull()).groupBy(key) \
            .agg(F.count(F.lit(1)).alias("rows"))
        unknown = per_hash.join(k, F.col(key) == F.col("_known"), "left_anti")
        fixed = unknown.withColumn("repaired_hash", normalized_text(key)) \
            .join(k, F.col("repaired_hash") == F.col("_known"), "left_semi")
        parts.append(fixed.select(F.lit(name).alias("table_name"), F.col(key).alias("Hash"),
                                  "repaired_hash", "rows"))
    return union_all(parts)


def duplicate_content_members(digests: DataFrame) -> DataFrame:
    """One row per object (of :func:`content_digests`) whose bytes are stored more than once: file_hash, name, copies and
    the group's wasted_bytes. The exploded form of duplicate_content_groups: every row stays
    small however many copies a content has, and group sizes come from a map-side aggregate."""
    return digests.join(_repeated_contents(digests), F.col("file_hash") == F.col("_hash")) \
        .select("file_hash", "name", "copies", "wasted_bytes")


def reconcile_reports(objects: DataFrame, ledger: DataFrame, metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Per report hash: objects, ledger_entries, metric_tables and the next_step still missing.

    Reports are PDF contents of the lake, ledger entries and hashes of metric rows. Each source is
    counted per hash before they are put together.
    """
    zero = F.lit(0).cast("long")

    def part(rows: DataFrame, file_hash: Column, **counts: Column) -> DataFrame:
        names = ("objects", "pdfs", "ledger_entries", "metric_tables")
        return rows.select(file_hash.alias("file_hash"), *(counts.get(n, zero).cast("long").alias(n) for n in names))

    one = F.lit(1)
    parts = [part(objects, sha256_hex("content"), objects=one, pdfs=F.lower("name").endswith(".pdf").cast("int")),
             part(ledger, F.col("file_hash"), ledger_entries=one)]
    parts += [part(df.select("Hash").distinct(), F.col("Hash"), metric_tables=one) for df in metrics.values()]
    step = F.when(F.col("objects") == 0, "find_source").when(F.col("ledger_entries") == 0, "ingest") \
        .when(F.col("metric_tables") == 0, "extract").otherwise("none")
    return union_all(parts).where("file_hash is not null").groupBy("file_hash") \
        .agg(*(F.sum(c).alias(c) for c in ("objects", "pdfs", "ledger_entries", "metric_tables"))) \
        .where("pdfs + ledger_entries + metric_tables > 0").drop("pdfs").withColumn("next_step", step)


def listing_drift(manifest: DataFrame, store: DataFrame) -> DataFrame:
    """Objects on which the lake's manifest and the store's own listing differ, and how."""
    sides = [df.select("name", F.col("size").alias(f"{side}_size"), F.col("time_created").alias(f"{side}_time"),
                       F.lit(True).alias(side)) for side, df in (("manifest", manifest), ("store", store))]
    same = F.col("manifest_size").eqNullSafe(F.col("store_size")) & F.col("manifest_time").eqNullSafe(F.col("store_time"))
    drift = F.when(F.col("store").isNull(), "gone").when(F.col("manifest").isNull(), "unlisted").when(~same, "changed")
    return sides[0].join(sides[1], "name", "full").withColumn("drift", drift).where("drift is not null") \
        .select("name", "drift", "manifest_size", "store_size", "manifest_time", "store_time")
