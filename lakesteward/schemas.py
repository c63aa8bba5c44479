"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _fields(*spec, not_null=()):
    return StructType([StructField(name, dtype, nullable=name not in not_null)
                       for name, dtype in spec])


# One lake object as the store lists it, with or without its bytes.
OBJECT_LISTING = _fields(("name", StringType()), ("size", LongType()),
                         ("time_created", TimestampType()))
LAKE_OBJECT = _fields(("name", StringType()), ("size", LongType()),
                      ("time_created", TimestampType()), ("content", BinaryType()))
# The manifest form of the lake: the listing plus content type and bytes.
LAKE_MANIFEST = _fields(("name", StringType()), ("size", LongType()),
                        ("time_created", TimestampType()), ("content_type", StringType()),
                        ("content", BinaryType()))

# The hash ledger of ingested files. ``company`` is the namespace of a company ledger; a run that
# writes its own namespace leaves it null.
LEDGER = _fields(("company", StringType()), ("collection_name", StringType()),
                 ("file_name", StringType()), ("file_hash", StringType()),
                 ("processed_at", TimestampType()))
AUDIT_ROW = _fields(("collection_name", StringType()), ("file_name", StringType()),
                    ("file_hash", StringType()), ("processed_at", TimestampType()))
NEW_FILE = _fields(("name", StringType()), ("file_name", StringType()),
                   ("file_hash", StringType()))

# A page of report text in the search index.
INDEX_ENTRY = _fields(("page_id", LongType()), ("file_hash", StringType()), ("page_no", IntegerType()),
                      ("text", StringType()), ("vector", ArrayType(FloatType())))
# What the daily flow did for a report, and what a workbook gave to a metric table.
PROCESSED_REPORT = _fields(("file_hash", StringType()), ("files", LongType()), ("pages", LongType()),
                           ("metric_rows", LongType()), ("figures", LongType()))
WORKBOOK_LOAD = _fields(("name", StringType()), ("table_name", StringType()), ("status", StringType()),
                        ("rows_loaded", LongType()), ("rows_rejected", LongType()), ("control_total", DoubleType()))

COLLECTION_HISTORY = _fields(
    ("collection_name", StringType()), ("company", StringType()), ("total_files", LongType()),
    ("total_companies", LongType()), ("last_hash", StringType()),
    ("valid_from", TimestampType()), ("valid_to", TimestampType()),
    ("is_current", BooleanType()),
    not_null=("collection_name", "valid_from"))

MAINTENANCE_LOG = _fields(
    ("run_id", StringType()), ("run_date", TimestampType()), ("duplicates_found", LongType()),
    ("scd_changes", LongType()), ("scd1_applied", LongType()), ("snapshots_count", LongType()),
    ("tables_checked", LongType()), ("status", StringType()))

DATA_CATALOG = _fields(
    ("catalog_id", StringType()), ("layer", StringType()), ("object_name", StringType()),
    ("object_type", StringType()), ("classification", StringType()), ("row_count", LongType()),
    ("size_mb", DoubleType()), ("schema_fields", LongType()), ("last_updated", TimestampType()),
    ("description", StringType()), ("owner", StringType()))

GOVERNANCE_REPORT = _fields(
    ("report_id", StringType()), ("report_date", TimestampType()), ("gcs_objects", LongType()),
    ("gcs_size_mb", DoubleType()), ("bq_tables", LongType()), ("deleted_objects", LongType()),
    ("rgpd_status", StringType()), ("rgpd_violations", LongType()),
    ("catalog_entries", LongType()))

TABLE_PROFILE = _fields(
    ("name", StringType()), ("row_count", LongType()), ("size_mb", DoubleType()),
    ("schema_fields", LongType()), ("modified", TimestampType()), ("description", StringType()))

RETENTION_RULE = _fields(("prefix", StringType()), ("max_days", IntegerType()))
CLASSIFICATION_RULE = _fields(("name", StringType()), ("classification", StringType()))
