"""The streaming jobs run once over a warehouse folder's tables, read as streams.

Each call starts its stream with an ``availableNow`` trigger, waits until everything present
has been processed, and returns what the sink holds. Checkpoints and sinks go to a fresh
folder under the shared checkpoint directory unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesteward import policy
from lakesteward.plans import warehouse as wh
from lakesteward.schemas import LEDGER
from lakesteward.session import fresh_run_dir
from lakesteward.sources import tables
from lakesteward.streaming.dedup import streaming_dedup
from lakesteward.streaming.ingest import ingest_stream as start_ingest
from lakesteward.streaming.inventory import streaming_inventory as start_inventory
from lakesteward.streaming.revisions import current_revisions
from lakesteward.streaming.revisions import streaming_revisions as start_revisions


def ingest_stream(spark: SparkSession, folder: str, run_dir: str | None = None,
                  collection: str = policy.DEFAULT_COLLECTION) -> DataFrame:
    """Stream the lake manifest through ingestion against the folder's ledger; returns the
    ledger rows the stream added (written to the run's own ledger)."""
    out = run_dir or fresh_run_dir(spark, "ingest-stream")
    start_ingest(spark, wh.table_path(folder, "lake_objects"), f"{out}/ledger",
                 f"{out}/checkpoint", collection,
                 also_known=[wh.table_path(folder, "hash_ledger")]).awaitTermination()
    return tables.read_table(spark, f"{out}/ledger", LEDGER, missing_ok=True) \
        .select("collection_name", "file_name", "file_hash", "processed_at")


def streaming_inventory(spark: SparkSession, folder: str, run_dir: str | None = None
                        ) -> DataFrame:
    """Stream the lake listing into a continuously rewritten inventory per zone."""
    out = run_dir or fresh_run_dir(spark, "inventory-stream")
    start_inventory(spark, wh.table_path(folder, "lake_objects"), f"{out}/inventory",
                    f"{out}/checkpoint").awaitTermination()
    return tables.read_table(spark, f"{out}/inventory")


def streaming_revisions(spark: SparkSession, folder: str, run_dir: str | None = None
                        ) -> DataFrame:
    """Stream the environmental metrics through revision detection."""
    out = run_dir or fresh_run_dir(spark, "revision-stream")
    source = wh.table_path(folder, "env_metrics")
    schema = spark.read.parquet(source).schema
    start_revisions(spark, source, schema, f"{out}/newest",
                    f"{out}/checkpoint").awaitTermination()
    return current_revisions(spark, f"{out}/newest")


def streaming_dedup_metrics(spark: SparkSession, folder: str, run_dir: str | None = None
                            ) -> DataFrame:
    """Stream the environmental metrics into the warehouse without whole-row copies."""
    out = run_dir or fresh_run_dir(spark, "dedup-stream")
    source = wh.table_path(folder, "env_metrics")
    schema = spark.read.parquet(source).schema
    streaming_dedup(spark, source, schema, f"{out}/sink", f"{out}/checkpoint",
                    identity=("load_seq",)).awaitTermination()
    return spark.read.schema(schema).parquet(f"{out}/sink")
