"""Daily ingestion: incoming reports whose bytes the ledger does not know are recorded in the
ledger and archived by date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.operators import ingest
from lakesteward.operators.ingest import archive_prefix_for
from lakesteward.plans import warehouse as wh
from lakesteward.schemas import LEDGER, NEW_FILE
from lakesteward.session import fresh_run_dir
from lakesteward.sources import tables
from lakesteward.sources.files import move_objects
from lakesteward.sources.objects import list_files, read_objects

AS_OF = policy.EXAMPLE_AS_OF
COLLECTION = policy.DEFAULT_COLLECTION


def read_ledger(spark: SparkSession, folder: str, name: str = "hash_ledger") -> DataFrame:
    """The hash ledger with its declared schema; missing reads as empty, corrupt fails."""
    return wh.ledger(spark, folder, name)


def select_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Lake objects ingestion takes in: under 'incoming/' and named '*.pdf' (case-sensitive)."""
    objects = wh.lake_manifest(spark, folder)
    return ingest.select_incoming(objects).select("name", "size", "time_created")


def _fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.fingerprint_objects(ingest.select_incoming(wh.lake_manifest(spark, folder)))


def fingerprint_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Base name and SHA-256 of every incoming PDF."""
    return _fingerprints(spark, folder)


def known_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hashes already ingested, over every company ledger."""
    return ingest.known_hashes(wh.ledger(spark, folder))


def new_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming PDFs whose bytes were never ingested (copies in the batch all kept)."""
    return ingest.new_objects(_fingerprints(spark, folder), wh.ledger(spark, folder))


def new_objects_within_batch(spark: SparkSession, folder: str) -> DataFrame:
    """New incoming PDFs with copies in the batch collapsed to the smallest name per hash."""
    return ingest.new_objects(_fingerprints(spark, folder), wh.ledger(spark, folder),
                              within_batch=True)


def audit_rows(spark: SparkSession, folder: str, collection: str = COLLECTION,
               as_of: datetime = AS_OF) -> DataFrame:
    """The ledger rows one ingestion run records for its new files."""
    return ingest.audit_rows(new_objects(spark, folder), collection, as_of)


def archive_plan(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """src, dst and collision of each new file in the dated archive."""
    out = fresh_run_dir(spark, "archive-plan")
    tables.replace_table(new_objects(spark, folder), f"{out}/new_files", NEW_FILE)  # contents are hashed once
    new = tables.read_table(spark, f"{out}/new_files", NEW_FILE)
    listing = wh.lake_manifest(spark, folder).select("name")
    return ingest.archive_plan(new, listing, as_of).drop("file_hash")


def append_ledger(spark: SparkSession, new: DataFrame, ledger_path: str,
                  collection: str = COLLECTION, as_of: datetime = AS_OF,
                  company: str | None = None) -> None:
    """Append one ledger row per new file, creating the ledger with its schema if absent.

    ``new`` should already be materialised: once the rows are appended, a lazy anti-join
    against the same ledger would find nothing.
    """
    rows = ingest.audit_rows(new, collection, as_of).withColumn("company", F.lit(company))
    tables.append_table(rows, ledger_path, LEDGER)


def record_new_files(spark: SparkSession, lake_root: str, ledger_path: str, run_dir: str,
                     collection: str = COLLECTION, as_of: datetime = AS_OF,
                     prefix: str = policy.INCOMING_PREFIX, suffix: str = policy.REPORT_SUFFIX) -> DataFrame:
    """Find the new files of a lake, plan their archiving and record them in the ledger.

    The new files and the plan are written to ``run_dir`` before the ledger changes, so that a run
    which stops at any later point can be finished from there.
    """
    # Names are filtered on the listing, so only candidate files are read.
    listing = ingest.select_incoming(list_files(spark, lake_root, prefix), prefix, suffix)
    candidates = read_objects(listing, lake_root)
    ledger = tables.read_table(spark, ledger_path, LEDGER, missing_ok=True)
    found = ingest.new_objects(ingest.fingerprint_objects(candidates), ledger)
    tables.replace_table(found, f"{run_dir}/new_files", NEW_FILE)
    new = tables.read_table(spark, f"{run_dir}/new_files", NEW_FILE)
    if not new.isEmpty():
        taken = list_files(spark, lake_root, archive_prefix_for(as_of)).select("name")
        tables.replace_table(ingest.archive_plan(new, taken, as_of), f"{run_dir}/archive_plan")
        append_ledger(spark, new, ledger_path, collection, as_of)
    return new


def archive_files(spark: SparkSession, lake_root: str, run_dir: str) -> DataFrame:
    """Move the files of a run's archive plan; returns the status of each, kept in ``run_dir``."""
    plan = tables.read_table(spark, f"{run_dir}/archive_plan")
    tables.replace_table(move_objects(plan, lake_root), f"{run_dir}/archive_status")
    return tables.read_table(spark, f"{run_dir}/archive_status")


def run_ingestion(spark: SparkSession, lake_root: str, ledger_path: str,
                  collection: str = COLLECTION, as_of: datetime = AS_OF,
                  run_dir: str | None = None, prefix: str = policy.INCOMING_PREFIX,
                  suffix: str = policy.REPORT_SUFFIX) -> DataFrame:
    """The batch ingestion job over a lake of files; returns the new files (name, file_name,
    file_hash).

    Incoming files whose bytes the ledger does not know (a missing ledger is empty, an unreadable
    one fails) are recorded there and moved to the dated archive. Known files stay where they are.
    A run that stopped is finished by ``recover_ingestion`` with the same ``run_dir``.
    """
    out = run_dir or fresh_run_dir(spark, "ingestion")
    new = record_new_files(spark, lake_root, ledger_path, out, collection, as_of, prefix, suffix)
    if not new.isEmpty():
        archive_files(spark, lake_root, out)
    return new


def recover_ingestion(spark: SparkSession, lake_root: str, ledger_path: str, run_dir: str,
                      collection: str = COLLECTION, as_of: datetime = AS_OF) -> DataFrame:
    """Finish a run that stopped after planning: src, dst, status and ledger_rows of each file.

    Files that the ledger lacks are recorded, files that were not moved go where the stopped run
    had planned. ``ledger_rows`` counts the ledger's rows with the file's name and hash.
    """
    new = tables.read_table(spark, f"{run_dir}/new_files", NEW_FILE)
    unrecorded = ingest.new_objects(new, tables.read_table(spark, ledger_path, LEDGER, missing_ok=True))
    if not unrecorded.isEmpty():
        append_ledger(spark, unrecorded, ledger_path, collection, as_of)
    status = archive_files(spark, lake_root, run_dir)
    recorded = tables.read_table(spark, ledger_path, LEDGER).groupBy("file_name", "file_hash") \
        .agg(F.count("*").alias("ledger_rows"))
    return status.join(new.withColumnRenamed("name", "src"), "src") \
        .join(recorded, ["file_name", "file_hash"], "left") \
        .select("src", "dst", "status", F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"))


def initial_ingestion(spark: SparkSession, lake_root: str, ledger_path: str,
                      collection: str = COLLECTION, as_of: datetime = AS_OF,
                      run_dir: str | None = None) -> DataFrame:
    """First run, before any ledger exists: every incoming PDF is new and the ledger is created
    from them."""
    if tables.table_exists(ledger_path):
        raise ValueError(f"a ledger already exists at {ledger_path}")
    return run_ingestion(spark, lake_root, ledger_path, collection, as_of, run_dir)

