"""Finding the incoming reports whose bytes were never ingested, and what to record for them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.functions import as_of_literal, base_name, sha256_hex
from lakesteward.functions.columns import to_utc


def select_incoming(objects: DataFrame, prefix: str = policy.INCOMING_PREFIX,
                    suffix: str = policy.REPORT_SUFFIX) -> DataFrame:
    """Objects under ``prefix`` (at any depth) whose name ends with ``suffix``, case-sensitive.

    Both tests are plain string predicates, so Parquet scans receive them as pushed filters.
    """
    return objects.where(F.col("name").startswith(prefix) & F.col("name").endswith(suffix))


def fingerprint_objects(objects: DataFrame) -> DataFrame:
    """name, file_name (last path segment) and file_hash (hex SHA-256 of the bytes)."""
    return objects.select("name", base_name("name").alias("file_name"),
                          sha256_hex("content").alias("file_hash"))


def known_hashes(ledger: DataFrame) -> DataFrame:
    """Distinct non-null hashes already recorded in the ledger, whatever company or name."""
    return ledger.where(F.col("file_hash").isNotNull()).select("file_hash").distinct()


def new_objects(fingerprints: DataFrame, ledger: DataFrame,
                within_batch: bool = False) -> DataFrame:
    """Fingerprinted objects whose hash is not in the ledger (an anti-join on the hash).

    Copies inside the batch all stay, since the known set is not updated during the pass; with
    ``within_batch`` only the smallest name per hash is kept. The anti-join is sized at run time
    by adaptive execution, which also splits a hash held by many copies.
    """
    new = fingerprints.join(known_hashes(ledger), "file_hash", "left_anti") \
        .select("name", "file_name", "file_hash")
    if not within_batch:
        return new
    first = new.groupBy("file_hash").agg(F.min(F.struct("name", "file_name")).alias("o"))
    return first.select(F.col("o.name").alias("name"), F.col("o.file_name").alias("file_name"),
                        "file_hash")


def audit_rows(new: DataFrame, collection: str, as_of: datetime) -> DataFrame:
    """The ledger rows a run records: its collection, the file, and the run time in seconds."""
    stamp = to_utc(as_of).replace(microsecond=0)
    return new.select(F.lit(collection).alias("collection_name"), "file_name", "file_hash",
                      as_of_literal(stamp).alias("processed_at"))


def archive_prefix_for(as_of: datetime, prefix: str = policy.ARCHIVE_PREFIX) -> str:
    """The dated archive folder of a run: ``processed/pdfs/YYYY/MM/DD/``."""
    return f"{prefix}{to_utc(as_of):%Y/%m/%d}/"


def archive_plan(new: DataFrame, listing: DataFrame, as_of: datetime,
                 prefix: str = policy.ARCHIVE_PREFIX) -> DataFrame:
    """Where each new file goes: src (its real name), dst (dated archive + file name), collision
    and file_hash.

    A destination collides when two files share it or when it already names a lake object;
    colliding files are left where they are rather than overwriting anything.
    """
    plan = new.select(F.col("name").alias("src"),
                      F.concat(F.lit(archive_prefix_for(as_of, prefix)), F.col("file_name"))
                      .alias("dst"), "file_hash")
    shared = plan.groupBy("dst").agg(F.count(F.lit(1)).alias("_claims"))
    taken = listing.select(F.col("name").alias("dst")).distinct() \
        .withColumn("_taken", F.lit(True))
    return plan.join(shared, "dst").join(taken, "dst", "left").select(
        "src", "dst", ((F.col("_claims") > 1) | F.col("_taken").isNotNull()).alias("collision"),
        "file_hash")
