"""Cross-checks between the lake, the ledger and the warehouse, and ingestion activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward import policy
from lakesteward.operators import companies, ingest, integrity
from lakesteward.plans import warehouse as wh

AS_OF = policy.EXAMPLE_AS_OF


def ledger_repeat_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Content recorded more than once in the ledgers."""
    return integrity.ledger_repeat_hashes(wh.ledger(spark, folder))


def orphan_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries whose bytes exist nowhere in the lake any more."""
    return integrity.orphan_ledger_entries(wh.ledger(spark, folder), wh.lake_manifest(spark, folder))


def unregistered_archived_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Archived reports whose bytes no ledger records."""
    return integrity.unregistered_archived_reports(wh.lake_manifest(spark, folder),
                                                   wh.ledger(spark, folder))


def stale_unseen_incoming(spark: SparkSession, folder: str, as_of: datetime = AS_OF
                          ) -> DataFrame:
    """New incoming reports that retention will delete before they are ingested."""
    return integrity.stale_unseen_incoming(wh.lake_manifest(spark, folder),
                                           wh.ledger(spark, folder), as_of)


def changed_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming files whose name the ledger knows under different bytes only."""
    fingerprints = ingest.fingerprint_objects(ingest.select_incoming(wh.lake_manifest(spark,
                                                                                      folder)))
    return integrity.changed_in_place(fingerprints, wh.ledger(spark, folder))


def orphan_metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric table, rows whose report hash matches no lake content and no ledger entry."""
    known = integrity.content_hashes(wh.lake_manifest(spark, folder)) \
        .unionByName(ingest.known_hashes(wh.ledger(spark, folder)))
    return integrity.orphan_metric_rows(wh.metric_tables(spark, folder), known)


def report_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which metric tables hold values of each report."""
    return integrity.report_coverage(wh.metric_tables(spark, folder))


def ingestion_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows and distinct hashes per UTC day and company ledger."""
    return integrity.ingestion_daily_counts(wh.ledger(spark, folder))


def collection_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger collections stored under several spellings."""
    return integrity.collection_name_variants(wh.ledger(spark, folder))


def repairable_metric_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Metric rows whose hash becomes a known report hash once trimmed and lower-cased."""
    known = integrity.content_hashes(wh.lake_manifest(spark, folder)) \
        .unionByName(ingest.known_hashes(wh.ledger(spark, folder)))
    return integrity.repairable_metric_hashes(wh.metric_tables(spark, folder), known)


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """For every report in lake, ledger or warehouse, which step of the flow is still missing."""
    return integrity.reconcile_reports(wh.lake_manifest(spark, folder), wh.ledger(spark, folder),
                                       wh.metric_tables(spark, folder))


def lake_listing_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that the manifest and the store's listing describe differently, or only one has."""
    return integrity.listing_drift(wh.lake_manifest(spark, folder), wh.load(spark, folder, "store_listing"))


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly figures of each company from all its reports, with the change in emissions."""
    return companies.company_scorecard(wh.load(spark, folder, "companies"), wh.load(spark, folder, "fiscal_years"),
                                       wh.load_many(spark, folder, companies.SCORECARD))


def conflicting_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Company years for which different reports give different emissions."""
    return companies.conflicting_emissions(wh.load(spark, folder, "fiscal_years"), wh.load(spark, folder, "env_metrics"))
