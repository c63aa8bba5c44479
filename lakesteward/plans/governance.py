"""Weekly governance over a warehouse folder: lake and warehouse inventories, catalog,
retention and the register-of-processing check, then one report row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.operators import approx, governance as gov, integrity
from lakesteward.operators.reports import governance_report as report_row
from lakesteward.plans import warehouse as wh
from lakesteward.schemas import DATA_CATALOG, GOVERNANCE_REPORT
from lakesteward.session import fresh_run_dir
from lakesteward.sources import tables
from lakesteward.sources.objects import list_objects as listing_of

AS_OF = policy.EXAMPLE_AS_OF


def lake_listing(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """The complete lake listing (name, size, time_created) from the lake manifest."""
    return listing_of(wh.lake_manifest(spark, folder), prefix)


def list_objects(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Metadata of every lake object under ``prefix`` without reading any bytes."""
    return lake_listing(spark, folder, prefix)


def inventory_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Objects and MB per top-level lake zone."""
    return gov.inventory_by_prefix(lake_listing(spark, folder))


def inventory_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Objects per file extension of the whole object name."""
    return gov.inventory_by_extension(lake_listing(spark, folder))


def inventory_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Objects, MB, oldest and newest creation time of the whole lake."""
    return gov.inventory_totals(lake_listing(spark, folder))


def lake_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Objects and bytes created per UTC day in each zone."""
    return gov.lake_growth_by_day(lake_listing(spark, folder))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of object size per zone."""
    return approx.approx_size_quantiles(lake_listing(spark, folder))


def inventory_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Report objects, bytes and distinct contents per company token of the file names."""
    return integrity.inventory_by_company(wh.lake_manifest(spark, folder))


def _content_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Name, hash and length of each lake object, stored so that contents are read once."""
    path = f"{fresh_run_dir(spark, 'digests')}/digests"
    tables.replace_table(integrity.content_digests(wh.lake_manifest(spark, folder)), path)
    return tables.read_table(spark, path)


def duplicate_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of lake objects holding identical bytes under different names."""
    return integrity.duplicate_content_groups(_content_digests(spark, folder))


def profile_tables(spark: SparkSession, folder: str,
                   names: Sequence[str] = policy.WAREHOUSE_TABLES) -> DataFrame:
    """Rows, stored MB, field count, last change and description of each warehouse table."""
    frames = wh.load_many(spark, folder, names)
    stats = {n: wh.storage_stats(wh.table_path(folder, n)) for n in names}
    return gov.profile_tables(frames, stats)


def classify_tables(spark: SparkSession, folder: str,
                    names: Sequence[str] = policy.WAREHOUSE_TABLES,
                    classification: Mapping[str, str] | None = None) -> DataFrame:
    """Sensitivity class of each warehouse table by exact name."""
    return gov.classify_tables(profile_tables(spark, folder, names), gov.policy_frame(spark, classification)) \
        .select("name", "classification")


def discover_tables(spark: SparkSession, folder: str, descriptions: Mapping[str, str] | None = None,
                    classification: Mapping[str, str] | None = None) -> DataFrame:
    """Rows, fields, class and description of every table that the warehouse folder holds."""
    frames = wh.load_many(spark, folder, wh.table_names(folder))
    stats = {n: (*wh.storage_stats(wh.table_path(folder, n))[:2], (descriptions or {}).get(n, "")) for n in frames}
    return gov.classify_tables(gov.profile_tables(frames, stats), gov.policy_frame(spark, classification)) \
        .select("name", "row_count", "schema_fields", "classification", "description")


def catalog_entries(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                    names: Sequence[str] = policy.WAREHOUSE_TABLES) -> DataFrame:
    profiled = profile_tables(spark, folder, names)
    classified = gov.classify_tables(profiled, gov.policy_frame(spark))
    return gov.build_catalog(gov.inventory_by_prefix(lake_listing(spark, folder)), classified,
                             as_of)


def build_catalog(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                  catalog_path: str | None = None) -> DataFrame:
    """Rebuild the data catalog table (an empty catalog keeps the old one) and read it back."""
    path = catalog_path or f"{fresh_run_dir(spark, 'catalog')}/data_catalog"
    tables.replace_table(catalog_entries(spark, folder, as_of), path, DATA_CATALOG,
                         skip_empty=True)
    return tables.read_table(spark, path, DATA_CATALOG, missing_ok=True)


def expired_objects(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Lake objects past their zone's retention period."""
    return gov.expired_objects(lake_listing(spark, folder), gov.retention_rules(spark, as_of))


def retention_summary(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Expired objects per retention rule, with the stale-incoming warning flag."""
    rules = gov.retention_rules(spark, as_of)
    return gov.retention_summary(gov.expired_objects(lake_listing(spark, folder), rules), rules)


def compliance_checks(spark: SparkSession, folder: str, ledger_name: str = "hash_ledger"
                      ) -> DataFrame:
    """The register check (the ledger can be counted) and the declared personal-data rule."""
    return compliance_from_path(spark, wh.table_path(folder, ledger_name))


def compliance_from_path(spark: SparkSession, ledger_path: str) -> DataFrame:
    try:
        n = tables.read_table(spark, ledger_path).count()
        first = (policy.LEDGER_RULE, "OK", policy.LEDGER_DETAIL.format(n=n))
    except Exception as exc:
        first = (policy.LEDGER_RULE, "VIOLATION", str(exc))
    overall = "COMPLIANT" if first[1] == "OK" else "NON_COMPLIANT"
    rows = [(*first, overall),
            (policy.PERSONAL_DATA_RULE, "OK", policy.PERSONAL_DATA_DETAIL, overall)]
    return spark.createDataFrame(rows, "rule string, status string, detail string, "
                                       "overall_status string")


def run_governance(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                   output: str | None = None, dry_run: bool = True, lake_root: str | None = None,
                   retention_root: str | None = None,
                   names: Sequence[str] = policy.WAREHOUSE_TABLES) -> DataFrame:
    """The weekly governance run; returns the report row as appended.

    One listing feeds the inventories, the catalog and the retention plan, all describing the
    lake before any deletion. The catalog is replaced (kept when empty), the retention plan is
    written, objects are deleted only when ``dry_run`` is false (which needs the lake's
    ``lake_root`` and a ``retention_root``), and one report row is appended.
    """
    from lakesteward.sources.files import delete_objects
    out = output or fresh_run_dir(spark, "governance")
    listing = lake_listing(spark, folder)
    totals = gov.inventory_totals(listing).first()
    prefixes = gov.inventory_by_prefix(listing)
    profiled = profile_tables(spark, folder, names)
    classified = gov.classify_tables(profiled, gov.policy_frame(spark))
    catalog = gov.build_catalog(prefixes, classified, as_of)
    tables.replace_table(catalog, f"{out}/data_catalog", DATA_CATALOG, skip_empty=True)
    catalog_count = tables.read_table(spark, f"{out}/data_catalog", DATA_CATALOG,
                                      missing_ok=True).count()
    rules = gov.retention_rules(spark, as_of)
    tables.replace_table(gov.expired_objects(listing, rules), f"{out}/retention_plan")
    plan = tables.read_table(spark, f"{out}/retention_plan")
    deleted = 0
    if not dry_run:
        statuses = delete_objects(plan, lake_root, dry_run=False, retention_root=retention_root)
        tables.replace_table(statuses, f"{out}/retention_status")
        deleted = tables.read_table(spark, f"{out}/retention_status") \
            .where(F.col("status") == "deleted").count()
    try:
        compliance = compliance_checks(spark, folder).collect()
        status = compliance[0]["overall_status"]
        violations = sum(1 for r in compliance if r["status"] != "OK")
    except Exception:
        status, violations = None, 0
    row = report_row(spark, as_of, totals["total_objects"], totals["total_size_mb"],
                     profiled.count(), deleted, status, violations, catalog_count)
    tables.append_table(row, f"{out}/governance_report", GOVERNANCE_REPORT)
    return tables.conform(row, GOVERNANCE_REPORT)


def governance_report(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The report row of a dry governance run, appended to the report table and read back."""
    return run_governance(spark, folder, as_of)


def duplicate_content_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every lake object whose bytes are stored more than once, one row each."""
    return integrity.duplicate_content_members(_content_digests(spark, folder))
