"""The one-row run log of maintenance and the governance report row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.functions.columns import to_utc
from lakesteward.schemas import GOVERNANCE_REPORT, MAINTENANCE_LOG


def maintenance_run_id(as_of: datetime) -> str:
    return f"maint_{to_utc(as_of):%Y%m%d_%H%M%S}"


def governance_report_id(as_of: datetime) -> str:
    return f"gov_{to_utc(as_of):%Y%m%d}"


def maintenance_summary(spark: SparkSession, as_of: datetime, duplicates_found: int,
                        scd_changes: int, scd1_applied: int, snapshots_count: int,
                        tables_checked: int, failed: bool = False) -> DataFrame:
    """The maintenance log row from the step totals (each already reduced to one number)."""
    row = (maintenance_run_id(as_of), to_utc(as_of), int(duplicates_found), int(scd_changes),
           int(scd1_applied), int(snapshots_count), int(tables_checked),
           "failed" if failed else "completed")
    return spark.createDataFrame([row], MAINTENANCE_LOG)


def governance_report(spark: SparkSession, as_of: datetime, gcs_objects: int,
                      gcs_size_mb: float, bq_tables: int, deleted_objects: int,
                      rgpd_status: str | None, rgpd_violations: int,
                      catalog_entries: int) -> DataFrame:
    """The governance report row; the compliance status reads 'UNKNOWN' when it did not run."""
    row = (governance_report_id(as_of), to_utc(as_of), int(gcs_objects), float(gcs_size_mb),
           int(bq_tables), int(deleted_objects), rgpd_status or "UNKNOWN", int(rgpd_violations),
           int(catalog_entries))
    return spark.createDataFrame([row], GOVERNANCE_REPORT)
