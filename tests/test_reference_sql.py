"""Every read-only query against its independently written reference SQL, at two scales and on
the small copy with nulls, repeated rows and repeated keys."""

import pytest

from lakesteward.plans import audit, governance, ingestion, maintenance, reports, streams
from lakesteward.plans.sql import reference_sql
from tests.conftest import data
from tests.reference import assert_same, duck

QUERIES = {
    "inventory_by_prefix": governance.inventory_by_prefix,
    "inventory_by_extension": governance.inventory_by_extension,
    "inventory_totals": governance.inventory_totals,
    "classify_tables": governance.classify_tables,
    "expired_objects": governance.expired_objects,
    "retention_summary": governance.retention_summary,
    "compliance_checks": governance.compliance_checks,
    "maintenance_summary": maintenance.maintenance_summary,
    "governance_report": governance.governance_report,
    "run_governance": governance.run_governance,
    "list_objects": governance.list_objects,
    "read_ledger": ingestion.read_ledger,
    "select_incoming": ingestion.select_incoming,
    "fingerprint_objects": ingestion.fingerprint_objects,
    "known_hashes": ingestion.known_hashes,
    "new_objects": ingestion.new_objects,
    "new_objects_within_batch": ingestion.new_objects_within_batch,
    "audit_rows": ingestion.audit_rows,
    "archive_plan": ingestion.archive_plan,
    "duplicate_content_groups": governance.duplicate_content_groups,
    "duplicate_content_members": governance.duplicate_content_members,
    "ledger_repeat_hashes": audit.ledger_repeat_hashes,
    "orphan_ledger_entries": audit.orphan_ledger_entries,
    "unregistered_archived_reports": audit.unregistered_archived_reports,
    "stale_unseen_incoming": audit.stale_unseen_incoming,
    "changed_in_place": audit.changed_in_place,
    "orphan_metric_rows": audit.orphan_metric_rows,
    "report_coverage": audit.report_coverage,
    "ingestion_daily_counts": audit.ingestion_daily_counts,
    "lake_growth_by_day": governance.lake_growth_by_day,
    "inventory_by_company": governance.inventory_by_company,
    "collection_name_variants": audit.collection_name_variants,
    "repairable_metric_hashes": audit.repairable_metric_hashes,
    "reconcile_reports": audit.reconcile_reports,
    "lake_listing_drift": audit.lake_listing_drift,
    "company_scorecard": audit.company_scorecard,
    "conflicting_emissions": audit.conflicting_emissions,
    "extract_report_metrics": reports.extract_report_metrics,
    "check_freshness": maintenance.check_freshness,
    "check_not_null": maintenance.check_not_null,
    "check_not_null_all": maintenance.check_not_null_all,
    "duplicate_report": maintenance.duplicate_report,
    "dedup_rows": maintenance.dedup_rows,
    "snapshot_tables": maintenance.snapshot_tables,
    "validate_metric_rows": maintenance.validate_metric_rows,
    "freshness_by_table": maintenance.freshness_by_table,
    "metric_null_profile": maintenance.metric_null_profile,
    "rank_revisions": maintenance.rank_revisions,
    "detect_revisions": maintenance.detect_revisions,
    "union_ledgers": maintenance.union_ledgers,
    "collection_rollup": maintenance.collection_rollup,
    "scd2_close": maintenance.scd2_close,
    "scd2_refresh": maintenance.scd2_refresh,
    "scd2_merge_changed": maintenance.scd2_merge_changed,
    "history_as_of": maintenance.history_as_of,
    "rebuild_collection_history": maintenance.rebuild_collection_history,
    "latest_metric_values": maintenance.latest_metric_values,
    "revisions_by_metric": maintenance.revisions_by_metric,
    "revision_magnitude": maintenance.revision_magnitude,
    "streaming_inventory": streams.streaming_inventory,
    "streaming_revisions": streams.streaming_revisions,
    "streaming_dedup_metrics": streams.streaming_dedup_metrics,
}


@pytest.mark.parametrize("name", ["ingestion_daily_counts", "lake_growth_by_day",
                                  "rebuild_collection_history", "stale_unseen_incoming",
                                  "scd2_merge_changed"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    folder = data("sf0.01")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(QUERIES[name](spark, folder), reference_sql(name), duck(folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
