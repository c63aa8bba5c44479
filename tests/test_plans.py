"""Physical plans keep to the intended shape: pruned scans, pushed filters, no Python in the
hot paths, and a top-two window that limits rows before its shuffle."""

from lakesteward.plans import governance, ingestion, maintenance
from tests.conftest import data


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_reads_no_content(spark):
    plan = plan_of(governance.inventory_by_prefix(spark, data("sf0.01")))
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_incoming_filters_reach_the_scan(spark):
    plan = plan_of(ingestion.select_incoming(spark, data("sf0.01")))
    assert "PushedFilters" in plan and "StringStartsWith(name,incoming/)" in plan
    assert "StringEndsWith(name,.pdf)" in plan


def test_revision_detection_limits_each_key_before_the_shuffle(spark):
    plan = plan_of(maintenance.detect_revisions(spark, data("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange") == 1


def test_no_python_functions_in_table_queries(spark):
    for fn in (maintenance.detect_revisions, maintenance.duplicate_report,
               ingestion.new_objects, governance.inventory_totals,
               maintenance.latest_metric_values, maintenance.rebuild_collection_history):
        plan = plan_of(fn(spark, data("sf0.01")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__
