"""Command line: run the jobs (or one query) with spark-submit or python -m lakesteward.

    python -m lakesteward ingest   --lake /data/lake --ledger /data/wh/hash_ledger.parquet
    python -m lakesteward process  --lake /data/lake --warehouse /data/wh
    python -m lakesteward load     --workbooks /data/workbooks.parquet --warehouse /data/wh
    python -m lakesteward maintain --warehouse /data/wh --as-of 2024-02-01T02:00:00
    python -m lakesteward govern   --warehouse /data/wh --output /data/governance
    python -m lakesteward query detect_revisions --warehouse /data/wh --output /data/out
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from lakesteward import policy
from lakesteward.plans import audit, governance, ingestion, maintenance, reports, streams
from lakesteward.session import build_session

# Read-only queries over a warehouse folder, by name.
QUERIES = {
    **{n: getattr(governance, n) for n in (
        "list_objects", "inventory_by_prefix", "inventory_by_extension", "inventory_totals",
        "lake_growth_by_day", "approx_size_quantiles", "inventory_by_company",
        "duplicate_content_groups", "duplicate_content_members", "profile_tables", "classify_tables", "expired_objects",
        "retention_summary", "compliance_checks")},
    **{n: getattr(ingestion, n) for n in (
        "read_ledger", "select_incoming", "fingerprint_objects", "known_hashes", "new_objects",
        "new_objects_within_batch", "audit_rows", "archive_plan")},
    **{n: getattr(audit, n) for n in (
        "ledger_repeat_hashes", "orphan_ledger_entries", "unregistered_archived_reports",
        "stale_unseen_incoming", "changed_in_place", "orphan_metric_rows", "report_coverage",
        "ingestion_daily_counts", "collection_name_variants", "repairable_metric_hashes")},
    **{n: getattr(maintenance, n) for n in (
        "check_freshness", "check_not_null", "check_not_null_all", "duplicate_report",
        "dedup_rows", "metric_null_profile", "freshness_by_table", "rank_revisions",
        "detect_revisions", "latest_metric_values", "revisions_by_metric", "revision_magnitude",
        "approx_reports_per_year", "approx_emission_quantiles", "union_ledgers",
        "collection_rollup", "rebuild_collection_history")},
    "extract_report_metrics": reports.extract_report_metrics,
    "index_report_vectors": reports.index_report_vectors,
    "streaming_inventory": streams.streaming_inventory,
    "streaming_revisions": streams.streaming_revisions,
    "streaming_dedup_metrics": streams.streaming_dedup_metrics,
}


def _time(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakesteward")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest", help="record and archive new incoming reports")
    p.add_argument("--lake", required=True)
    p.add_argument("--ledger", required=True)
    p.add_argument("--collection", default=policy.DEFAULT_COLLECTION)
    p.add_argument("--as-of")
    p = sub.add_parser("process", help="index, extract, record and archive new reports")
    p.add_argument("--lake", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--as-of")
    p = sub.add_parser("load", help="load workbooks of extracted metrics, a table of name, time_created and content")
    p.add_argument("--workbooks", required=True)
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("maintain", help="gates, dedup, snapshots, type 1 and type 2 updates")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--as-of")
    p = sub.add_parser("govern", help="inventories, catalog, retention, report")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--as-of")
    p.add_argument("--delete", action="store_true", help="really retire expired objects")
    p.add_argument("--lake")
    p.add_argument("--retention-root")
    p = sub.add_parser("query", help="run one read-only query and write it as Parquet")
    p.add_argument("name", choices=sorted(QUERIES))
    p.add_argument("--warehouse", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "ingest":
        new = ingestion.run_ingestion(spark, args.lake, args.ledger, args.collection,
                                      _time(args.as_of))
        print(f"{new.count()} new files")
    elif args.command == "process":
        reports.process_new_reports(spark, args.lake, args.warehouse, as_of=_time(args.as_of)).show(truncate=False)
    elif args.command == "load":
        reports.load_extracted_metrics(spark, spark.read.parquet(args.workbooks), args.warehouse).show(truncate=False)
    elif args.command == "maintain":
        maintenance.run_maintenance(spark, args.warehouse, _time(args.as_of)).show(truncate=False)
    elif args.command == "govern":
        governance.run_governance(spark, args.warehouse, _time(args.as_of), args.output,
                                  dry_run=not args.delete, lake_root=args.lake,
                                  retention_root=args.retention_root).show(truncate=False)
    else:
        QUERIES[args.name](spark, args.warehouse).write.mode("errorifexists") \
            .parquet(args.output)


if __name__ == "__main__":
    main()
