"""Daily warehouse maintenance: quality gates, duplicate removal, dated snapshots, revision
detection, type 1 and type 2 updates, and one run-log row."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.functions import as_of_literal
from lakesteward.functions.columns import to_utc
from lakesteward.operators import approx, history as hist, quality, revisions
from lakesteward.operators.reports import maintenance_summary as log_row
from lakesteward.plans import warehouse as wh
from lakesteward.schemas import COLLECTION_HISTORY, MAINTENANCE_LOG
from lakesteward.session import fresh_run_dir
from lakesteward.sources import tables

AS_OF = policy.EXAMPLE_AS_OF
# Run times of the two example history refreshes, and the cut of the first one's ledger.
HISTORY_T1 = datetime(2024, 1, 31, 2, tzinfo=timezone.utc)
HISTORY_T2 = datetime(2024, 2, 1, 2, tzinfo=timezone.utc)
FIRST_LEDGER_CUT = datetime(2023, 7, 1, tzinfo=timezone.utc)
POINT_IN_TIME = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)


def check_freshness(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Freshness gate on the fiscal-year list (a year no older than last year)."""
    return quality.check_freshness(wh.load(spark, folder, "fiscal_years"), as_of)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null gate as it runs in production: passes when any fiscal-year row has a year."""
    return quality.check_not_null(wh.load(spark, folder, "fiscal_years"))


def check_not_null_all(spark: SparkSession, folder: str) -> DataFrame:
    """Strict null gate: passes only when no fiscal-year row lacks a year."""
    return quality.check_not_null_all(wh.load(spark, folder, "fiscal_years"))


def duplicate_report(spark: SparkSession, folder: str,
                     names: Sequence[str] = policy.METRIC_TABLES) -> DataFrame:
    """Per metric table: the duplicate count by key and the rows whole-row dedup removes.

    Each table is counted by a job of its own; one that cannot be read gets the status 'error'.
    """
    counted = wh.per_table(
        lambda name: tuple(quality.duplicate_report({name: wh.load(spark, folder, name)}).first()), names)
    rows = [(name, None, None, "error") if isinstance(counted[name], BaseException) else counted[name]
            for name in names]
    return spark.createDataFrame(
        rows, "table_name string, duplicates_found bigint, rows_removed bigint, status string")


def _key_duplicates(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, int]:
    """The rows beyond one per report hash of each table that can be read."""
    found = wh.per_table(lambda name: quality.key_duplicates(wh.load(spark, folder, name)).first(), names)
    return {name: row["duplicates_found"] for name, row in found.items() if not isinstance(row, BaseException)}


def dedup_rows(spark: SparkSession, folder: str, name: str = "env_metrics") -> DataFrame:
    """The environmental metrics without whole-row copies."""
    return quality.dedup_rows(wh.load(spark, folder, name))


def metric_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and sentinel values per metric table and column."""
    return quality.metric_null_profile(wh.metric_tables(spark, folder))


def freshness_by_table(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Newest year, newest extraction and recent rows of each metric table."""
    return quality.freshness_by_table(wh.metric_tables(spark, folder), as_of)


def validate_metric_rows(spark: SparkSession, folder: str, output: str | None = None
                         ) -> DataFrame:
    """Write each metric table's clean rows (``clean/<table>``) and its quarantined rows,
    unchanged but for a table name and a reasons column (``quarantine/<table>``), under
    ``output``; return the count per table and reason."""
    out = output or fresh_run_dir(spark, "validation")
    frames = wh.metric_tables(spark, folder)

    def split(name: str) -> bool:
        df = frames[name]
        clean, bad = quality.split_metric_rows(df)
        tables.replace_table(clean, f"{out}/clean/{name}")
        return tables.replace_table(
            bad.select(F.lit(name).alias("table_name"), "reasons", *df.columns),
            f"{out}/quarantine/{name}")

    failed = [n for n, r in wh.per_table(split, frames).items() if isinstance(r, BaseException)]
    if failed:
        raise RuntimeError(f"validation could not write {', '.join(failed)}")
    return quality.validation_counts(tables.union_all(
        tables.read_table(spark, f"{out}/quarantine/{name}").select("table_name", "reasons") for name in frames))


def snapshot_tables(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                    snapshot_root: str | None = None,
                    names: Sequence[str] = policy.METRIC_TABLES,
                    deduplicate: bool = True) -> DataFrame:
    """Dated copies ``<table>_snap_YYYYMMDD`` of the metric tables (deduplicated first when
    ``deduplicate``); a rerun on the same day writes that day's copy again."""
    root = snapshot_root or fresh_run_dir(spark, "snapshots")

    def load(name: str) -> DataFrame:
        table = wh.load(spark, folder, name)
        return quality.dedup_rows(table) if deduplicate else table

    return _take_snapshots(spark, load, names, as_of, root)


def _take_snapshots(spark: SparkSession, load: Callable[[str], DataFrame], names: Sequence[str],
                    as_of: datetime, root: str) -> DataFrame:
    """Copy each table; one that cannot be loaded or written does not stop the others."""
    day = f"{to_utc(as_of):%Y%m%d}"

    def copy(name: str) -> bool:
        return tables.replace_table(load(name), f"{root}/{name}_snap_{day}")

    done = wh.per_table(copy, names)
    rows = [(name, f"{name}_snap_{day}",
             "error" if isinstance(done[name], BaseException) else "created") for name in names]
    return spark.createDataFrame(rows, "table_name string, snapshot string, status string")


def rank_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revision numbers of the environmental metric keys, newest first."""
    return revisions.rank_revisions(wh.load(spark, folder, "env_metrics"))


def detect_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Emission values revised by the latest extraction, from what to what."""
    return revisions.detect_revisions(wh.load(spark, folder, "env_metrics"))


def latest_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """The newest revision of each environmental metric key."""
    return revisions.latest_metric_values(wh.load(spark, folder, "env_metrics"))


def revisions_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Keys revised by the latest extraction, per numeric environmental metric."""
    return revisions.revisions_by_metric(wh.load(spark, folder, "env_metrics"))


def approx_reports_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reports with environmental values per fiscal year."""
    return approx.approx_reports_per_year(wh.load(spark, folder, "env_metrics"))


def approx_emission_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distribution of current emissions per fiscal year."""
    return approx.approx_emission_quantiles(wh.load(spark, folder, "env_metrics"))


def apply_type1(spark: SparkSession, warehouse_root: str, as_of: datetime = AS_OF,
                name: str = "env_metrics", run_dir: str | None = None) -> int:
    """Rewrite the metric table with its revised values (one write); returns the keys applied.

    The changes are detected once and written to the run folder, so the count and the rewrite
    read the same small table instead of detecting twice. The version being replaced stays
    readable while the new one is written.
    """
    path = wh.table_path(warehouse_root, name)
    changes_path = f"{run_dir or fresh_run_dir(spark, 'type1')}/changes"
    current = tables.read_table(spark, path)
    tables.replace_table(revisions.detect_revisions(current), changes_path)
    changes = tables.read_table(spark, changes_path)
    applied = changes.count()
    if applied:
        tables.replace_table(revisions.scd1_apply(current, changes, as_of), path)
    return applied


def union_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """The company ledgers as one set of rows tagged with their company."""
    return hist.union_ledgers(wh.ledger(spark, folder))


def collection_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Files, distinct company tokens and greatest hash per collection and company."""
    return hist.collection_rollup(hist.union_ledgers(wh.ledger(spark, folder)))


def refresh_history(spark: SparkSession, history_path: str, rollup: DataFrame,
                    as_of: datetime, merge: bool = False) -> None:
    """One type 2 run over the history table (created if absent), in one write."""
    current = tables.read_table(spark, history_path, COLLECTION_HISTORY, missing_ok=True)
    step = hist.scd2_merge if merge else hist.scd2_refresh
    tables.replace_table(step(current, rollup, as_of), history_path, COLLECTION_HISTORY)


def _history_at_t1(spark: SparkSession, folder: str, ledger_cut: datetime | None = None) -> str:
    path = f"{fresh_run_dir(spark, 'history')}/dim_collection_history"
    ledger = wh.ledger(spark, folder)
    if ledger_cut is not None:
        ledger = ledger.where(F.col("processed_at") < as_of_literal(ledger_cut))
    refresh_history(spark, path, hist.collection_rollup(hist.union_ledgers(ledger)), HISTORY_T1)
    return path


def scd2_close(spark: SparkSession, folder: str) -> DataFrame:
    """The history of one refresh at t1, with every current version closed at t2."""
    path = _history_at_t1(spark, folder)
    return hist.scd2_close(tables.read_table(spark, path, COLLECTION_HISTORY), HISTORY_T2)


def scd2_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The history after two full refreshes, at t1 and t2."""
    path = _history_at_t1(spark, folder)
    refresh_history(spark, path, collection_rollup(spark, folder), HISTORY_T2)
    return tables.read_table(spark, path, COLLECTION_HISTORY)


def _merged_history_path(spark: SparkSession, folder: str) -> str:
    path = _history_at_t1(spark, folder, FIRST_LEDGER_CUT)
    refresh_history(spark, path, collection_rollup(spark, folder), HISTORY_T2, merge=True)
    return path


def scd2_merge_changed(spark: SparkSession, folder: str) -> DataFrame:
    """History built from the early ledger at t1, then merged at t2 with the whole ledger:
    only changed keys get a new version."""
    return tables.read_table(spark, _merged_history_path(spark, folder), COLLECTION_HISTORY)


def history_as_of(spark: SparkSession, folder: str, at: datetime = POINT_IN_TIME) -> DataFrame:
    """The merged history's version of each key at one instant."""
    return hist.history_as_of(scd2_merge_changed(spark, folder), at)


def rebuild_collection_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history a nightly merge refresh would have built, replayed from the ledger."""
    return hist.rebuild_collection_history(wh.ledger(spark, folder))


def dedup_warehouse(spark: SparkSession, warehouse_root: str,
                    names: Sequence[str] = policy.METRIC_TABLES) -> DataFrame:
    """Rewrite each table that has duplicates without its whole-row copies.

    Returns table_name, rows_before, rows_after (read back) and rewritten. Tables are handled
    as concurrent jobs; a table that fails keeps its current version and does not stop the
    others.
    """
    def one(name: str) -> tuple[int, int, bool]:
        path = wh.table_path(warehouse_root, name)
        df = tables.read_table(spark, path)
        counts = quality.key_duplicates(df).first()
        rewrite = counts["duplicates_found"] > 0
        if rewrite:
            tables.replace_table(quality.dedup_rows(df), path)
        return counts["rows"], tables.read_table(spark, path).count(), rewrite

    done = wh.per_table(one, names)
    rows = [(n, None, None, False) if isinstance(done[n], BaseException) else (n, *done[n])
            for n in names]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, "
                                       "rows_after bigint, rewritten boolean")


def run_maintenance(spark: SparkSession, warehouse_root: str, as_of: datetime = AS_OF,
                    names: Sequence[str] = policy.METRIC_TABLES,
                    fiscal_years: str = "fiscal_years", env: str = "env_metrics",
                    ledger: str | Mapping[str, str] = "hash_ledger",
                    history: str = "dim_collection_history",
                    log: str = "maintenance_log", snapshot_root: str | None = None
                    ) -> DataFrame:
    """The maintenance job over a warehouse folder; returns the log row as appended.

    The freshness and null gates run before any write; if one fails nothing changes and the
    row says 'failed'. Otherwise: tables with duplicates are rewritten without whole-row copies,
    each table is snapshotted (after deduplication, before type 1 updates), revisions of the
    environmental metrics are detected and applied as a type 1 rewrite, and the collection
    history gets its type 2 refresh from ``ledger``: one table with a company column, or a table
    for each company. The log row is appended in every case; a failing step is
    recorded as 'failed' and then raised.
    """
    log_path = wh.table_path(warehouse_root, log)
    gates = quality.check_freshness(wh.load(spark, warehouse_root, fiscal_years), as_of) \
        .unionByName(quality.check_not_null(wh.load(spark, warehouse_root, fiscal_years))) \
        .collect()
    if not all(g["passed"] for g in gates):
        row = log_row(spark, as_of, 0, 0, 0, 0, len(names), failed=True)
        tables.append_table(row, log_path, MAINTENANCE_LOG)
        return tables.conform(row, MAINTENANCE_LOG)
    totals = {"dups": 0, "changes": 0, "applied": 0, "snaps": 0}
    failure = None
    try:
        duplicates = _key_duplicates(spark, warehouse_root, names)
        totals["dups"] = sum(duplicates.values())
        with_copies = [name for name, found in duplicates.items() if found]

        def dedup(name: str) -> bool:
            path = wh.table_path(warehouse_root, name)
            return tables.replace_table(quality.dedup_rows(tables.read_table(spark, path)), path)

        failed = [n for n, r in wh.per_table(dedup, with_copies).items()
                  if isinstance(r, BaseException)]
        if failed:
            raise RuntimeError(f"deduplication failed for {', '.join(failed)}")
        snaps = _take_snapshots(spark, lambda n: wh.load(spark, warehouse_root, n), names, as_of,
                                snapshot_root or f"{warehouse_root.rstrip('/')}/snapshots")
        totals["snaps"] = snaps.where(F.col("status") == "created").count()
        if totals["snaps"] < len(names):  # type 1 updates overwrite values, so every copy must exist
            raise RuntimeError("not every table could be snapshotted")
        totals["applied"] = apply_type1(spark, warehouse_root, as_of, env)
        totals["changes"] = totals["applied"]
        ledgers = wh.ledger(spark, warehouse_root, ledger) if isinstance(ledger, str) else {
            company: wh.ledger(spark, warehouse_root, name) for company, name in ledger.items()}
        rollup = hist.collection_rollup(hist.union_ledgers(ledgers))
        refresh_history(spark, wh.table_path(warehouse_root, history), rollup, as_of)
    except Exception as exc:
        failure = exc
    row = log_row(spark, as_of, totals["dups"], totals["changes"], totals["applied"],
                  totals["snaps"], len(names), failed=failure is not None)
    tables.append_table(row, log_path, MAINTENANCE_LOG)
    if failure is not None:
        raise failure
    return tables.conform(row, MAINTENANCE_LOG)


def maintenance_summary(spark: SparkSession, folder: str, as_of: datetime = AS_OF,
                        output: str | None = None,
                        names: Sequence[str] = policy.METRIC_TABLES) -> DataFrame:
    """The run-log row computed from the maintenance steps on a read-only warehouse.

    Duplicates are counted on the tables as given; revisions are detected on the deduplicated
    environmental metrics; the snapshots are written under ``output``; the row is appended to
    the log there and read back. If a step fails, the row says 'failed' and the cause goes to the program's log.
    """
    out = output or fresh_run_dir(spark, "maintenance")
    dups, changes, snaps, failure = 0, 0, 0, None
    try:
        dups = sum(_key_duplicates(spark, folder, names).values())
        load = lambda name: quality.dedup_rows(wh.load(spark, folder, name))
        changes = revisions.detect_revisions(load("env_metrics")).count()
        snaps = _take_snapshots(spark, load, names, as_of, f"{out}/snapshots") \
            .where(F.col("status") == "created").count()
        if snaps < len(names):
            raise RuntimeError("not every table could be snapshotted")
    except Exception as exc:
        failure = exc
    if failure is not None:
        logging.getLogger(__name__).error("a maintenance step failed", exc_info=failure)
    row = log_row(spark, as_of, dups, changes, changes, snaps, len(names),
                  failed=failure is not None)
    tables.append_table(row, f"{out}/maintenance_log", MAINTENANCE_LOG)
    return tables.conform(row, MAINTENANCE_LOG)


def revision_magnitude(spark: SparkSession, folder: str, factor: float = 10.0) -> DataFrame:
    """Relative size of the latest revision of each emission value, with jumps of an order of
    magnitude flagged."""
    return revisions.revision_magnitude(wh.load(spark, folder, "env_metrics"), factor=factor)


def snapshot_diff(spark: SparkSession, warehouse_root: str, snapshot_root: str,
                  as_of: datetime = AS_OF, names: Sequence[str] = policy.METRIC_TABLES
                  ) -> DataFrame:
    """What changed in each table since its snapshot of the ``as_of`` day: table_name,
    snapshot, rows_added, rows_removed (whole rows, copies counted)."""
    day = f"{to_utc(as_of):%Y%m%d}"
    parts = []
    for name in names:
        snap = f"{name}_snap_{day}"
        before = tables.read_table(spark, f"{snapshot_root.rstrip('/')}/{snap}")
        after = tables.read_table(spark, wh.table_path(warehouse_root, name))
        parts.append(quality.diff_counts(before, after.select(*before.columns)).select(
            F.lit(name).alias("table_name"), F.lit(snap).alias("snapshot"),
            "rows_added", "rows_removed"))
    return tables.union_all(parts)


def restore_snapshots(spark: SparkSession, warehouse_root: str, snapshot_root: str, as_of: datetime = AS_OF,
                      names: Sequence[str] = policy.METRIC_TABLES) -> DataFrame:
    """Roll each table back to its snapshot of the ``as_of`` day; the snapshots stay.

    Returns table_name, status, rows_after (read back) and rows_reverted: the snapshot's rows that had no identical row
    in the table just before. A table without a snapshot of that day is 'missing' and one that could not be replaced
    'failed'; both stay as they are and don't stop the others.
    """
    day = f"{to_utc(as_of):%Y%m%d}"

    def restore(name: str) -> tuple[str, int, int]:
        path, snapshot = wh.table_path(warehouse_root, name), f"{snapshot_root.rstrip('/')}/{name}_snap_{day}"
        if not tables.table_exists(snapshot):
            return "missing", tables.read_table(spark, path).count(), 0
        before = tables.read_table(spark, snapshot)
        reverted = quality.rows_without_match(before, tables.read_table(spark, path)).count()
        tables.replace_table(before, path)
        return "restored", tables.read_table(spark, path).count(), reverted

    def left_alone(name: str) -> tuple[str, int | None, int]:
        try:
            return "failed", wh.load(spark, warehouse_root, name).count(), 0
        except Exception:  # neither the table nor its snapshot can be read
            return "failed", None, 0

    done = wh.per_table(restore, names)
    rows = [(n, *(left_alone(n) if isinstance(done[n], BaseException) else done[n])) for n in names]
    return spark.createDataFrame(rows, "table_name string, status string, rows_after bigint, rows_reverted bigint")
