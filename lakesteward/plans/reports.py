"""From report text and workbooks to the warehouse: figures, the search index, and the daily flow.

The loading jobs first write all they are going to change to a run folder, then carry it out. A run that
stopped in between is completed by the next one, from its folder, before that looks for new input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesteward import policy
from lakesteward.functions import as_of_literal
from lakesteward.operators import figures as fig, ingest
from lakesteward.operators.vectors import has_text, with_vectors
from lakesteward.operators.workbooks import control_total, typed_rows
from lakesteward.plans import warehouse as wh
from lakesteward.plans.appends import carry_out_append, numbered, plan_append
from lakesteward.plans.ingestion import AS_OF, COLLECTION, archive_files
from lakesteward.schemas import INDEX_ENTRY, LEDGER, NEW_FILE, PROCESSED_REPORT, WORKBOOK_LOAD
from lakesteward.session import fresh_run_dir
from lakesteward.sources import storage, tables
from lakesteward.sources.objects import list_files, read_objects
from lakesteward.sources.workbooks import read_workbooks

METRICS = policy.METRIC_TABLES


def _each(work: Callable[[str], object], names: Sequence[str] = METRICS) -> None:
    """Do the same for several tables at once; fails if one of them failed."""
    for name, result in wh.per_table(work, names).items():
        if isinstance(result, BaseException):
            raise RuntimeError(f"{name} could not be written") from result


def extract_report_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every figure that the reports' text states, also written as rows of the metric tables under ``output``."""
    out = output or fresh_run_dir(spark, "figures")
    labels = wh.load(spark, folder, "figure_labels")
    tables.replace_table(fig.extract_figures(wh.load(spark, folder, "report_pages"), labels), f"{out}/figures")
    found = tables.read_table(spark, f"{out}/figures")
    rows = fig.metric_rows(found, labels)
    _each(lambda name: tables.replace_table(rows[name], f"{out}/{name}"), list(rows))
    return found


def index_pages(spark: SparkSession, pages: DataFrame, index_path: str) -> None:
    """Add an entry with a vector for each page with text that the index doesn't have yet."""
    held = tables.read_table(spark, index_path, INDEX_ENTRY, missing_ok=True).select("page_id")
    new = with_vectors(pages.filter(has_text()).join(held, "page_id", "left_anti").select("page_id", "file_hash", "page_no", "text"))
    tables.append_table(new, index_path, INDEX_ENTRY)


def index_report_vectors(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """The search index, with the pages of all reports that the ledger doesn't have."""
    path = index_path or f"{fresh_run_dir(spark, 'index')}/report_index"
    known = ingest.known_hashes(wh.ledger(spark, folder))
    index_pages(spark, wh.load(spark, folder, "report_pages").join(known, "file_hash", "left_anti"), path)
    return tables.read_table(spark, path, INDEX_ENTRY)


def _open_run(root: str) -> tuple[str | None, str]:
    """The run that stopped while it carried out its plan, if any, and the folder for a new one."""
    numbers = sorted(int(e.base_name) for e in storage.children(root) if e.base_name.isdigit())
    last = f"{root}/{numbers[-1]:06d}" if numbers else None
    if last is None or not tables.table_exists(f"{last}/summary"):
        return None, last or f"{root}/{1:06d}"
    done = tables.table_exists(f"{last}/done")
    return None if done else last, f"{root}/{numbers[-1] + 1:06d}"


def _schemas(spark: SparkSession, warehouse_root: str) -> dict[str, StructType]:
    return {name: wh.load(spark, warehouse_root, name).schema for name in METRICS}


def _plan_rows(spark: SparkSession, warehouse_root: str, name: str, rows: DataFrame, schema: StructType, run: str) -> None:
    """Plan to append metric rows to a table; a load order continues after the greatest used so far."""
    path = wh.table_path(warehouse_root, name)
    if "load_seq" in schema.names:
        last = tables.read_table(spark, path).agg(F.max("load_seq")).first()[0] or 0
        rows = numbered(spark, rows, "load_seq", last + 1, f"{run}/numbered/{name}")
    plan_append(spark, rows, path, f"{run}/append/{name}", schema)


def _append_rows(spark: SparkSession, warehouse_root: str, run: str, schemas: dict[str, StructType]) -> None:
    _each(lambda name: carry_out_append(spark, wh.table_path(warehouse_root, name), f"{run}/append/{name}", schemas[name]))


def _plan_reports(spark: SparkSession, lake_root: str, warehouse_root: str, run: str, collection: str, as_of: datetime) -> bool:
    """Find the new files and write down what has to change; False if there are none."""
    listing = ingest.select_incoming(list_files(spark, lake_root, policy.INCOMING_PREFIX))
    found = ingest.fingerprint_objects(read_objects(listing, lake_root))
    ledger = wh.ledger(spark, warehouse_root)
    tables.replace_table(ingest.new_objects(found, ledger), f"{run}/new_files", NEW_FILE)
    new = tables.read_table(spark, f"{run}/new_files", NEW_FILE)
    if new.isEmpty():
        return False
    hashes = new.groupBy("file_hash").agg(F.count("*").alias("files"))
    pages = wh.load(spark, warehouse_root, "report_pages").join(hashes, "file_hash", "left_semi")
    labels = wh.load(spark, warehouse_root, "figure_labels")
    tables.replace_table(fig.extract_figures(pages, labels), f"{run}/figures")
    figures = tables.read_table(spark, f"{run}/figures")
    rows, schemas = fig.metric_rows(figures, labels), _schemas(spark, warehouse_root)

    def plan(name: str) -> None:
        typed = [F.col(c).try_cast(schemas[name][c].dataType).alias(c) for c in rows[name].columns]
        _plan_rows(spark, warehouse_root, name, rows[name].select(*typed, as_of_literal(as_of).alias("processed_at")), schemas[name], run)

    _each(plan)
    plan_append(spark, ingest.audit_rows(new, collection, as_of), wh.table_path(warehouse_root, "hash_ledger"), f"{run}/append/ledger", LEDGER)
    taken = list_files(spark, lake_root, ingest.archive_prefix_for(as_of)).select("name")
    tables.replace_table(ingest.archive_plan(new, taken, as_of), f"{run}/archive_plan")
    added = tables.union_all(rows[name].select("Hash") for name in METRICS).groupBy(F.col("Hash").alias("file_hash")) \
        .agg(F.count("*").alias("metric_rows"))
    summary = (hashes.join(pages.filter(has_text()).groupBy("file_hash").agg(F.count("*").alias("pages")), "file_hash", "left")
               .join(added, "file_hash", "left")
               .join(figures.groupBy(F.col("Hash").alias("file_hash")).agg(F.count("*").alias("figures")), "file_hash", "left"))
    tables.replace_table(summary.fillna(0), f"{run}/summary", PROCESSED_REPORT)
    return True


def _carry_out_reports(spark: SparkSession, lake_root: str, warehouse_root: str, run: str) -> DataFrame:
    """Make the planned changes that are still missing: index, metrics, ledger, and the archive last."""
    new = tables.read_table(spark, f"{run}/new_files", NEW_FILE).select("file_hash").distinct()
    pages = wh.load(spark, warehouse_root, "report_pages").join(new, "file_hash", "left_semi")
    index_pages(spark, pages, wh.table_path(warehouse_root, "report_index"))
    _append_rows(spark, warehouse_root, run, _schemas(spark, warehouse_root))
    carry_out_append(spark, wh.table_path(warehouse_root, "hash_ledger"), f"{run}/append/ledger", LEDGER)
    tables.replace_table(archive_files(spark, lake_root, run), f"{run}/done")
    return tables.read_table(spark, f"{run}/summary", PROCESSED_REPORT)


def process_new_reports(spark: SparkSession, lake_root: str, warehouse_root: str, collection: str = COLLECTION,
                        as_of: datetime = AS_OF) -> DataFrame:
    """The daily flow: index new reports, load the figures of their text, record and archive the files.

    The warehouse holds the text layer (``report_pages``) and ``figure_labels`` beside its tables; the search index
    is its table ``report_index``, and runs are kept in its folder ``report_runs``. Returns one row per report:
    file_hash, files, pages, metric_rows and figures. Files with equal bytes are one report.
    """
    stopped, run = _open_run(f"{warehouse_root}/report_runs")
    done = [_carry_out_reports(spark, lake_root, warehouse_root, stopped)] if stopped else []
    if _plan_reports(spark, lake_root, warehouse_root, run, collection, as_of):
        done.append(_carry_out_reports(spark, lake_root, warehouse_root, run))
    return tables.union_all(done) if done else spark.createDataFrame([], PROCESSED_REPORT)


def _plan_workbooks(spark: SparkSession, workbooks: DataFrame, warehouse_root: str, run: str) -> None:
    tables.replace_table(read_workbooks(workbooks), f"{run}/cells")
    cells, schemas = tables.read_table(spark, f"{run}/cells"), _schemas(spark, warehouse_root)
    times = workbooks.select("name", F.col("time_created").alias("processed_at"))

    def plan(name: str) -> DataFrame:
        tables.replace_table(typed_rows(cells, name, schemas[name]), f"{run}/typed/{name}")
        rows = tables.read_table(spark, f"{run}/typed/{name}")
        tables.replace_table(rows.filter("reason is not null").select(
            F.col("name").alias("workbook"), F.lit(name).alias("table_name"), "row", "reason"), f"{run}/rejected/{name}")
        good = F.col("reason").isNull()
        _plan_rows(spark, warehouse_root, name, rows.filter(good).join(times, "name").drop("name", "row", "reason"), schemas[name], run)
        return rows.groupBy("name").agg(F.count_if(good).alias("rows_loaded"), F.count_if(~good).alias("rows_rejected"),
                                        F.sum(F.when(good, control_total(schemas[name]))).alias("control_total")) \
            .withColumn("table_name", F.lit(name))

    counted = wh.per_table(plan, METRICS)
    for name, result in counted.items():
        if isinstance(result, BaseException):
            raise RuntimeError(f"the rows of {name} could not be read") from result
    sheets = cells.filter("row <= 1").groupBy("name").agg(F.collect_set("sheet").alias("sheets"), F.bool_or(F.col("sheet").isNull()).alias("damaged"))
    status = F.when(F.col("damaged"), "damaged").when(F.array_contains("sheets", F.col("table_name")), "loaded").otherwise("absent")
    summary = sheets.withColumn("table_name", F.explode(F.array(*map(F.lit, METRICS)))).withColumn("status", status) \
        .join(tables.union_all(counted.values()), ["name", "table_name"], "left").fillna(0)
    tables.replace_table(summary, f"{run}/summary", WORKBOOK_LOAD)


def _carry_out_workbooks(spark: SparkSession, warehouse_root: str, run: str, log: str) -> None:
    _append_rows(spark, warehouse_root, run, _schemas(spark, warehouse_root))
    logged = tables.read_table(spark, log, WORKBOOK_LOAD, missing_ok=True)
    summary = tables.read_table(spark, f"{run}/summary", WORKBOOK_LOAD)
    tables.append_table(summary.join(logged.select("name", "table_name"), ["name", "table_name"], "left_anti"), log, WORKBOOK_LOAD)
    tables.replace_table(summary.limit(0), f"{run}/done")


def load_extracted_metrics(spark: SparkSession, workbooks: DataFrame, warehouse_root: str) -> DataFrame:
    """Append the rows of all workbooks that were not loaded before to the metric tables.

    ``workbooks`` has name, time_created and content. Returns name, table_name, status, rows_loaded,
    rows_rejected and control_total of each given workbook and metric table, from the table ``workbook_loads``,
    which also says what was loaded before. Rejected rows are kept, with the reason, in the run's folder under
    ``workbook_runs``/.../rejected. A damaged workbook is reported and does not stop the others.
    """
    log = wh.table_path(warehouse_root, "workbook_loads")
    stopped, run = _open_run(f"{warehouse_root}/workbook_runs")
    if stopped:
        _carry_out_workbooks(spark, warehouse_root, stopped, log)
    logged = tables.read_table(spark, log, WORKBOOK_LOAD, missing_ok=True)
    new = workbooks.join(logged.select("name").distinct(), "name", "left_anti")
    if not new.isEmpty():
        _plan_workbooks(spark, new, warehouse_root, run)
        _carry_out_workbooks(spark, warehouse_root, run, log)
    return tables.read_table(spark, log, WORKBOOK_LOAD).join(workbooks.select("name"), "name", "left_semi").select(*WORKBOOK_LOAD.names)
