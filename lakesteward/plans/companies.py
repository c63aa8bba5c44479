"""Daily ingestion where every company has a ledger of its own."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.functions import name_token
from lakesteward.operators import history as hist, ingest
from lakesteward.plans import warehouse as wh
from lakesteward.plans.appends import carry_out_append, plan_append
from lakesteward.plans.ingestion import AS_OF, COLLECTION, archive_files
from lakesteward.plans.maintenance import refresh_history
from lakesteward.schemas import LEDGER
from lakesteward.session import fresh_run_dir
from lakesteward.sources import tables
from lakesteward.sources.objects import list_files, read_objects


def company_ledgers(spark: SparkSession, ledger_root: str, datasets: list[str]) -> DataFrame:
    """The ledgers of all companies as one set of rows, with the dataset each is from."""
    return tables.union_all(
        wh.load(spark, ledger_root, name, LEDGER, missing_ok=True).withColumn("company", F.lit(name)) for name in datasets)


def run_company_ingestion(spark: SparkSession, lake_root: str, companies: DataFrame, ledger_root: str, history_path: str,
                          collection: str = COLLECTION, as_of: datetime = AS_OF, run_dir: str | None = None) -> DataFrame:
    """Record each company's new reports in its ledger, archive them, and refresh the collection history.

    A report belongs to the ``dataset`` of ``companies`` that is named after the first part of its file name. It is new
    if that company's ledger, the table ``ledger_root``/<dataset>, lacks its bytes, whatever other ledgers
    hold. Reports of no company stay where they are and are listed in ``run_dir``/quarantine. Calling again with
    the ``run_dir`` of a run that stopped after planning completes it.

    Returns dataset, candidates, new_files, ledger_rows and collections for each company, and a row with a null
    dataset for reports of none.
    """
    out = run_dir or fresh_run_dir(spark, "company-ingestion")
    names = sorted(r[0] for r in companies.select("dataset").filter("dataset is not null").distinct().collect())
    if not tables.table_exists(f"{out}/planned"):
        _plan(spark, lake_root, names, ledger_root, out, collection, as_of)
    new, changed = (tables.read_table(spark, f"{out}/{name}") for name in ("new_files", "planned"))
    for name, result in wh.per_table(lambda n: carry_out_append(spark, wh.table_path(ledger_root, n), f"{out}/ledgers/{n}", LEDGER),
                                     [r.dataset for r in changed.collect()]).items():
        if isinstance(result, BaseException):
            raise RuntimeError(f"the ledger of {name} could not be written") from result
    archive_files(spark, lake_root, out)
    ledgers = company_ledgers(spark, ledger_root, names)
    if not tables.table_exists(f"{out}/refreshed"):
        refresh_history(spark, history_path, hist.collection_rollup(hist.union_ledgers(ledgers)), as_of)
        tables.replace_table(new.limit(0), f"{out}/refreshed")
    held = ledgers.groupBy(F.col("company").alias("dataset")).agg(
        F.count("*").alias("ledger_rows"), F.count_distinct("collection_name").alias("collections"))
    every = spark.createDataFrame([(n,) for n in [*names, None]], "dataset string")
    for counts in (tables.read_table(spark, f"{out}/candidates").groupBy("dataset").agg(F.count("*").alias("candidates")),
                   new.groupBy("dataset").agg(F.count("*").alias("new_files")), held):
        counts = counts.withColumnRenamed("dataset", "_dataset")
        every = every.join(counts, F.col("dataset").eqNullSafe(F.col("_dataset")), "left").drop("_dataset")
    return every.fillna(0)


def _plan(spark: SparkSession, lake_root: str, names: list[str], ledger_root: str, out: str, collection: str, as_of: datetime) -> None:
    """Write down the new files, their ledger rows and where they are archived."""
    listing = ingest.select_incoming(list_files(spark, lake_root, policy.INCOMING_PREFIX))
    own = F.concat(name_token("file_name"), F.lit("_reports"))
    found = ingest.fingerprint_objects(read_objects(listing, lake_root)).withColumn("dataset", F.when(own.isin(names), own))
    tables.replace_table(found, f"{out}/candidates")
    candidates = tables.read_table(spark, f"{out}/candidates")
    tables.replace_table(candidates.filter("dataset is null").drop("dataset"), f"{out}/quarantine")
    known = company_ledgers(spark, ledger_root, names).select(F.col("company").alias("dataset"), "file_hash").distinct()
    tables.replace_table(candidates.filter("dataset is not null").join(known, ["dataset", "file_hash"], "left_anti"), f"{out}/new_files")
    new = tables.read_table(spark, f"{out}/new_files")

    def plan(name: str) -> None:
        rows = ingest.audit_rows(new.filter(F.col("dataset") == name), collection, as_of).withColumn("company", F.lit(name))
        plan_append(spark, rows, wh.table_path(ledger_root, name), f"{out}/ledgers/{name}", LEDGER)

    absent = [n for n in names if not tables.table_exists(wh.table_path(ledger_root, n))]
    changed = sorted({*absent, *(r.dataset for r in new.select("dataset").distinct().collect())})
    for name, result in wh.per_table(plan, changed).items():
        if isinstance(result, BaseException):
            raise RuntimeError(f"the ledger of {name} could not be read") from result
    taken = list_files(spark, lake_root, ingest.archive_prefix_for(as_of)).select("name")
    tables.replace_table(ingest.archive_plan(new, taken, as_of), f"{out}/archive_plan")
    tables.replace_table(spark.createDataFrame([(n,) for n in changed], "dataset string"), f"{out}/planned")
