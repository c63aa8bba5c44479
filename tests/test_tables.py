"""The table layer and the maintenance steps when a table is damaged or missing."""

import os

import pytest
from pyspark.sql import functions as F

from lakesteward.plans import maintenance
from lakesteward.schemas import LEDGER
from lakesteward.sources import tables


def test_versions_have_no_upper_limit(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(1).write.parquet(f"{path}/v999999")
    for n in (2, 3):
        tables.replace_table(spark.range(n), path)
        assert tables.read_table(spark, path).count() == n


def test_a_ledger_without_marker_or_column_fails(spark, scratch):
    path = os.path.join(scratch, "ledger")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v000001")
    with pytest.raises(RuntimeError):
        tables.read_table(spark, path, LEDGER, missing_ok=True)
    other = os.path.join(scratch, "other")
    spark.range(3).write.parquet(other)
    with pytest.raises(ValueError):
        tables.read_table(spark, other, LEDGER, missing_ok=True)


def test_a_folder_of_plain_files_can_be_replaced(spark, scratch):
    path = os.path.join(scratch, "plain")
    spark.range(5).write.parquet(path)
    tables.replace_table(tables.read_table(spark, path).filter("id > 1"), path)
    assert tables.read_table(spark, path).count() == 3


def test_hashes_are_stored_in_little_more_than_their_information(spark, scratch):
    hashes = spark.range(50000).select(F.sha2(F.col("id").cast("string"), 256).alias("Hash"))
    for write in (tables.replace_table, tables.append_table):
        path = os.path.join(scratch, write.__name__)
        write(hashes, path)
        assert sum(f.size for f in tables.table_files(path)) < 45 * 50000  # 32 bytes of information, as 64 digits


def test_one_missing_and_one_damaged_table_do_not_stop_the_others(spark, scratch):
    spark.createDataFrame([("a", 1), ("a", 1)], "Hash string, Year long").write.parquet(f"{scratch}/good.parquet")
    os.mkdir(f"{scratch}/bad.parquet")
    with open(f"{scratch}/bad.parquet/part-0.parquet", "wb") as file:
        file.write(b"deliberately not Parquet")
    names = ["good", "bad", "missing"]
    report = {r.table_name: tuple(r)[1:] for r in maintenance.duplicate_report(spark, scratch, names).collect()}
    assert report == {"good": (1, 1, "ok"), "bad": (None, None, "error"), "missing": (None, None, "error")}
    taken = maintenance.snapshot_tables(spark, scratch, snapshot_root=f"{scratch}/snaps", names=names).collect()
    assert {r.table_name: r.status for r in taken} == {"good": "created", "bad": "error", "missing": "error"}
