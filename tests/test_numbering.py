"""Balanced row numbering equals the window function, also with a hot key and hot copies."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakesteward.operators import numbering
from lakesteward.operators.numbering import skew_safe_row_number

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def rows():
    out = []
    for i in range(3000):  # one hot key with a third of the rows
        out.append(("hot", 2023, float(i % 7), T0 + timedelta(minutes=i % 500), i % 900))
    for i in range(2000):  # many copies of one row
        out.append(("copy", 2023, 1.0, T0, 1))
    for i in range(4000):
        out.append((f"k{i % 400}", 2020 + i % 3, float(i), T0 + timedelta(days=i % 30), i))
    for i in range(50):  # null keys and null ordering values
        out.append((None, None if i % 2 else 2021, None, None if i % 3 else T0, None if i % 5 else i))
    return out


@pytest.mark.parametrize("sample, slice_", [(100_000, 100), (2000, 5), (10, 100)])
def test_equals_row_number(spark, monkeypatch, sample, slice_):
    monkeypatch.setattr(numbering, "SAMPLE", sample)
    monkeypatch.setattr(numbering, "SLICE", slice_)
    df = spark.createDataFrame(rows(), "Hash string, Year bigint, v double, "
                                       "processed_at timestamp, load_seq bigint")
    got = skew_safe_row_number(df, ["Hash", "Year"], [("processed_at", True), ("load_seq", True)])
    w = Window.partitionBy("Hash", "Year").orderBy(F.col("processed_at").desc(),
                                                   F.col("load_seq").desc())
    want = df.withColumn("rn", F.row_number().over(w))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_balanced_path_on_the_metric_tables(spark, sf):
    from tests.conftest import data
    env = spark.read.parquet(f"{data(sf)}/env_metrics.parquet") \
        .select("Hash", "Year", "Carbon_emissions", "processed_at", "load_seq")
    got = skew_safe_row_number(env, ["Hash", "Year"], [("processed_at", True), ("load_seq", True)])
    w = Window.partitionBy("Hash", "Year").orderBy(F.col("processed_at").desc(),
                                                   F.col("load_seq").desc())
    want = env.withColumn("rn", F.row_number().over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ascending_order_puts_nulls_first(spark, monkeypatch):
    monkeypatch.setattr(numbering, "SLICE", 1)
    df = spark.createDataFrame([("a", v) for v in (3, None, 1, 200)], "k string, v bigint")
    got = skew_safe_row_number(df, ["k"], [("v", False)]).orderBy("rn").collect()
    assert [(r.v, r.rn) for r in got] == [(None, 1), (1, 2), (3, 3), (200, 4)]


def test_a_key_loaded_in_one_second_is_split_and_the_table_shuffled_once(spark, capsys):
    df = spark.range(50_000).selectExpr("id div 1000000 k", f"timestamp_micros({int(T0.timestamp())}000000 + id div 100) t", "id")
    got = skew_safe_row_number(df, ["k"], [("t", True), ("id", True)])
    assert got.filter("rn != 50000 - id").count() == 0
    got.explain()
    plan = capsys.readouterr().out
    # One shuffle for the rows; the others only move the sums of slices.
    assert plan.count("Exchange hashpartitioning(k") == 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = got.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in sizes) < 25_000
