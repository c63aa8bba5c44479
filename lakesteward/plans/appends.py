"""Appends that a stopped job can repeat without adding a row twice.

The rows to add are first written to a run folder, with the rows of the same times that the table
already has. Carrying out the append then adds what the table still lacks of them, whether that is
everything, the rest of a half-finished append, or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesteward.sources import tables

TIME = "processed_at"


def numbered(spark: SparkSession, rows: DataFrame, column: str, start: int, path: str) -> DataFrame:
    """Give all rows consecutive numbers from ``start``; they are first written to ``path``.

    Rows are numbered within tasks. One short row per task says where its numbers begin.
    """
    tables.replace_table(rows.withColumn("_row", F.monotonically_increasing_id()), path)
    written = tables.read_table(spark, path).withColumn("_task", F.shiftright("_row", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = written.groupBy("_task").agg(F.count("*").alias("_n")) \
        .select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.lit(start) + F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)
    return written.join(tasks, "_task").withColumn(column, number).drop("_task", "_before", "_row")


def _of_the_same_times(spark: SparkSession, path: str, plan: str, schema: StructType) -> DataFrame:
    planned = tables.read_table(spark, f"{plan}/rows", schema)
    held = tables.read_table(spark, path, schema, missing_ok=True)
    first, last = planned.agg(F.min(F.unix_micros(TIME)), F.max(F.unix_micros(TIME))).first()
    if first is None:
        return held.limit(0)
    # File statistics rule out most of a large table by the range; the join leaves the exact times.
    within = F.col(TIME).between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    return held.filter(within).join(planned.select(TIME).distinct(), TIME, "left_semi").select(*schema.names)


def plan_append(spark: SparkSession, rows: DataFrame, path: str, plan: str, schema: StructType) -> None:
    """Write what is to be appended to the table at ``path`` to the folder ``plan``."""
    tables.replace_table(rows, f"{plan}/rows", schema)
    tables.replace_table(_of_the_same_times(spark, path, plan, schema), f"{plan}/before")


def carry_out_append(spark: SparkSession, path: str, plan: str, schema: StructType) -> None:
    """Append the planned rows that the table has not received since the plan was made; create it where absent."""
    arrived = _of_the_same_times(spark, path, plan, schema).exceptAll(tables.read_table(spark, f"{plan}/before", schema))
    missing = tables.read_table(spark, f"{plan}/rows", schema).exceptAll(arrived)
    if not tables.table_exists(path) or not missing.isEmpty():
        tables.append_table(missing, path, schema)
