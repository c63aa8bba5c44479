"""Row numbers per key that stay balanced when one key holds a large share of the rows.

A window partitioned by key numbers each key in a single task, so a key with a third of the table
becomes a third of the work in one task. Here a sample of the rows shows which keys are large and
where to cut their order into slices of like size, within a day or even a second. A window numbers the rows
within each slice, and the rows of the slices before are added as an offset.

The table is shuffled once. Everything else is as small as the sample, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Rows looked at to find large keys, and how many of them one slice holds. The sample only decides
# where keys are cut: the numbers come from all rows.
SAMPLE = 100_000
SLICE = 100


def skew_safe_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                         name: str = "rn") -> DataFrame:
    """``row_number()`` over ``PARTITION BY keys ORDER BY order``, balanced under key skew.

    ``order`` lists (column, descending) pairs. Nulls come last in descending and first in ascending
    order. Rows tied on keys and order get consecutive numbers in an arbitrary order, as with the window
    function; they are the only ones that stay together however many they are. Null keys form their own groups.
    """
    spark = df.sparkSession
    by = [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first() for c, d in order]
    # Slices are cut by the first columns, as far as they have one direction.
    descending = order[0][1]
    value = F.struct(*(c for c, _ in takewhile(lambda o: o[1] == descending, order)))
    share = min(1.0, SAMPLE / max(df.count(), 1))
    cuts = (df.sample(share, seed=1).groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias("_cuts"))
            .filter(F.size("_cuts") >= 2 * SLICE)
            .withColumn("_cuts", F.array_distinct(F.filter("_cuts", lambda _, i: i % SLICE == SLICE - 1))))
    # Collected, so that all steps below cut at the same places: at most SAMPLE / SLICE short values.
    large = spark.createDataFrame([(*row, i) for i, row in enumerate(cuts.collect())],
                                  StructType([*cuts.schema, StructField("_large", IntegerType())]))
    large = large.select(*(F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)), "_cuts", "_large")
    same = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    sliced = (df.join(F.broadcast(large), same, "left")
              .withColumn("_slice", F.size(F.filter("_cuts", lambda cut: cut < value)))
              .select(*df.columns, "_large", "_slice"))
    before = (Window.partitionBy("_large").orderBy(F.desc("_slice") if descending else F.asc("_slice"))
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sliced.filter("_large is not null").groupBy("_large", "_slice").agg(F.count("*").alias("_n"))
               .select("_large", "_slice", F.sum("_n").over(before).alias("_offset")))
    number = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*by))
    return (sliced.withColumn(name, number).join(F.broadcast(offsets), ["_large", "_slice"], "left")
            .select(*df.columns, (F.col(name) + F.coalesce("_offset", F.lit(0))).cast("int").alias(name)))
