"""Typed metric rows from the cells of workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType, IntegerType, LongType, NumericType,
                               StructType)

from lakesteward.sources.workbooks import BOOLEAN, NUMBER, TEXT

# Columns that loading fills itself.
MANAGED = ("processed_at", "load_seq", "last_updated_at")


def _typed(cell: Column, kind: DataType) -> Column:
    """The value of a cell in a column's type; null where it doesn't fit."""
    value, is_a = cell["value"], lambda k: cell["kind"] == k
    if isinstance(kind, DoubleType):
        return F.when(is_a(NUMBER), value.try_cast(kind))
    if isinstance(kind, (IntegerType, LongType)):
        exact = value.try_cast("decimal(38,10)")
        return F.when(is_a(NUMBER) & (exact == F.floor(exact)), exact.try_cast(kind))
    if isinstance(kind, BooleanType):
        return F.when(is_a(BOOLEAN), value == "1")
    if isinstance(kind, DateType):
        return F.when(is_a(TEXT) & value.rlike(r"^\d{4}-\d{2}-\d{2}$"), value.try_cast(kind))
    return value.cast(kind)


def _under(column: str) -> Column:
    """The first filled cell whose header names the column."""
    return F.get(F.filter("cells", lambda c: F.lower(F.trim(c["header"])) == column.lower()), F.lit(0))


def typed_rows(cells: DataFrame, table_name: str, schema: StructType) -> DataFrame:
    """The metric rows that the sheets named ``table_name`` hold: name, row, reason and the table's columns.

    A header stands for a column whatever its case and surrounding blanks; others are ignored. Rows without a
    filled cell under a known column are left out. ``reason`` names the cells that don't fit their column's
    type, and is null for rows that can be loaded.
    """
    fields = [f for f in schema if f.name not in MANAGED]
    own = {f.name: _under(f.name) for f in fields}
    found = cells.filter((F.col("sheet") == table_name) & (F.col("row") > 1)) \
        .select("name", "row", F.struct(*(cell.alias(name) for name, cell in own.items())).alias("own"))
    cell = lambda f: F.col("own")[f.name]
    wrong = [F.when(cell(f).isNotNull() & _typed(cell(f), f.dataType).isNull(), F.concat(F.lit(f"{f.name}: "), cell(f)["value"]))
             for f in fields]
    return found.filter(F.coalesce(*(cell(f)["value"] for f in fields)).isNotNull()).select(
        "name", "row", F.nullif(F.concat_ws("; ", *wrong), F.lit("")).alias("reason"),
        *(_typed(cell(f), f.dataType).alias(f.name) for f in fields))


def control_total(schema: StructType) -> Column:
    """The sum of all numbers in a row, years and ids included."""
    numbers = [f.name for f in schema if isinstance(f.dataType, NumericType) and f.name not in MANAGED]
    return sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers), F.lit(0.0))
