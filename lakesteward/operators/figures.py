"""Figures stated in report text, as metric values.

A figure reads like ``Revenue share (Europe) FY2021: 34.5 %``: a known label, perhaps an item in
brackets, the fiscal year, and an amount with its unit or ``not disclosed``. Case and white space are free.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.policy import METRIC_TABLES, SENTINEL

# Units that count a thousand of the unit a metric is stored in.
THOUSANDS = ("ktCO2e", "GWh", "billion")
KEY = ("Hash", "table_name", "column_name", "item", "Year")


def figure_pattern(labels: Sequence[str]) -> str:
    """A pattern for any figure, with groups for label, item, year, amount and a unit of thousands."""
    spelt = sorted((r"\s+".join(map(re.escape, label.split())) for label in labels if label.split()), key=len, reverse=True)
    return (r"(?iU)(?<![\p{L}\p{N}])(" + "|".join(spelt) + r")\s*(?:\(([^()]*)\)\s*)?FY\s*([0-9]{4})\s*:\s*"
            r"(?:not\s+disclosed\b|([-+]?\s*[0-9][0-9,]*(?:\.[0-9]+)?)(?:\s*(" + "|".join(THOUSANDS) + r")\b)?)")


def _plain(column) -> F.Column:
    """Lower case, trimmed, with single blanks."""
    return F.trim(F.regexp_replace(F.lower(column), r"(?U)\s+", " "))


def extract_figures(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Hash, table_name, column_name, item, Year and value of every figure in the pages of reports.

    ``labels`` says which column of which table a label fills; its few rows become one pattern. If a report
    states a value more than once, the last statement counts, by page_no, page_id and place on the page.
    ``not disclosed`` gives the warehouse's value for unknown.
    """
    known = labels.select(_plain("label").alias("label"), "table_name", "column_name").filter("label != ''").distinct()
    pattern = figure_pattern([r.label for r in known.collect()])
    part = lambda group: F.regexp_extract("figure", pattern, group)
    amount = F.regexp_replace(part(4), r"(?U)[,\s]", "")
    value = F.when(amount == "", F.lit(float(SENTINEL))) \
        .otherwise(amount.cast("double") * F.when(part(5) == "", 1.0).otherwise(1000.0))
    stated = (pages.select("file_hash", "page_no", "page_id", F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
                           .alias("place", "figure"))
              .select(F.col("file_hash").alias("Hash"), _plain(part(1)).alias("label"), F.nullif(_plain(part(2)), F.lit("")).alias("item"),
                      part(3).cast("long").alias("Year"), value.alias("value"), F.struct("page_no", "page_id", "place").alias("at")))
    return stated.join(known, "label").groupBy(*KEY).agg(F.max_by("value", "at").alias("value"))


def metric_rows(figures: DataFrame, labels: DataFrame) -> dict[str, DataFrame]:
    """The figures as rows of the metric tables: one per report, year and item, by table name.

    A row has Hash, Year, the table's item columns and every column that a label fills.
    """
    filled: dict[str, dict[str, str | None]] = {name: {} for name in METRIC_TABLES}
    for r in sorted(labels.select("table_name", "column_name", "item_column").distinct().collect(), key=str):
        filled.setdefault(r.table_name, {})[r.column_name] = r.item_column
    rows = {}
    for name, columns in filled.items():
        own = figures.filter(F.col("table_name") == name)
        values = [F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns] or [F.lit(None).alias("_none")]
        items = []
        for item_column in sorted({i for i in columns.values() if i}):
            fills = reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c, i in columns.items() if i == item_column))
            items.append(F.when(fills, F.col("item")).alias(item_column))
        rows[name] = own.groupBy("Hash", "Year", "item").agg(*values).select("Hash", "Year", *items, *columns)
    return rows
