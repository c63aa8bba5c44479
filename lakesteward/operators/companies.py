"""What the reports say about each company: yearly figures, and years on which reports disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.operators.revisions import latest_metric_values

# The figures of a scorecard, by the warehouse table that holds them.
SCORECARD = {
    "env_metrics": ("Carbon_emissions",),
    "financials": ("revenue_m",),
    "social_metrics": ("headcount", "women_pct"),
    "board_metrics": ("independent_pct",),
}


def report_owners(fiscal_years: DataFrame) -> DataFrame:
    """Each report (Hash) with every company that the fiscal-year list pairs it with."""
    return fiscal_years.filter("Hash is not null and company_id is not null").select("Hash", "company_id").distinct()


def _stated(value: Column) -> Column:
    """Whether a metric has a value: neither null nor NaN nor the extractor's 'unknown'."""
    return value.isNotNull() & ~F.isnan(value) & (value != policy.SENTINEL)


def _percent_change(new: Column, old: Column) -> Column:
    return F.when(old > 0, 100 * (new / old - 1))


def company_scorecard(companies: DataFrame, fiscal_years: DataFrame, metrics: dict[str, DataFrame]) -> DataFrame:
    """One row per company and year with its newest stated figures and the change in emissions.

    ``metrics`` holds the tables of SCORECARD. Of several values the one extracted last counts, on
    ties the greatest. A company listed twice is one company. Values are reduced per report and year before they meet the companies, so a
    report with very many revisions is one row in the join.
    """
    names = [name for columns in SCORECARD.values() for name in columns]
    newest = None
    for table, columns in SCORECARD.items():
        value = {c: F.col(c).cast("double") for c in columns}
        rows = metrics[table].filter("Hash is not null and Year is not null").groupBy("Hash", "Year").agg(*(
            F.max(F.when(_stated(v), F.struct("processed_at", v.alias("value")))).alias(c) for c, v in value.items()))
        newest = rows if newest is None else newest.unionByName(rows, allowMissingColumns=True)
    yearly = (newest.join(report_owners(fiscal_years), "Hash").groupBy("company_id", "Year")
              .agg(*(F.max(c)["value"].alias(c) for c in names))
              .filter(F.coalesce(*names).isNotNull()))
    year_before = Window.partitionBy("company_id").orderBy("Year").rangeBetween(-1, -1)
    change = _percent_change(F.col("Carbon_emissions"), F.max("Carbon_emissions").over(year_before))
    return (yearly.withColumn("carbon_change_pct", change)
            .join(companies.groupBy("company_id").agg(F.min("company_name").alias("company_name")), "company_id", "left")
            .select("company_id", "Year", "company_name", "Carbon_emissions", "carbon_change_pct", *names[1:]))


def conflicting_emissions(fiscal_years: DataFrame, env_metrics: DataFrame) -> DataFrame:
    """Company years for which the current figures of two or more reports differ."""
    figure = F.col("Carbon_emissions")
    return (latest_metric_values(env_metrics).filter(_stated(figure) & F.col("Year").isNotNull())
            .join(report_owners(fiscal_years), "Hash").groupBy("company_id", "Year")
            .agg(F.count("*").alias("reports"), F.min(figure).alias("lowest"), F.max(figure).alias("highest"))
            .filter("reports > 1 and lowest < highest")
            .withColumn("spread_pct", _percent_change(F.col("highest"), F.col("lowest"))))
