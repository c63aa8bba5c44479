"""Approximate queries stay within their stated error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from lakesteward.functions import zone_of
from lakesteward.plans import governance, maintenance
from lakesteward.plans import warehouse as wh
from lakesteward.operators.revisions import latest_metric_values
from tests.conftest import data


def rank_ok(values, got, q):
    """got is a value present, whose rank is within max(1, 0.01 n) of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_reports_per_year_within_five_percent(spark, sf):
    folder = data(sf)
    env = wh.load(spark, folder, "env_metrics")
    exact = {r.Year: r.n for r in env.where("Year IS NOT NULL").groupBy("Year")
             .agg(F.count_distinct("Hash").alias("n")).collect()}
    got = {r.Year: r.reports for r in maintenance.approx_reports_per_year(spark, folder).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= max(1, 0.05 * n), (year, got[year], n)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_size_quantiles_ranks(spark, sf):
    folder = data(sf)
    listing = governance.lake_listing(spark, folder).where("size IS NOT NULL")
    sizes = {}
    for r in listing.select(zone_of("name").alias("p"), "size").collect():
        sizes.setdefault(r.p, []).append(r.size)
    got = governance.approx_size_quantiles(spark, folder).collect()
    assert {r.prefix for r in got} == set(sizes)
    for r in got:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(sizes[r.prefix], v, q), (r.prefix, q, v)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_emission_quantiles_ranks_and_exact_counts(spark, sf):
    folder = data(sf)
    current = latest_metric_values(wh.load(spark, folder, "env_metrics")) \
        .where("Carbon_emissions IS NOT NULL AND Carbon_emissions <> -1")
    values = {}
    for r in current.select("Year", "Carbon_emissions").collect():
        values.setdefault(r.Year, []).append(r.Carbon_emissions)
    got = maintenance.approx_emission_quantiles(spark, folder).collect()
    assert {r.Year for r in got} == set(values)
    for r in got:
        assert r.keys == len(values[r.Year])
        assert rank_ok(values[r.Year], r.p50, 0.5) and rank_ok(values[r.Year], r.p90, 0.9)
