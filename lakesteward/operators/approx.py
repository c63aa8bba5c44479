"""Approximate distinct counts and quantiles, with sketches that merge across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward import policy
from lakesteward.functions import zone_of
from lakesteward.operators.revisions import latest_metric_values

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_reports_per_year(env: DataFrame) -> DataFrame:
    """Per non-null Year: an estimate of the distinct non-null report hashes (0 when none)."""
    return env.where(F.col("Year").isNotNull()).groupBy("Year").agg(
        F.approx_count_distinct("Hash", DISTINCT_RSD).cast("long").alias("reports"))


def approx_size_quantiles(listing: DataFrame) -> DataFrame:
    """Per zone with a known size: p50, p90 and p99 of object size (values present in the zone)."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return listing.where(F.col("size").isNotNull()).groupBy(zone_of("name").alias("prefix")) \
        .agg(q.alias("_q")).select("prefix", *[F.col("_q")[i].cast("long").alias(n)
                                               for i, n in enumerate(("p50", "p90", "p99"))])


def approx_emission_quantiles(env: DataFrame, sentinel=policy.SENTINEL) -> DataFrame:
    """Per Year, over the current emission value of each key (null and sentinel left out):
    keys (exact), p50 and p90."""
    current = latest_metric_values(env)
    values = current.where(F.col("Carbon_emissions").isNotNull()
                           & (F.col("Carbon_emissions") != sentinel))
    q = F.percentile_approx("Carbon_emissions", [0.5, 0.9], QUANTILE_ACCURACY)
    return values.groupBy("Year").agg(F.count(F.lit(1)).alias("keys"), q.alias("_q")) \
        .select("Year", "keys", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
