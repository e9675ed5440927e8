"""Approximate aggregates for network-scale monitoring.

Each is a mergeable sketch aggregated partially on the map side, so the
shuffle carries one sketch per group and task, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.time import local_date


def distinct_stations_per_day(landed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct stations with a non-null reading per local day.

    An HLL sketch with 2^14 slots has a relative standard error near 0.8%;
    below a few thousand stations it still holds the exact list of coupons,
    so small days are counted exactly.
    """
    rows = landed.where(F.col("value").isNotNull() & F.col("formula").isNotNull())
    return (rows.groupBy(local_date("timestamp_measured").alias("measurement_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("station_number", lg_config_k)).alias("n_stations")))


def value_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of non-null values per formula.

    percentile_approx keeps a quantile summary with rank error at most
    n / accuracy (0.01% here).
    """
    v = F.col("value")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (readings.where(v.isNotNull()).groupBy("formula")
            .agg(F.count(v).alias("n_values"), q.alias("q"))
            .select("formula", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_stations(landed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of all rows, with their row counts.

    Counting per station with map-side partial aggregation sends at most one
    row per station and task through the shuffle, so the counts can be exact
    at the price of a sketch; the total is a scalar subquery.
    """
    total = landed.select(F.count("*")).scalar()
    counts = landed.groupBy("station_number").agg(F.count("*").alias("n_rows_est"))
    return (counts.where(F.col("n_rows_est") >= F.lit(min_share) * total)
            .select("station_number", "n_rows_est", (F.col("n_rows_est") / total).alias("share_est")))
