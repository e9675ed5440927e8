"""Aggregates over clean readings: daily and hourly means, coverage, network stats.

All of them are hash aggregates with map-side partial aggregation, so a busy
station or day contributes one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.time import day_hours, local_date, utc_hour

# Formula codes that get their own column in the wide daily table, in column order.
PIVOT_FORMULAS = ["PM10", "PM25", "NO2", "O3", "NO", "SO2", "CO", "NH3"]


def mean_and_count(value: str = "value") -> list:
    """avg of non-null values (NaN read as null) and their count."""
    v = F.nanvl(F.col(value), F.lit(None).cast("double"))
    return [F.avg(v).alias("avg_value"), F.count(v).alias("n_value")]


def daily_average(readings: DataFrame, keys: tuple[str, ...] = ("measurement_date", "station_number", "formula")) -> DataFrame:
    """Mean and count of non-null values per local day and the given keys."""
    return readings.groupBy(*keys).agg(*mean_and_count())


def hourly_average(readings: DataFrame) -> DataFrame:
    """Mean and count per station, formula and UTC hour."""
    hour = utc_hour("timestamp_measured").alias("hour_start")
    return readings.groupBy("station_number", "formula", hour).agg(*mean_and_count())


def running_means(hourly: DataFrame, hours: int = 8, least: int = 6) -> DataFrame:
    """The mean of the ``hours`` hourly means up to each hour, where ``least`` of these hours have one.

    Every hourly mean counts towards its own hour and the ones after it, so an
    hour without readings has its running mean too, and all that crosses the
    shuffle are partial sums.
    """
    later = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda x: F.col("hour_start") + F.make_dt_interval(hours=x))
    spread = hourly.where("n_value > 0").select("station_number", "formula", F.explode(later).alias("hour_start"), "avg_value")
    return (spread.groupBy("station_number", "formula", "hour_start")
            .agg(F.avg("avg_value").alias("running_mean"), F.count("*").alias("n_hours")).where(F.col("n_hours") >= least))


def daily_peaks(running: DataFrame) -> DataFrame:
    """The highest running mean of each local day, the day on which a mean's last hour starts, and their number."""
    return running.groupBy(local_date("hour_start").alias("measurement_date"), "station_number", "formula").agg(
        F.max("running_mean").alias("peak_value"), F.count("*").alias("n_means"))


def day_coverage(readings: DataFrame) -> DataFrame:
    """Distinct UTC hours with a non-null value per day, station and formula, against the day length.

    Rows whose values are all null still appear, with n_hours 0.
    """
    hour = F.when(F.col("value").isNotNull(), utc_hour("timestamp_measured"))
    counted = (readings.groupBy("measurement_date", "station_number", "formula")
               .agg(F.count_distinct(hour).cast("int").alias("n_hours")))
    return with_coverage(counted)


def with_coverage(df: DataFrame) -> DataFrame:
    return (df.withColumn("day_hours", day_hours("measurement_date"))
            .withColumn("coverage", F.col("n_hours") / F.col("day_hours")))


def component_stats(readings: DataFrame) -> DataFrame:
    """Network-wide statistics per day and formula over non-null values."""
    v = F.col("value")
    return (readings.groupBy("measurement_date", "formula").agg(
        F.count_distinct(F.when(v.isNotNull(), F.col("station_number"))).alias("n_stations"),
        F.count(v).alias("n_values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("avg_value"),
        F.stddev_samp(v).alias("stddev_value"),
    ))


def pivot_daily(readings: DataFrame, formulas: list[str] = PIVOT_FORMULAS) -> DataFrame:
    """One row per day and station with a daily-mean column per formula.

    Written as conditional aggregates rather than ``pivot`` so the column list
    is fixed and no extra job runs to discover pivot values. Readings of other
    formulas still make their row exist.
    """
    means = [F.avg(F.when(F.col("formula") == f, F.col("value"))).alias(f.lower()) for f in formulas]
    return readings.groupBy("measurement_date", "station_number").agg(*means)
