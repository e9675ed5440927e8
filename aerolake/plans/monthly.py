"""Monthly statistics from stored daily summaries.

A summary holds what a month needs of one day of one sensor: the count and sum
of its values, and a short list of values that stand for equal shares of the
day. Summaries of any days can be put together, so a late correction costs the
summaries of its own days and no other reading is looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.time import local_bounds
from aerolake.operators import readings
from aerolake.session import work_dir
from aerolake.sources.daytable import DayTable
from aerolake.sources.tables import Tables

SUMMARIES = ("measurement_date DATE, station_number BIGINT, formula STRING, n_value BIGINT, sum_value DOUBLE, "
             "points ARRAY<STRUCT<value: DOUBLE, weight: BIGINT>>")
#: Values kept of a day. A quantile's rank is off by half of a share at most, 0.25 % of the values, and half a value per day.
POINTS = 200


def day_summaries(clean: DataFrame, points: int = POINTS) -> DataFrame:
    """One summary per local day, station and formula with a reading.

    Sorted values are cut into ``points`` runs of nearly equal length, each
    kept as its middle value and length. Fewer values are kept one by one.
    A group holds one sensor's day.
    """
    value = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    days = clean.groupBy("measurement_date", "station_number", "formula").agg(
        F.count(value).alias("n_value"), F.sum(value).alias("sum_value"), F.sort_array(F.collect_list(value)).alias("sorted"))
    kept = F.least(F.col("n_value"), F.lit(points))
    start = lambda run: F.floor(run * F.col("n_value") / kept)
    runs = F.when(kept > 0, F.sequence(F.lit(0).cast("long"), kept - 1)).otherwise(F.array().cast("array<bigint>"))
    kept_points = F.transform(runs, lambda run: F.struct(
        F.get("sorted", F.floor((start(run) + start(run + 1) - 1) / 2).cast("int")).alias("value"),
        (start(run + 1) - start(run)).alias("weight")))
    return days.select("measurement_date", "station_number", "formula", "n_value", "sum_value", kept_points.alias("points"))


def summary_table(spark: SparkSession, path: str) -> DayTable:
    """The stored summaries, partitioned by day."""
    return DayTable(spark, path, SUMMARIES, day="measurement_date", marker="station_number", cluster_by=("station_number", "formula"))


def refresh_days(table: DayTable, landed: DataFrame, first: str, last: str) -> None:
    """Replace the summaries of local days ``first`` to ``last`` by those of the landing zone now; other days stay as they are."""
    clean = readings.clean_readings_between(landed, *local_bounds(first, last))
    days = table.spark.sql(f"SELECT explode(sequence(DATE '{first}', DATE '{last}')) AS measurement_date")
    table.rewrite_days(day_summaries(clean), days)


def month_statistics(summaries: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Means and quantiles per month, station and formula, from the summaries of its days alone."""
    key = ["month", "station_number", "formula"]
    summaries = summaries.withColumn("month", F.trunc("measurement_date", "month"))
    months = summaries.groupBy(*key).agg(F.count_if(F.col("n_value") > 0).alias("n_days"), F.sum("n_value").alias("n_value"),
                                         F.sum("sum_value").alias("sum_value"))
    points = summaries.select(*key, F.inline("points")).groupBy(*key, "value").agg(F.sum("weight").alias("weight"))
    ordered = Window.partitionBy(*key).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = points.withColumns({"reached": F.sum("weight").over(ordered), "n": F.sum("weight").over(Window.partitionBy(*key))})
    estimates = ranked.groupBy(*key).agg(*[F.min(F.when(F.col("reached") >= q * F.col("n"), F.col("value"))).alias(f"p{q * 100:.0f}")
                                           for q in quantiles])
    return (months.join(estimates, key, "left").withColumn("avg_value", F.try_divide("sum_value", "n_value"))
            .select(*key, "n_days", "n_value", "avg_value", *[c for c in estimates.columns if c not in key]))


def monthly_average_from_days(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every landed day, store the summaries, and build the months from them."""
    table = summary_table(spark, work_dir(spark, "daily-summaries"))
    clean = readings.clean_readings(Tables(spark, root).landed_records)
    table.rewrite_days(day_summaries(clean), clean.select("measurement_date"))
    return month_statistics(table.read())
