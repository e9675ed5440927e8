"""Daily reports over the landing zone's clean readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.text import formula_code, strip_blanks
from aerolake.functions.time import (DAY_KEY_FORMAT, LOCAL_ZONE, as_date, day_hours, day_start, local_bounds,
                                     utc_hour)
from aerolake.operators import averages, neighbours, readings
from aerolake.session import work_dir
from aerolake.sources.sinks import read_days, write_days
from aerolake.sources.tables import Tables

DAILY_AVERAGE = ("measurement_date DATE, station_number BIGINT, formula STRING, "
                 "avg_value DOUBLE, n_value BIGINT")
DAILY_AVERAGE_COLUMNS = ["measurement_date", "station_number", "formula", "avg_value", "n_value"]


def compute_daily_average(landed: DataFrame) -> DataFrame:
    """Mean of each station's readings per local day and formula (not per landing key)."""
    return averages.daily_average(readings.clean_readings(landed)).select(*DAILY_AVERAGE_COLUMNS)


def daily_average(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily averages from the landing zone, written partitioned by measurement_date.

    Newest fetch per landing key, late rows placed on their own local day,
    one reading per station, formula and instant.
    """
    out = out or work_dir(spark, "daily_average")
    write_days(compute_daily_average(Tables(spark, root).landed_records), out)
    return read_days(spark, out, DAILY_AVERAGE, DAILY_AVERAGE_COLUMNS)


def daily_average_for_days(landed: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Daily averages of local days first..last, equal to the full average filtered to them."""
    clean = readings.clean_readings_between(landed, *local_bounds(first, last))
    return averages.daily_average(clean).select(*DAILY_AVERAGE_COLUMNS)


def daily_average_for_day_range(spark: SparkSession, root: str,
                                first: str = "2024-11-01", last: str = "2024-11-30") -> DataFrame:
    """Daily averages for local days first..last (inclusive)."""
    return daily_average_for_days(Tables(spark, root).landed_records, first, last)


def station_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hours with a valid reading per local day, station and formula, against the day's length."""
    cov = averages.day_coverage(readings.clean_readings(Tables(spark, root).landed_records))
    return cov.select("measurement_date", "station_number", "formula", "n_hours", "day_hours", "coverage")


def incomplete_days(clean: DataFrame, stations: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Station days where a formula the station measures is missing or covers too few hours.

    The considered set is every (day, registered station) with a reading times
    the formulas in the station's ``components`` list; formulas without a
    reading count 0 hours.
    """
    hour = F.when(F.col("value").isNotNull(), utc_hour("timestamp_measured"))
    measured = (clean.groupBy("measurement_date", "station_number", "formula")
                .agg(F.count_distinct(hour).cast("int").alias("n_hours")))
    station_days = clean.select("measurement_date", "station_number").distinct()
    expected = (station_days.join(stations.select("station_number", "components"), "station_number")
                .select("measurement_date", "station_number",
                        F.explode(F.array_distinct("components")).alias("formula")))
    joined = (expected.join(measured, ["measurement_date", "station_number", "formula"], "left")
              .withColumn("n_hours", F.coalesce("n_hours", F.lit(0))))
    cov = averages.with_coverage(joined)
    return (cov.where(F.col("coverage") < threshold)
            .select("measurement_date", "station_number", "formula", "n_hours", "day_hours", "coverage"))


def incomplete_station_days(spark: SparkSession, root: str, threshold: float = 0.75) -> DataFrame:
    """Candidates for re-fetching: station days with a measured formula below the coverage threshold."""
    t = Tables(spark, root)
    return incomplete_days(readings.clean_readings(t.landed_records), t.stations, threshold)


def daily_component_stats(spark: SparkSession, root: str) -> DataFrame:
    """Network-wide daily statistics per formula."""
    return averages.component_stats(readings.clean_readings(Tables(spark, root).landed_records))


def pivot_components(spark: SparkSession, root: str) -> DataFrame:
    """One row per local day and station, one daily-mean column per formula."""
    return averages.pivot_daily(readings.clean_readings(Tables(spark, root).landed_records))


def hourly_average(spark: SparkSession, root: str) -> DataFrame:
    """Readings brought to an hourly grain: mean per station, formula and UTC hour."""
    return averages.hourly_average(readings.clean_readings(Tables(spark, root).landed_records))


def peak_eight_hour_mean(spark: SparkSession, root: str, formulas: tuple[str, ...] = ("O3", "CO")) -> DataFrame:
    """Per station and local day, the highest running 8-hour mean of the gases whose limits refer to it."""
    landed = Tables(spark, root).landed_records.where(formula_code("formula").isin(*formulas))
    hourly = averages.hourly_average(readings.one_per_instant(readings.normalised(landed.join(
        readings.newest_runs(Tables(spark, root).landed_records), [*readings.KEY, "run_id"], "left_semi"))))
    return averages.daily_peaks(averages.running_means(hourly))


def estimate_missing_days(spark: SparkSession, root: str, first: str = "2024-10-20", last: str = "2025-04-19") -> DataFrame:
    """Daily means that stations in service did not deliver, estimated from the stations within 25 km."""
    t = Tables(spark, root)
    return neighbours.estimated_gaps(compute_daily_average(t.landed_records), t.stations, as_date(first), as_date(last))


def enrich(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach registry attributes to every reading; unregistered stations keep null attributes."""
    attrs = stations.select("station_number", "station_code",
                            strip_blanks("name").alias("station_name"),
                            "network", "station_type", "municipality")
    return (clean.join(attrs, "station_number", "left")
            .select("measurement_date", "station_number", "formula", "timestamp_measured", "value",
                    "station_code", "station_name", "network", "station_type", "municipality"))


def enrich_with_stations(spark: SparkSession, root: str) -> DataFrame:
    """Every clean reading with its station's registry attributes."""
    t = Tables(spark, root)
    return enrich(readings.clean_readings(t.landed_records), t.stations)


def consolidate_readings(spark: SparkSession, root: str) -> DataFrame:
    """One clean reading per station, formula and instant, on its own local day."""
    clean = readings.clean_readings(Tables(spark, root).landed_records, carry=("run_id", "partition_key"))
    return clean.select("measurement_date", "station_number", "formula", "timestamp_measured",
                        "value", "partition_key", "run_id")


def latest_fetch_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every landing key's newest fetch, unchanged."""
    return readings.current_landing(Tables(spark, root).landed_records)


def daily_calendar(spark: SparkSession, root: str, start: str | dt.date | None = None, end: str | dt.date | None = None,
                   end_offset: int = 0, zone: str = LOCAL_ZONE, key_format: str = DAY_KEY_FORMAT) -> DataFrame:
    """Local days from ``start`` up to, not including, ``end``: key, UTC start and end, and length in hours.

    Without ``start`` or ``end`` the calendar spans the landing zone's keys,
    days without any landed row included. ``end_offset`` moves the end by
    whole days, ``zone`` is where the days are local, and ``key_format`` is
    the date pattern of their keys.
    """
    landed_day = F.col("partition_key").try_cast("date")
    span = spark.range(1) if start and end else Tables(spark, root).landed_records.agg(
        F.min(landed_day).alias("first"), F.max(landed_day).alias("last"))
    first = F.lit(as_date(start)) if start else F.col("first")
    last = F.date_add(F.lit(as_date(end)), end_offset - 1) if end else F.date_add("last", end_offset)
    days = span.select(F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY")))).alias("day"))
    return days.select(F.date_format("day", key_format).alias("partition_key"), F.col("day").alias("measurement_date"),
                       day_start("day", zone).alias("starts_at"), day_start(F.date_add("day", 1), zone).alias("ends_at"),
                       day_hours("day", zone).alias("day_hours"))
