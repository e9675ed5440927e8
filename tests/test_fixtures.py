"""Small hand-built inputs: nine sample rows over three landing days, and the edge cases around them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.functions.time import day_hours, day_start, local_date

UTC = dt.timezone.utc


def sample_rows(spark):
    """Three landing partitions of three rows; every partition holds three measurement dates."""
    rows = []
    for key in ["2021-01-01", "2021-01-02", "2021-01-03"]:
        for station, day, pm10, pm25 in [(1, "2021-01-01", 20, 10), (2, "2021-01-02", 30, 20),
                                         (3, "2021-01-03", 40, 30)]:
            rows.append((key, station, day, pm10, pm25))
    return spark.createDataFrame(rows, "partition_key STRING, station_number BIGINT, measurement_date STRING, "
                                       "pm10 BIGINT, pm25 BIGINT")


def test_concat_keeps_every_row_and_the_key_is_not_the_date(spark):
    df = sample_rows(spark)
    assert df.count() == 9
    assert df.where(F.col("partition_key") != F.col("measurement_date")).count() == 6


def test_average_by_measurement_date_not_by_key(spark):
    df = sample_rows(spark)
    by_day = {r[0]: (r[1], r[2]) for r in df.groupBy("measurement_date").agg(F.avg("pm10"), F.avg("pm25")).collect()}
    assert by_day == {"2021-01-01": (20.0, 10.0), "2021-01-02": (30.0, 20.0), "2021-01-03": (40.0, 30.0)}
    by_key = {r[1:] for r in df.groupBy("partition_key").agg(F.avg("pm10"), F.avg("pm25")).collect()}
    assert by_key == {(30.0, 20.0)}


def test_clock_changes(spark):
    days = spark.createDataFrame([(dt.date(2024, 10, 20),), (dt.date(2024, 10, 27),), (dt.date(2024, 11, 7),),
                                  (dt.date(2025, 3, 30),)], "d DATE")
    got = {r[0]: (r[1], r[2]) for r in days.select("d", day_hours("d"), day_start("d")).collect()}
    # Spark returns naive datetimes in the session zone, which the test session sets to UTC.
    assert got[dt.date(2024, 10, 20)] == (24, dt.datetime(2024, 10, 19, 22))
    assert got[dt.date(2024, 10, 27)] == (25, dt.datetime(2024, 10, 26, 22))
    assert got[dt.date(2024, 11, 7)] == (24, dt.datetime(2024, 11, 6, 23))
    assert got[dt.date(2025, 3, 30)] == (23, dt.datetime(2025, 3, 29, 23))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_day_does_not_depend_on_session_zone(spark, zone):
    instants = [dt.datetime(2024, 10, 26, 21, 59, 59, tzinfo=UTC), dt.datetime(2024, 10, 26, 22, tzinfo=UTC),
                dt.datetime(2025, 3, 29, 22, 59, tzinfo=UTC), dt.datetime(2025, 3, 29, 23, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in instants], "ts TIMESTAMP")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r[0] for r in df.select(local_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2024, 10, 26), dt.date(2024, 10, 27), dt.date(2025, 3, 29), dt.date(2025, 3, 30)]


def response_rows(spark):
    # Made-up responses for the test: one good body, an empty one, a truncated one and a server error.
    good = '[{"station_number": 1, "formula": "PM10", "value": 20.5, "timestamp_measured": "2021-01-01T10:00:00+00:00"}]'
    return spark.createDataFrame([
        (1, "r1", None, "2021-01-01", 1, 1, dt.datetime(2021, 1, 2, tzinfo=UTC), 200, 5, good),
        (2, "r2", None, "2021-01-01", 2, 1, dt.datetime(2021, 1, 2, tzinfo=UTC), 200, 5, "[]"),
        (3, "r3", None, "2021-01-01", 3, 1, dt.datetime(2021, 1, 2, tzinfo=UTC), 200, 5, "[{oops"),
        (4, "r4", None, "2021-01-01", 4, 1, dt.datetime(2021, 1, 2, tzinfo=UTC), 500, 5, None),
        (4, "r4", None, "2021-01-01", 4, 1, dt.datetime(2021, 1, 2, tzinfo=UTC), 500, 5, None),
    ], "request_id BIGINT, run_id STRING, backfill_id STRING, partition_key STRING, station_number BIGINT, "
       "attempt INT, requested_at TIMESTAMP, status_code INT, elapsed_ms INT, body STRING")


def batch(spark, day, values):
    return spark.createDataFrame(
        [("t", dt.date.fromisoformat(day), i, "PM10", dt.datetime.fromisoformat(day).replace(hour=12, tzinfo=UTC), v)
         for i, v in enumerate(values)],
        "table_name STRING, measurement_date DATE, station_number BIGINT, formula STRING, "
        "timestamp_measured TIMESTAMP, value DOUBLE")


def test_hours_are_utc_hours_in_any_session_zone(spark):
    from aerolake.functions.time import utc_hour
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 10, 45, tzinfo=UTC),)], "ts TIMESTAMP")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        micros = df.select(F.unix_micros(utc_hour("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2025, 1, 1, 10, tzinfo=UTC).timestamp()) * 1_000_000


def test_nan_does_not_poison_a_daily_mean(spark):
    from aerolake.operators import averages
    df = spark.createDataFrame([(dt.date(2021, 1, 1), 1, "PM10", 10.0), (dt.date(2021, 1, 1), 1, "PM10", float("nan")),
                                (dt.date(2021, 1, 1), 1, "PM10", 20.0), (dt.date(2021, 1, 1), 1, "PM10", None)],
                               "measurement_date DATE, station_number BIGINT, formula STRING, value DOUBLE")
    row = averages.daily_average(df).first()
    assert row["avg_value"] == 15.0 and row["n_value"] == 2
