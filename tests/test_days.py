"""Calendars, day-bounded loads, request spacing and record times."""

import datetime as dt
import math

import pytest

from aerolake.functions.responses import instant
from aerolake.plans.readings import daily_calendar
from aerolake.plans.warehouse import load_batch
from aerolake.sources.tables import Tables


def test_calendar_takes_bounds_offset_zone_and_key_format(spark, small):
    def keys(*args, **options):
        return sorted(x.partition_key for x in daily_calendar(spark, small, *args, **options).collect())

    nine = [f"2021-01-0{i}" for i in range(1, 10)]
    assert keys("2021-01-01", "2021-01-10") == nine
    assert keys("2021-01-01", "2021-01-10", end_offset=-1) == nine[:-1]
    assert keys("2021-01-01", "2021-01-03", key_format="yyyyMMdd") == ["20210101", "20210102"]
    assert keys("2021-01-03", "2021-01-01") == []
    for day, zone, hours in (("2024-10-27", "Europe/Amsterdam", 25), ("2025-03-30", "Europe/Amsterdam", 23),
                             ("2025-03-30", "UTC", 24)):
        found = daily_calendar(spark, small, day, dt.date.fromisoformat(day) + dt.timedelta(days=1), zone=zone).collect()
        assert [x.day_hours for x in found] == [hours]


def test_one_day_load_equals_the_full_load_of_that_day_and_pushes_its_range(spark, small):
    t = Tables(spark, small)
    day = load_batch(t.landed_records, t.stations, "2024-11-07", "2024-11-07")
    full = load_batch(t.landed_records, t.stations, None, None).where("measurement_date = '2024-11-07'")
    assert day.count() and sorted(map(repr, day.collect())) == sorted(map(repr, full.collect()))
    assert "GreaterThanOrEqual(timestamp_measured" in day._jdf.queryExecution().executedPlan().toString()


def test_record_times_do_not_depend_on_the_session_zone(spark):
    texts = {"2025-01-15": 0, "2025-01-15T06:00:00": 6, "2025-01-15T06:00:00Z": 6, "2025-01-15T06:00:00+02:00": 4}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            rows = spark.createDataFrame([(x,) for x in texts], "t string").select("t", instant("t").cast("long").alias("s"))
            assert {x.t: (x.s - 1736899200) / 3600 for x in rows.collect()} == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
