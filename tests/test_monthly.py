"""Months built from stored daily summaries."""

import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from aerolake.operators import readings
from aerolake.plans import monthly
from aerolake.plans.oracle_sql import MONTHLY_AVERAGE_FROM_DAYS_SQL
from aerolake.sources.tables import LANDED_RECORDS, Tables
from tests.oracle import assert_same

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def test_months_match_sql_and_quantiles_their_error(spark, small, odd):
    for root in (small, odd):
        found = monthly.monthly_average_from_days(spark, root).cache()
        assert assert_same(found.drop(*QUANTILES), root, MONTHLY_AVERAGE_FROM_DAYS_SQL) > 0
        clean = readings.clean_readings(Tables(spark, root).landed_records).where("value is not null")
        values = {(x.month, x.station_number, x.formula): sorted(x.values) for x in
                  clean.groupBy(F.trunc("measurement_date", "month").alias("month"), "station_number", "formula")
                  .agg(F.collect_list("value").alias("values")).collect()}
        for x in found.collect():
            own = values.get((x.month, x.station_number, x.formula), [])
            for name, q in QUANTILES.items():
                assert (x[name] is None) == (not own)
                if own:
                    assert bisect_left(own, x[name]) <= (q + 0.01) * len(own) + 1
                    assert len(own) - bisect_right(own, x[name]) <= (1 - q + 0.01) * len(own) + 1


def test_a_changed_day_replaces_its_summaries_alone(spark, tmp_path):
    table = monthly.summary_table(spark, str(tmp_path / "summaries"))

    def refresh(first, last, *values):
        rows = [(f"2025-03-{day:02d}", 1, "NO2", dt.datetime(2025, 3, day, 12, 0, at), float(value), "run", dt.datetime(2025, 4, 1))
                for day, *own in values for at, value in enumerate(own)]
        monthly.refresh_days(table, spark.createDataFrame(rows, LANDED_RECORDS), first, last)
        return [tuple(x)[3:7] for x in monthly.month_statistics(table.read()).collect()]

    assert refresh("2025-03-01", "2025-03-31", (4, 1, 2), (5, 3, 10)) == [(2, 4, 4.0, 2.0)]
    untouched = {x: x.stat().st_mtime_ns for x in (tmp_path / "summaries" / "measurement_date=2025-03-04").iterdir()}
    # Only the fifth is summarised again, although the fourth has other values by now.
    assert refresh("2025-03-05", "2025-03-05", (4, 100), (5, 3, 6)) == [(2, 4, 3.0, 2.0)]
    assert refresh("2025-03-05", "2025-03-06") == [(1, 2, 1.5, 1.0)]
    assert all(x.stat().st_mtime_ns == time for x, time in untouched.items())
