"""What stays readable after retention and schema changes."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake.operators import versions
from aerolake.plans.warehouse import  expire
from aerolake.sources.tables import Tables

ROW = "table_name string, measurement_date date, station_number bigint, formula string, timestamp_measured timestamp"
DAY = dt.date(2025, 1, 1)
NOON = dt.datetime(2025, 1, 1, 12)


def multiset(df):
    return Counter(map(tuple, df.select(*versions.CONTENT_COLUMNS).collect()))


def test_expiry_keeps_current_content_and_retained_versions(spark, small, tmp_path):
    t = Tables(spark, small)
    cutoff = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    wh = expire(t.warehouse_rows, t.snapshots, cutoff, spark, str(tmp_path / "expired"))
    assert wh.snapshots().count() < t.snapshots.count() and wh.rows().count() < t.warehouse_rows.count()
    assert multiset(wh.content()) == multiset(versions.content(t.warehouse_rows, t.snapshots))
    for pick in (F.min, F.max):
        upto = wh.snapshots().groupBy("table_name").agg(pick("sequence_number").alias("upto_seq"))
        assert multiset(wh.content(upto)) == multiset(versions.content(t.warehouse_rows, t.snapshots, upto))
