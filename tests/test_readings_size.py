import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.operators import readings
from aerolake.plans import quality, scheduled_load
from aerolake.sources import sinks
from aerolake.sources.tables import LANDED_RECORDS, STATIONS


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """4000 different rows and 50 copies, for tasks of 100 rows."""
    monkeypatch.setattr(readings, "ROWS_PER_TASK", 100)
    start = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    rows = [("2024-11-01", i % 7, "NO2", start + dt.timedelta(minutes=i), float(i), "run", start) for i in range(4000)]
    spark.createDataFrame(rows + rows[:50], LANDED_RECORDS).write.parquet(f"{tmp_path}/landed_records.parquet")
    return str(tmp_path)


def task_sizes(found):
    return [x["count"] for x in found.groupBy(F.spark_partition_id()).count().collect()]


def test_more_landed_rows_get_more_tasks(spark, folder):
    landed = spark.read.schema(LANDED_RECORDS).parquet(f"{folder}/landed_records.parquet")
    sizes = task_sizes(readings.clean_readings(landed))
    assert sum(sizes) == 4000 and max(sizes) < 200


def test_small_partitions_are_not_merged_into_large_tasks(spark, folder):
    landed = spark.read.schema(LANDED_RECORDS).parquet(f"{folder}/landed_records.parquet")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        sizes = task_sizes(readings.clean_readings(landed))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(sizes) == 4000 and max(sizes) < 200


def test_copies_are_dropped_in_more_tasks(spark, folder):
    sizes = task_sizes(quality.dedup_landed_records(spark, folder))
    assert sum(sizes) == 4000 and max(sizes) < 200


def test_reloaded_days_are_read_in_more_tasks(spark, folder):
    landed = spark.read.schema(LANDED_RECORDS).parquet(f"{folder}/landed_records.parquet")
    stations = spark.createDataFrame([(i, *[None] * 2, "north", *[None] * 8) for i in range(7)], STATIONS)
    days = spark.createDataFrame([("air_quality.daily_north", f"2024-11-0{i}") for i in range(1, 5)],
                                 "table_name STRING, partition_key STRING")
    sizes = task_sizes(scheduled_load.readings_of_days(landed, stations, days))
    assert sum(sizes) == 4000 and max(sizes) < 200


def test_a_large_day_is_written_by_several_tasks(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "WRITE_SIZE", "1KB")
    before = spark.conf.get(sinks.TASK_SIZE)
    rows = spark.read.schema(LANDED_RECORDS).parquet(f"{folder}/landed_records.parquet").repartition(8)
    sinks.write_days(rows, f"{tmp_path}/out", "partition_key")
    assert len(list((tmp_path / "out").glob("partition_key=*/*.parquet"))) > 1
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4050
    assert spark.conf.get(sinks.TASK_SIZE) == before
