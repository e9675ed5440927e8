"""The streaming jobs end where the batch jobs end, also across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from aerolake.operators import requests
from aerolake.plans.readings import compute_daily_average
from aerolake.sources.tables import API_RESPONSES, LANDED_RECORDS, Tables
from aerolake.streaming.daily_average import DailyAverageStream
from aerolake.streaming.failure_monitor import FailureMonitor
from aerolake.streaming.silent_stations import SilenceMonitor


def same(a, b, round_avg=False):
    """Equal as multisets, compared on the driver (the results are small)."""
    if round_avg:
        a, b = a.withColumn("avg_value", F.round("avg_value", 9)), b.withColumn("avg_value", F.round("avg_value", 9))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.select(*a.columns).collect()), key=key)


def feed(df, path, parts, order):
    """Write ``df`` as ``parts`` separate arrivals under ``path``."""
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    for p in range(parts):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(path)


def stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_daily_average_stream_equals_batch(spark, odd, tmp_path):
    t = Tables(spark, odd)
    src = str(tmp_path / "src")
    feed(t.landed_records, src, 3, "run_id")
    job = DailyAverageStream(spark, str(tmp_path / "state"), str(tmp_path / "avg"))
    job.start(stream(spark, src, LANDED_RECORDS), str(tmp_path / "ck")).awaitTermination()
    assert same(job.read(), compute_daily_average(t.landed_records), round_avg=True)


def test_failure_monitor_equals_batch_summary(spark, odd, tmp_path):
    t = Tables(spark, odd)
    src = str(tmp_path / "src")
    feed(t.api_responses, src, 3, "request_id")
    job = FailureMonitor(spark, str(tmp_path / "state"), str(tmp_path / "out"))
    job.start(stream(spark, src, API_RESPONSES), str(tmp_path / "ck")).awaitTermination()
    assert same(job.read(), requests.day_summary(requests.outcomes(t.api_responses)))


def silences(rows, pause=dt.timedelta(hours=6)):
    """Silences of (station, instant, value) rows, instant by instant."""
    reported = {}
    for station, at, value in rows:
        if value is not None:
            reported.setdefault(station, set()).add(at)
    latest = max(max(x) for x in reported.values())
    found = set()
    for station, instants in reported.items():
        own = sorted(instants)
        found |= {(station, a, b) for a, b in zip(own, [*own[1:], None]) if (b or latest) - a > pause}
    return found


def test_silences_are_corrected_by_late_rows_after_a_restart(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)
    def rows(*hours):
        return [("k", station, "NO2", start + dt.timedelta(hours=hour), value, "run", start) for station, hour, value in hours]
    early = rows((1, 0, 1.0), (1, 6, 1.0), (1, 30, 2.0), (1, 30, 2.0), (2, 0, 1.0), (2, 20, 1.0), (3, 1, None), (4, 40, 0.0))
    late = rows((1, 18, 1.0), (2, 5, 1.0), (2, 10, 3.0), (2, 15, 1.0), (2, 16, None), (4, 34, 1.0))
    src, job = str(tmp_path / "src"), SilenceMonitor(spark, str(tmp_path / "report"))
    arrived = []
    for part in (early, late):
        arrived += [(x[1], x[3], x[4]) for x in part]
        spark.createDataFrame(part, LANDED_RECORDS).coalesce(1).write.mode("append").parquet(src)
        job.start(stream(spark, src, LANDED_RECORDS), str(tmp_path / "ck")).awaitTermination()
        found = [tuple(x) for x in job.read().collect()]
        assert len(found) == len(set(found)) and set(found) == silences(arrived)


def test_silence_stream_equals_instants_of_the_landing_zone(spark, odd, tmp_path):
    landed = Tables(spark, odd).landed_records
    src, job = str(tmp_path / "src"), SilenceMonitor(spark, str(tmp_path / "report"))
    feed(landed, src, 3, "run_id")
    job.start(stream(spark, src, LANDED_RECORDS), str(tmp_path / "ck")).awaitTermination()
    expected = silences(landed.select("station_number", "timestamp_measured", "value").collect())
    assert {tuple(x) for x in job.read().collect()} == expected
