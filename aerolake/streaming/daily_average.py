"""Daily averages maintained while landed rows arrive as a stream.

State, all of it day-partitioned Parquet under one folder:

* ``index``: one row per landing key with its current run (fetched_at,
  run_id) and the local days its rows cover, partitioned by landing day.
* ``readings``: the rows of every key's current run, partitioned by the
  rows' own local measurement day, so one day's readings are one folder
  whatever key they were landed under (late rows included).
* ``average``: the output table, partitioned by measurement_date.

A micro-batch brings whole runs. For each key whose batch run is newer
than its current run, the key's old rows leave their days and the new rows
enter theirs; only the days touched that way are recomputed. The index is
written last, so a micro-batch replayed after a failure finds the same
winners and rewrites the same days: the sink is idempotent and, with the
checkpoint, exactly-once. No row is dropped for lateness; there is no
watermark, because a re-fetch may replace any earlier day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.time import local_date
from aerolake.operators import averages, readings
from aerolake.sources.daytable import DayTable
from aerolake.sources.tables import LANDED_COLUMNS

KEY = ["partition_key", "station_number"]
INDEX = "partition_key STRING, station_number BIGINT, fetched_at TIMESTAMP, run_id STRING, days ARRAY<DATE>"
READINGS = ("measurement_date DATE, partition_key STRING, station_number BIGINT, formula STRING, "
            "timestamp_measured TIMESTAMP, value DOUBLE, run_id STRING, fetched_at TIMESTAMP")
AVERAGE = ("measurement_date DATE, station_number BIGINT, formula STRING, avg_value DOUBLE, n_value BIGINT")


class DailyAverageStream:
    def __init__(self, spark: SparkSession, state_path: str, output_path: str):
        self.spark = spark
        self.index = DayTable(spark, f"{state_path}/index", INDEX, day="partition_key", marker="station_number")
        self.readings = DayTable(spark, f"{state_path}/readings", READINGS, day="measurement_date",
                                 marker="station_number", cluster_by=("station_number", "formula", "timestamp_measured"))
        self.average = DayTable(spark, output_path, AVERAGE, day="measurement_date", marker="station_number")

    def read(self) -> DataFrame:
        return self.average.read()

    def update(self, batch: DataFrame) -> None:
        """Apply one micro-batch of landed rows."""
        batch = batch.select(*LANDED_COLUMNS)
        offered = readings.newest_runs(batch).join(
            batch.groupBy(*KEY, "run_id").agg(F.max("fetched_at").alias("fetched_at")), KEY + ["run_id"])
        current = self.index.read().join(offered.select(*KEY), KEY, "left_semi")
        newer = (offered.alias("o").join(current.alias("c"), KEY, "left")
                 .where(F.col("c.run_id").isNull()
                        | (F.struct("o.fetched_at", "o.run_id") > F.struct("c.fetched_at", "c.run_id")))
                 .select(*KEY, "o.run_id", "o.fetched_at", F.col("c.days").alias("old_days")))
        rows = (batch.join(newer.select(*KEY, "run_id"), KEY + ["run_id"], "left_semi")
                .withColumn("measurement_date", local_date("timestamp_measured")))
        new_days = rows.groupBy(*KEY).agg(F.array_sort(F.collect_set("measurement_date")).alias("days"))
        touched = (newer.select(F.explode_outer("old_days").alias("measurement_date"))
                   .unionByName(rows.select("measurement_date")).where(F.col("measurement_date").isNotNull())
                   .distinct())

        kept = (self.readings.read().join(touched, "measurement_date", "left_semi")
                .join(newer.select(*KEY), KEY, "left_anti"))
        self.readings.rewrite_days(kept.unionByName(rows.select(*kept.columns)), touched)

        day_rows = self.readings.read().join(touched, "measurement_date", "left_semi")
        picked = readings.one_per_instant(readings.normalised(day_rows.drop("measurement_date")))
        clean = picked.withColumn("measurement_date", local_date("timestamp_measured"))
        self.average.rewrite_days(averages.daily_average(clean), touched)

        entries = newer.join(new_days, KEY, "left").select(
            *KEY, "fetched_at", "run_id", F.coalesce("days", F.array().cast("array<date>")).alias("days"))
        self.index.replace_keys(entries, entries.select(*KEY), KEY)

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = (source.writeStream.foreachBatch(lambda df, _: self.update(df))
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
