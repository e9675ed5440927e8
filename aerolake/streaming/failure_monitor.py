"""Fetch outcomes per requested day, kept current while responses stream in.

Uses Structured Streaming state: re-delivered requests are dropped with
``dropDuplicates("request_id")`` and each key's final attempt and attempt
count are a streaming aggregation in update mode. Every micro-batch upserts
the changed keys into a key table (partitioned by requested day) and
recomputes the summary rows of the days it touched. State lives in the
checkpoint, so a restart neither loses nor repeats input rows; on a cluster
the RocksDB state store provider keeps the request-id state off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions import responses as R
from aerolake.operators import requests
from aerolake.sources.daytable import DayTable

KEY = ["partition_key", "station_number"]
KEYS = ("partition_key STRING, station_number BIGINT, requested_at TIMESTAMP, request_id BIGINT, "
        "succeeded BOOLEAN, n_records INT, n_attempts BIGINT")
SUMMARY = ("partition_key STRING, n_keys BIGINT, n_ok BIGINT, n_empty BIGINT, n_failed BIGINT, "
           "n_requests BIGINT")


class FailureMonitor:
    def __init__(self, spark: SparkSession, state_path: str, output_path: str):
        self.spark = spark
        self.keys = DayTable(spark, f"{state_path}/keys", KEYS, day="partition_key", marker="station_number")
        self.summary = DayTable(spark, output_path, SUMMARY, day="partition_key", marker="n_keys")

    def read(self) -> DataFrame:
        return self.summary.read()

    @staticmethod
    def per_key(stream: DataFrame) -> DataFrame:
        """Streaming aggregation: each key's final attempt and its number of distinct requests."""
        thin = stream.select("request_id", "partition_key", "station_number", "requested_at",
                             R.body_length().cast("int").alias("n_records"))
        final = F.max(F.struct("requested_at", "request_id", F.col("n_records").isNotNull().alias("succeeded"),
                               "n_records")).alias("final")
        return (thin.dropDuplicates(["request_id"]).groupBy(*KEY)
                .agg(final, F.count("*").alias("n_attempts"))
                .select(*KEY, "final.requested_at", "final.request_id", "final.succeeded", "final.n_records",
                        "n_attempts"))

    def upsert(self, changed: DataFrame) -> None:
        """Write the changed keys and recompute the summary of their days."""
        self.keys.replace_keys(changed, changed.select(*KEY), KEY)
        days = changed.select("partition_key").distinct()
        k = self.keys.read().join(days, "partition_key", "left_semi").withColumn("state", requests.final_state())
        n = lambda s: F.sum(F.when(F.col("state") == s, 1).otherwise(0)).cast("bigint")
        summary = k.groupBy("partition_key").agg(
            F.count("*").alias("n_keys"), n("ok").alias("n_ok"), n("empty").alias("n_empty"),
            n("failed").alias("n_failed"), F.sum("n_attempts").alias("n_requests"))
        self.summary.rewrite_days(summary, days)

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = (self.per_key(source).writeStream.outputMode("update")
                  .foreachBatch(lambda df, _: self.upsert(df))
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
