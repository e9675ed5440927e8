"""Landing API responses that arrive as a stream.

Each micro-batch is merged into the landing store with ``foreachBatch``.
Besides the store, the job keeps an attempt log: one thin row per request
(no body), partitioned by requested day. A key's winner is chosen over its
stored rows and every logged attempt, so an older attempt that arrives late
never replaces a newer fetch, and a key cleared by an empty answer stays
cleared. Bodies are only read from the micro-batch that brings the winner.

Every write is a rewrite of whole day folders, so replaying a micro-batch
after a failure gives the same tables; with the checkpoint this makes the
sink exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators import landing, readings, records
from aerolake.sources.daytable import DayTable
from aerolake.sources.landing import LandingStore
from aerolake.sources.tables import LANDED_COLUMNS

KEY = ["partition_key", "station_number"]
ATTEMPTS = ("request_id BIGINT, partition_key STRING, station_number BIGINT, run_id STRING, "
            "requested_at TIMESTAMP, status_code INT, landable BOOLEAN")
FAILURES = "partition_key STRING, station_number BIGINT, request_id BIGINT, requested_at TIMESTAMP, status_code INT"


class LandingStream:
    """State of a streaming landing job: the store, the attempt log and the failure table."""

    def __init__(self, spark: SparkSession, store_path: str, state_path: str):
        self.spark = spark
        self.store = LandingStore(spark, store_path)
        self.attempts = DayTable(spark, f"{state_path}/attempts", ATTEMPTS, day="partition_key", marker="request_id")
        self.failures = DayTable(spark, f"{state_path}/failures", FAILURES, day="partition_key",
                                 marker="station_number")

    def initialize(self, landed: DataFrame) -> None:
        """Start the store from an existing landing zone, keeping each key's newest fetch."""
        self.store.write_batch(readings.current_landing(landed))

    def merge_batch(self, batch: DataFrame) -> None:
        """Merge one micro-batch of response rows."""
        new = landing.landable(batch)
        thin = new.select(*[c.split()[0] for c in ATTEMPTS.split(", ")])
        days = thin.select("partition_key").distinct()
        logged = self.attempts.read().join(days, "partition_key", "left_semi")
        self.attempts.rewrite_days(logged.unionByName(thin).dropDuplicates(["request_id"]), days)

        keys = thin.select(*KEY).distinct()
        log = self.attempts.read().join(keys, KEY, "left_semi")
        stored = self.store.read().join(keys, KEY, "left_semi")
        win = landing.winners(stored, log)
        from_batch = win.where("from_response").join(thin.select("request_id"), "request_id", "left_semi")
        chosen = new.join(from_batch.select("request_id"), "request_id", "left_semi")
        fetched = (records.response_records(chosen, ["partition_key", "station_number", "run_id", "requested_at"])
                   .withColumnRenamed("requested_at", "fetched_at").select(*LANDED_COLUMNS))
        pruned = win.where(~F.col("from_response") & (F.col("n_landed_runs") > 1))
        kept = stored.join(pruned.select(*KEY, "run_id"), KEY + ["run_id"], "left_semi")
        rewrite = from_batch.select(*KEY).unionByName(pruned.select(*KEY))
        self.store.replace_keys(fetched.unionByName(kept), rewrite)

        day_log = self.attempts.read().join(days, "partition_key", "left_semi")
        self.failures.rewrite_days(landing.failed_keys(day_log), days)

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run the merge over a streaming DataFrame of response rows."""
        writer = (source.writeStream.foreachBatch(lambda df, _: self.merge_batch(df))
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
