"""Stations that fall silent, reported while landed rows stream in.

A station's instants are merged into spells without a long pause, by
Structured Streaming's session windows. What lies between two spells is a
silence. The state, kept in the checkpoint, is one row per spell, however many
readings a spell has. It has no watermark, since a row that arrives days late
may still shorten, split or remove a silence reported before.

Each micro-batch stores all spells in one of two folders in turn. The newer
complete one is the report, so a stopped or repeated micro-batch never shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SPELLS = "station_number BIGINT, first TIMESTAMP, last TIMESTAMP, batch BIGINT, slot INT"


class SilenceMonitor:
    def __init__(self, spark: SparkSession, output_path: str, hours: int = 6):
        self.spark, self.output_path, self.hours = spark, output_path, hours

    def spells(self, landed: DataFrame) -> DataFrame:
        """``first`` and ``last`` instant of each spell in which a station reported without a longer pause."""
        at = F.col("timestamp_measured")
        return (landed.where("value is not null")
                .groupBy("station_number", F.session_window(at, f"{self.hours} hours"))
                .agg(F.min(at).alias("first"), F.max(at).alias("last")).select("station_number", "first", "last"))

    def silences(self, spells: DataFrame) -> DataFrame:
        """``silent_from`` and ``silent_until`` between spells; null for stations silent to the end."""
        following = F.lead("first").over(Window.partitionBy("station_number").orderBy("first"))
        latest = spells.agg(F.max("last").alias("latest"))
        return (spells.select("station_number", F.col("last").alias("silent_from"), following.alias("silent_until"))
                .join(F.broadcast(latest))
                .where(F.coalesce("silent_until", "latest") > F.col("silent_from") + F.expr(f"INTERVAL {self.hours} HOURS"))
                .drop("latest"))

    def store(self, spells: DataFrame, batch: int) -> None:
        (spells.withColumns({"batch": F.lit(batch), "slot": F.lit(batch % 2)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(self.output_path))

    def read(self) -> DataFrame:
        """All silences as of the last finished micro-batch."""
        stored = self.spark.read.schema(SPELLS).parquet(self.output_path)
        newest = stored.agg(F.max("batch").alias("batch"))
        return self.silences(stored.join(F.broadcast(newest), "batch", "left_semi").select("station_number", "first", "last"))

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = (self.spells(source).writeStream.outputMode("complete").foreachBatch(self.store)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
