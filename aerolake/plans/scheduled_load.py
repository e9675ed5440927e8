"""Loads into the live warehouse: of the days whose landing data changed, and after its tables were rewritten."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.time import day_key, local_date
from aerolake.operators import readings, versions
from aerolake.plans.warehouse import TABLE_PREFIX, change_layout, compact, copy_warehouse, load_batch, load_days
from aerolake.session import settled
from aerolake.sources.tables import Tables
from aerolake.sources.warehouse import Warehouse

KEY = readings.KEY
TABLE_DAY = ["table_name", "partition_key"]


def stale_days(landed: DataFrame, stations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(table_name, partition_key, committed) of local days with landing data newer than their last load.

    A day is stale if a landing key with any row on it was fetched after the
    day's latest load was committed, or if the day was never loaded
    (``committed`` false). The whole key counts, since a fetch replaces all of
    its rows. Compactions load nothing, so they make no day fresh.
    """
    per_day = (landed.groupBy(*KEY, local_date("timestamp_measured").alias("day"))
               .agg(F.max("fetched_at").alias("fetched_at")))
    newest = per_day.withColumn("fetched_at", F.max("fetched_at").over(Window.partitionBy(*KEY)))
    routed = newest.drop("partition_key").join(table_names(stations), "station_number")
    changed = routed.groupBy("table_name", day_key("day").alias("partition_key")).agg(F.max("fetched_at").alias("fetched_at"))
    loaded = (snapshots.where(F.col("partition_key").isNotNull()).groupBy(*TABLE_DAY)
              .agg(F.max_by("committed_at", "sequence_number").alias("committed_at")))
    return (changed.join(loaded, TABLE_DAY, "left")
            .where(F.col("committed_at").isNull() | (F.col("fetched_at") > F.col("committed_at")))
            .select(*TABLE_DAY, F.col("committed_at").isNotNull().alias("committed")))


def table_names(stations: DataFrame) -> DataFrame:
    """The warehouse table of each registered station."""
    return stations.select("station_number", F.concat(F.lit(TABLE_PREFIX), "network").alias("table_name"))


def readings_of_days(landed: DataFrame, stations: DataFrame, days: DataFrame) -> DataFrame:
    """Clean readings that fall on ``days`` (table_name, partition_key), with their table.

    Rows of other days are left out before readings are compared. A key's
    newest fetch is chosen over all rows of the key.
    """
    routed = landed.withColumn("measurement_date", local_date("timestamp_measured")).join(table_names(stations), "station_number")
    wanted = days.select("table_name", F.col("partition_key").cast("date").alias("measurement_date"))
    on_days = routed.join(wanted, ["table_name", "measurement_date"], "left_semi")
    current = readings.normalised(readings.of_runs(on_days, readings.newest_runs(landed)))
    picked = readings.one_per_instant(current, expected=landed.count()).drop("fetched_at").join(table_names(stations), "station_number")
    return picked.withColumn("measurement_date", local_date("timestamp_measured"))


def load_stale_days(wh: Warehouse, landed: DataFrame, stations: DataFrame, run_id: str) -> DataFrame:
    """Reload every stale day from the current landing; returns the logged snapshots, none if nothing changed.

    Rows are written before their snapshots are logged. A day that was loaded
    before and has no readings left is emptied; one that was never loaded is
    skipped. Loads are dated by when the landing zone was looked at, so that
    whatever lands while they run is found by the next one.
    """
    looked_at = dt.datetime.now(dt.timezone.utc)
    days = settled(stale_days(landed, stations, wh.snapshots()))
    return wh.commit_days(readings_of_days(landed, stations, days), run_id, clear=days.where("committed"), committed_at=looked_at)


def load_changed_days(spark: SparkSession, root: str) -> DataFrame:
    """Reload the days of each warehouse table that changed in the landing zone since their last load."""
    t = Tables(spark, root)
    wh = copy_warehouse(spark, root, "load_changed_days")
    loads = load_stale_days(wh, t.landed_records, t.stations, str(uuid.uuid4()))
    return loads.select("table_name", F.col("partition_key").cast("date").alias("measurement_date"), "operation", "added_records")


def load_after_layout_change(spark: SparkSession, root: str, day: str = "2024-11-07") -> DataFrame:
    """Store the live tables by formula and day, load one day into them, and return their current content."""
    t = Tables(spark, root)
    wh = copy_warehouse(spark, root, "load_after_layout_change")
    change_layout(wh, "by_formula", str(uuid.uuid4()))
    load_days(wh, load_batch(t.landed_records, t.stations, day, day), str(uuid.uuid4()), day, day)
    return wh.content().select(*versions.CONTENT_COLUMNS)


def compaction_then_reload(spark: SparkSession, root: str) -> DataFrame:
    """Compact every table, reload its latest day, and show what each version holds, before and after."""
    t = Tables(spark, root)
    wh = copy_warehouse(spark, root, "compaction_then_reload")
    latest = t.snapshots.groupBy("table_name").agg(F.max("partition_key").alias("partition_key"))
    compact(wh, str(uuid.uuid4()))
    wh.commit_days(readings_of_days(t.landed_records, t.stations, latest), str(uuid.uuid4()), clear=latest, operation="overwrite")
    return versions.version_contents(wh.rows(), wh.snapshots())
