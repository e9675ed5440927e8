"""Versions of the day-partitioned warehouse tables.

A table is two ordinary datasets: ``rows`` (every row ever written, tagged
with the ``load_id`` of the load that wrote it) and ``snapshots`` (the commit
log, one row per committed load of one day, numbered 1, 2, 3 ... per table).
The content of a table as of snapshot S is, for each day, the rows of the
load logged by that day's latest snapshot up to S. So a reload replaces its
day, a 0-record reload empties it, and a load that never reached the log is
invisible.

A compaction commits one snapshot for a whole table (``partition_key`` null):
it stands for every day the table had before it. ``day_snapshots`` expands
such table-wide snapshots into one entry per day.

Resolving a version touches only the log, which holds one row per load and
day; the rows are then selected with a left-semi join on (table_name,
load_id), which the scan can turn into partition pruning when rows are
stored by load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.time import key_date
from aerolake.session import work_dir

CONTENT_COLUMNS = ["table_name", "measurement_date", "station_number", "formula",
                   "timestamp_measured", "value", "unit"]


def day_snapshots(snapshots: DataFrame) -> DataFrame:
    """(table_name, partition_key, sequence_number, load_id, added_records) per day and snapshot.

    Table-wide snapshots are expanded to every day that has a snapshot
    earlier in the same table.
    """
    cols = ["table_name", "partition_key", "sequence_number", "load_id", "added_records"]
    per_day = (snapshots.where(F.col("partition_key").isNotNull()).select(*cols)
               .withColumn("wide", F.lit(False)))
    wide = snapshots.where(F.col("partition_key").isNull())
    first_seen = per_day.groupBy("table_name", "partition_key").agg(F.min("sequence_number").alias("first_seq"))
    expanded = (wide.select("table_name", "sequence_number", "load_id", "added_records")
                .join(first_seen, "table_name")
                .where(F.col("first_seq") < F.col("sequence_number"))
                .select(*cols).withColumn("wide", F.lit(True)))
    return per_day.unionByName(expanded)


def day_loads(snapshots: DataFrame, upto: DataFrame | None = None, base: DataFrame | None = None) -> DataFrame:
    """The visible load of each (table_name, partition_key), as of ``upto``.

    ``upto`` holds (table_name, upto_seq); tables missing from it are
    skipped. Without it, the latest snapshot of every table counts. ``base``
    has entries like ``day_snapshots`` for days whose snapshots have expired.
    """
    s = day_snapshots(snapshots)
    if base is not None:
        s = s.unionByName(base)
    if upto is not None:
        s = s.join(upto, "table_name").where(F.col("sequence_number") <= F.col("upto_seq"))
    best = F.max(F.struct("sequence_number", "load_id", "added_records", "wide")).alias("b")
    return (s.groupBy("table_name", "partition_key").agg(best)
            .select("table_name", "partition_key", F.col("b.sequence_number").alias("sequence_number"),
                    F.col("b.load_id").alias("load_id"), F.col("b.added_records").alias("added_records"),
                    F.col("b.wide").alias("wide")))


def visible_loads(loads: DataFrame) -> DataFrame:
    """(table_name, load_id, only_day): a day load counts whole, a table-wide load only for its day."""
    only_day = F.when(F.col("wide"), key_date("partition_key"))
    return loads.select("table_name", "load_id", only_day.alias("only_day")).distinct()


def select_rows(rows: DataFrame, loads: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows belonging to ``visible_loads`` entries (a join on table and load, plus the day for wide loads).

    The load list, a few columns per table and day, is stored first, so that
    Spark plans the join by its true size. If it is small enough to broadcast,
    the scan of rows stored by load skips the folders of superseded and
    abandoned loads. Spark prunes only by columns compared with ``=`` and only
    if the list is filtered, hence ``<=>`` for the table and the filter on ids.
    """
    stored = work_dir(rows.sparkSession, "selected-loads")
    loads.write.parquet(stored)
    l = rows.sparkSession.read.schema(loads.schema).parquet(stored).where(F.col("load_id") > "").alias("l")
    r = rows.alias("r")
    cond = ((F.col("r.load_id") == F.col("l.load_id")) & F.col("r.table_name").eqNullSafe(F.col("l.table_name"))
            & (F.col("l.only_day").isNull() | (F.col("r.measurement_date") == F.col("l.only_day"))))
    return r.join(l, cond, how)


def content(rows: DataFrame, snapshots: DataFrame, upto: DataFrame | None = None,
            base: DataFrame | None = None) -> DataFrame:
    """Rows of the visible load of every day, duplicates as stored, load_id kept."""
    return select_rows(rows, visible_loads(day_loads(snapshots, upto, base))).select(*rows.columns)


def middle_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per table with n snapshots, the one numbered max(1, floor(n / 2)): (table_name, upto_seq, snapshot_id)."""
    n = snapshots.groupBy("table_name").agg(F.count("*").alias("n"))
    target = n.select("table_name", F.greatest(F.lit(1), F.floor(F.col("n") / 2)).cast("bigint").alias("upto_seq"))
    return (target.join(snapshots.select("table_name", F.col("sequence_number").alias("upto_seq"), "snapshot_id"),
                        ["table_name", "upto_seq"]))


def snapshots_by_id(snapshots: DataFrame, snapshot_ids: list[int]) -> DataFrame:
    """(table_name, upto_seq, snapshot_id) for the given ids; an unknown id raises LookupError."""
    chosen = (snapshots.where(F.col("snapshot_id").isin(snapshot_ids))
              .select("table_name", F.col("sequence_number").alias("upto_seq"), "snapshot_id"))
    found = {r["snapshot_id"] for r in chosen.select("snapshot_id").collect()}
    unknown = sorted(set(snapshot_ids) - found)
    if unknown:
        raise LookupError(f"unknown snapshot id(s): {unknown}")
    return chosen


def snapshots_at(snapshots: DataFrame, moment: dt.datetime) -> DataFrame:
    """Per table, the latest snapshot committed at or before ``moment``; tables without one are absent."""
    best = F.max(F.struct("sequence_number", "snapshot_id")).alias("b")
    return (snapshots.where(F.col("committed_at") <= F.lit(moment)).groupBy("table_name").agg(best)
            .select("table_name", F.col("b.sequence_number").alias("upto_seq"), F.col("b.snapshot_id").alias("snapshot_id")))


def read_as_of(rows: DataFrame, snapshots: DataFrame, chosen: DataFrame) -> DataFrame:
    """Content of each table as of its chosen snapshot, tagged with that snapshot's id."""
    c = content(rows, snapshots, chosen.select("table_name", "upto_seq"))
    return c.join(chosen.select("table_name", "snapshot_id"), "table_name")


def history(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with the days and rows its table held as of it.

    Every snapshot changes one day's count from its previous value to
    ``added_records``; running sums of those changes over the table's
    snapshots give the table's size at each version. A table-wide snapshot
    changes neither. Windows are per table, over the log only.
    """
    per_day = Window.partitionBy("table_name", "partition_key").orderBy("sequence_number")
    running = Window.partitionBy("table_name").orderBy("sequence_number").rowsBetween(Window.unboundedPreceding, 0)
    d = (snapshots.where(F.col("partition_key").isNotNull())
         .withColumn("prev", F.lag("added_records").over(per_day)))
    d = (d.withColumn("d_rows", F.col("added_records") - F.coalesce("prev", F.lit(0)))
         .withColumn("d_days", (F.col("added_records") > 0).cast("int") - (F.coalesce("prev", F.lit(0)) > 0).cast("int")))
    deltas = d.groupBy("table_name", "sequence_number").agg(F.sum("d_rows").alias("d_rows"), F.sum("d_days").alias("d_days"))
    return (snapshots.join(deltas, ["table_name", "sequence_number"], "left").fillna(0, ["d_rows", "d_days"])
            .select("table_name", "sequence_number", "snapshot_id", "committed_at", "operation", "partition_key",
                    "run_id", "added_records",
                    F.sum("d_days").over(running).alias("days_in_table"),
                    F.sum("d_rows").over(running).alias("rows_in_table")))


def diff(rows: DataFrame, snapshots: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows gained and lost between two versions of each table, as multisets.

    ``old`` and ``new`` hold (table_name, upto_seq). Only days whose visible
    load differs between the versions can differ, so only those loads' rows
    are read and compared; a reload that rewrote identical readings nets out.
    """
    a = day_loads(snapshots, old).select("table_name", "partition_key", F.struct("load_id", "wide").alias("o"))
    b = day_loads(snapshots, new).select("table_name", "partition_key", F.struct("load_id", "wide").alias("n"))
    changed = (a.join(b, ["table_name", "partition_key"], "full")
               .where(~F.col("o.load_id").eqNullSafe(F.col("n.load_id"))))
    side = lambda c, sign: (changed.where(F.col(f"{c}.load_id").isNotNull())
                            .select("table_name", "partition_key", F.col(f"{c}.load_id").alias("load_id"),
                                    F.col(f"{c}.wide").alias("wide"), F.lit(sign).alias("sign")))
    sides = side("o", -1).unionByName(side("n", 1))
    signed = sides.select("table_name", "load_id", F.when(F.col("wide"), key_date("partition_key")).alias("only_day"),
                          "sign").distinct()
    key = ["measurement_date", "station_number", "formula", "timestamp_measured", "value", "unit"]
    net = (select_rows(rows, signed, "inner").select("r.table_name", *[f"r.{k}" for k in key], "l.sign")
           .groupBy("table_name", *key).agg(F.sum("sign").alias("net"))
           .where(F.col("net") != 0))
    change = F.when(F.col("net") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return (net.select("table_name", change.alias("change"), *key,
                       F.explode(F.array_repeat(F.lit(1), F.abs(F.col("net")).cast("int"))).alias("_")).drop("_"))


def schema_versions(snapshots: DataFrame) -> DataFrame:
    """Each distinct schema of each table, numbered by first appearance, with its commit count."""
    fields = F.from_json("schema_json", "struct<fields: array<struct<name: string, type: string>>>")["fields"]
    s = snapshots.select("table_name", "sequence_number", "committed_at", fields.alias("fields"))
    first = F.min(F.struct("sequence_number", "committed_at")).alias("first")
    g = (s.groupBy("table_name", "fields").agg(first, F.count("*").alias("n_snapshots"))
         .select("table_name", "fields", F.col("first.sequence_number").alias("first_sequence_number"),
                 F.col("first.committed_at").alias("first_committed_at"), "n_snapshots"))
    order = Window.partitionBy("table_name").orderBy("first_sequence_number")
    return g.select("table_name", F.row_number().over(order).alias("schema_version"),
                    F.transform("fields", lambda f: f["name"]).alias("columns"),
                    "first_sequence_number", "first_committed_at", "n_snapshots")


def abandoned(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Loads whose rows were written but whose commit never reached the log."""
    lost = rows.join(snapshots.select("table_name", "load_id"), ["table_name", "load_id"], "left_anti")
    return lost.groupBy("table_name", "load_id").agg(
        F.count("*").alias("n_rows"), F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"))


def row_count_check(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot: rows found for its load, rows outside its day, and whether the log agrees.

    A table-wide snapshot holds every day, so none of its rows is outside.
    """
    day = snapshots.select("table_name", "load_id", "partition_key", key_date("partition_key").alias("day"))
    per_load = (rows.join(day, ["table_name", "load_id"])
                .groupBy("table_name", "load_id").agg(
                    F.count("*").alias("rows_found"),
                    F.count_if(F.col("partition_key").isNotNull() & ~F.col("measurement_date").eqNullSafe(F.col("day"))).alias("outside_day")))
    j = snapshots.join(per_load, ["table_name", "load_id"], "left")
    found = F.coalesce("rows_found", F.lit(0))
    outside = F.coalesce("outside_day", F.lit(0))
    return j.select("snapshot_id", "table_name", "load_id", "added_records", found.alias("rows_found"),
                    outside.alias("outside_day"),
                    ((F.col("added_records") == found) & (outside == 0)).alias("matches"))


def group_averages(content_rows: DataFrame) -> DataFrame:
    """Mean and count of non-null values per table, day, station and formula (formula as stored)."""
    v = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    return content_rows.groupBy("table_name", "measurement_date", "station_number", "formula").agg(
        F.avg(v).alias("avg_value"), F.count(v).alias("n_value"))


def has_field(name: str) -> Column:
    """Whether a snapshot's schema_json lists a column called ``name``."""
    fields = F.from_json("schema_json", "struct<fields: array<struct<name: string, type: string>>>")["fields"]
    return F.coalesce(F.exists(fields, lambda f: f["name"] == name), F.lit(False))


def widened_content(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Current content under the latest schema: ``unit`` only where the row's load had that column."""
    loads = (snapshots.groupBy("table_name", "load_id").agg(F.bool_or(has_field("unit")).alias("has_unit")))
    c = content(rows, snapshots).join(loads, ["table_name", "load_id"], "left")
    return c.withColumn("unit", F.when(F.col("has_unit"), F.col("unit"))).drop("has_unit")


def reading_stretches(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every value that each reading has had, with the version that brought it and how long it held.

    A day's loads are numbered in order. A reading holds its value for as long
    as loads in a row repeat it; a load without the reading, or with another
    value, ends that. Windows hold one day's loads or one reading's values.
    """
    day = ["table_name", "partition_key"]
    reading = ["table_name", "measurement_date", "station_number", "formula", "timestamp_measured"]
    in_order = Window.partitionBy(*day).orderBy("sequence_number")
    loads = snapshots.where(F.col("partition_key").isNotNull()).select(
        *day, "load_id", "sequence_number", "committed_at", F.row_number().over(in_order).alias("number"),
        F.lead("committed_at").over(in_order).alias("replaced_at"))
    held = (rows.join(loads.drop("partition_key"), ["table_name", "load_id"])
            .groupBy(*reading, "number", "sequence_number", "committed_at", "replaced_at").agg(F.max("value").alias("value")))
    by_load = Window.partitionBy(*reading).orderBy("number")
    goes_on = (F.lag("number").over(by_load) == F.col("number") - 1) & F.lag("value").over(by_load).eqNullSafe(F.col("value"))
    stretches = (held.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
                 .withColumn("stretch", F.sum("begins").over(by_load)))
    return stretches.groupBy(*reading, "stretch").agg(
        F.first("value").alias("value"), F.min("sequence_number").alias("first_version"), F.min("committed_at").alias("valid_from"),
        F.max(F.struct("number", "replaced_at"))["replaced_at"].alias("valid_to")).drop("stretch")


def version_contents(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per version of each table and day that holds rows as of it: their number, and count and mean of the values.

    Each load's rows are counted once. A load shows from its own version up to
    the day's next one.
    """
    day = ["table_name", "partition_key"]
    loads = rows.groupBy("table_name", "load_id", "measurement_date").agg(
        F.count("*").alias("n_rows"), F.count("value").alias("n_value"), F.avg("value").alias("avg_value"))
    last = snapshots.groupBy("table_name").agg(F.max("sequence_number").alias("last"))
    following = F.lead("sequence_number").over(Window.partitionBy(*day).orderBy("sequence_number"))
    shown = (day_snapshots(snapshots).withColumn("until", following - 1).join(last, "table_name")
             .select(*day, "load_id", F.explode(F.sequence("sequence_number", F.coalesce("until", "last"))).alias("sequence_number"))
             .withColumn("measurement_date", key_date("partition_key")))
    return (shown.join(loads, ["table_name", "load_id", "measurement_date"])
            .join(snapshots.select("table_name", "sequence_number", "operation"), ["table_name", "sequence_number"])
            .select("table_name", "sequence_number", "operation", "measurement_date", "n_rows", "n_value", "avg_value"))
