"""Jobs over the versioned warehouse: reads as of a version, history, maintenance and loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.time import day_key, days_inclusive, key_date, local_bounds
from aerolake.operators import readings, versions
from aerolake.session import settled, work_dir
from aerolake.sources.daytable import DayTable
from aerolake.sources.sinks import clustered
from aerolake.sources.tables import Tables
from aerolake.sources.warehouse import Warehouse, fresh_load_id

CONTENT = versions.CONTENT_COLUMNS
# Bounds of a day range that is open on one side.
FIRST_DAY, LAST_DAY = "1900-01-01", "9000-01-01"
TABLE_PREFIX = "air_quality.daily_"
AVERAGE = ("table_name STRING, measurement_date DATE, station_number BIGINT, formula STRING, "
           "avg_value DOUBLE, n_value BIGINT")


def instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def copy_warehouse(spark: SparkSession, tables_root: str, name: str) -> Warehouse:
    """A writable warehouse in a fresh shared folder that continues the folder's warehouse tables.

    The existing rows are attached as a read-only base, not copied; only the
    commit log is copied, and new loads go to the new folder.
    """
    t = Tables(spark, tables_root)
    return Warehouse.attach(spark, work_dir(spark, name), t.warehouse_rows, t.snapshots)


# -- reads -------------------------------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse table as it stands now: each day's latest committed load."""
    t = Tables(spark, root)
    return versions.content(t.warehouse_rows, t.snapshots).select(*CONTENT, "load_id")


def read_as_of(spark: SparkSession, root: str, snapshot_ids: list[int] | None = None) -> DataFrame:
    """Each table as it stood at a chosen snapshot (default: the middle one of its log)."""
    t = Tables(spark, root)
    chosen = (versions.middle_snapshots(t.snapshots) if snapshot_ids is None
              else versions.snapshots_by_id(t.snapshots, snapshot_ids))
    return versions.read_as_of(t.warehouse_rows, t.snapshots, chosen).select(*CONTENT, "load_id", "snapshot_id")


def read_as_of_time(spark: SparkSession, root: str, moment: str = "2025-01-31T00:00:00Z") -> DataFrame:
    """Every table as it stood at a moment: its latest snapshot committed by then."""
    t = Tables(spark, root)
    chosen = versions.snapshots_at(t.snapshots, instant(moment))
    return versions.read_as_of(t.warehouse_rows, t.snapshots, chosen).select(*CONTENT, "load_id")


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Each table's versions with the run and day behind each and the table's size at that version."""
    return versions.history(Tables(spark, root).snapshots)


def snapshot_diff(spark: SparkSession, root: str, back: int = 10) -> DataFrame:
    """Rows each table gained and lost between version max(1, n - back) and its latest version n."""
    t = Tables(spark, root)
    n = t.snapshots.groupBy("table_name").agg(F.max("sequence_number").alias("n"))
    old = n.select("table_name", F.greatest(F.lit(1), F.col("n") - back).alias("upto_seq"))
    new = n.select("table_name", F.col("n").alias("upto_seq"))
    return versions.diff(t.warehouse_rows, t.snapshots, old, new)


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Each value that every reading in the warehouse has had, and from when until when it held."""
    t = Tables(spark, root)
    return versions.reading_stretches(t.warehouse_rows, t.snapshots)


def schema_history(spark: SparkSession, root: str) -> DataFrame:
    """Each schema a table has had, when it first appeared and for how many commits."""
    return versions.schema_versions(Tables(spark, root).snapshots)


def abandoned_loads(spark: SparkSession, root: str) -> DataFrame:
    """Loads whose rows reached the warehouse but whose commit never reached the log."""
    t = Tables(spark, root)
    return versions.abandoned(t.warehouse_rows, t.snapshots)


def snapshot_row_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Does each snapshot's reported row count match the rows stored for its load?"""
    t = Tables(spark, root)
    return versions.row_count_check(t.warehouse_rows, t.snapshots)


def schema_evolving_write(spark: SparkSession, root: str) -> DataFrame:
    """Current content under each table's latest schema; columns added later read null for older loads."""
    t = Tables(spark, root)
    return versions.widened_content(t.warehouse_rows, t.snapshots).select(*CONTENT)


# -- averages ----------------------------------------------------------------

def daily_average_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Daily averages computed from each table as of its middle snapshot."""
    t = Tables(spark, root)
    upto = versions.middle_snapshots(t.snapshots).select("table_name", "upto_seq")
    return versions.group_averages(versions.content(t.warehouse_rows, t.snapshots, upto))


def average_table(spark: SparkSession, path: str) -> DayTable:
    """The stored daily averages of all tables, partitioned by day."""
    return DayTable(spark, path, AVERAGE, day="measurement_date", marker="table_name", cluster_by=("station_number",))


def refresh_averages(averages: DayTable, rows: DataFrame, snapshots: DataFrame, upto: DataFrame | None = None) -> None:
    """Recompute the averages of every day ever loaded, days that are empty by now included; other days stay."""
    loaded = snapshots.select(key_date("partition_key").alias("measurement_date")).where("measurement_date is not null")
    averages.rewrite_days(versions.group_averages(versions.content(rows, snapshots, upto)), loaded)


def refresh_daily_average(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute the daily average table from the current content, replacing the recomputed days."""
    t = Tables(spark, root)
    averages = average_table(spark, out or work_dir(spark, "refresh_daily_average"))
    refresh_averages(averages, t.warehouse_rows, t.snapshots)
    return averages.read()


def merge_average(averages: DayTable, rows: DataFrame, snapshots: DataFrame, base: DataFrame) -> None:
    """Bring an average table built as of ``base`` (table_name, upto_seq) up to the current content.

    Only tables' days with a later snapshot are read and recomputed. Their
    day folders are rewritten, other tables' averages carried over; other
    days' folders aren't touched.
    """
    day = ["table_name", "partition_key"]
    changed = (versions.day_snapshots(snapshots).join(base, "table_name").where("sequence_number > upto_seq and not wide")
               .select(*day).distinct())
    loads = versions.day_loads(snapshots).join(changed, day, "left_semi")
    fresh = versions.group_averages(versions.select_rows(rows, versions.visible_loads(loads)).select("r.*"))
    tables_days = changed.select("table_name", key_date("partition_key").alias("measurement_date"))
    days = tables_days.select("measurement_date").distinct()
    carried = (averages.read().join(days, "measurement_date", "left_semi")
               .join(tables_days, ["table_name", "measurement_date"], "left_anti"))
    averages.rewrite_days(carried.unionByName(fresh), days)


def merge_daily_average(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Incrementally refresh an average table built at each table's middle snapshot."""
    t = Tables(spark, root)
    averages = average_table(spark, out or work_dir(spark, "merge_daily_average"))
    base = versions.middle_snapshots(t.snapshots).select("table_name", "upto_seq")
    refresh_averages(averages, t.warehouse_rows, t.snapshots, base)
    merge_average(averages, t.warehouse_rows, t.snapshots, base)
    return averages.read()


# -- maintenance -------------------------------------------------------------

def partition_relayout(spark: SparkSession, root: str, columns: tuple[str, ...] = ("table_name", "formula", "measurement_date"),
                       out: str | None = None) -> DataFrame:
    """Copy the current content under a new partition layout; the source is left as it is.

    The copy is written to a new folder and its row count checked against
    the source's before it is returned as the table to switch to.
    """
    out = out or work_dir(spark, "partition_relayout")
    t = Tables(spark, root)
    cur = versions.content(t.warehouse_rows, t.snapshots).select(*CONTENT, "load_id")
    finer = [c for c in ("station_number", "timestamp_measured") if c not in columns]
    written = Observation()
    (clustered(cur.observe(written, F.count(F.lit(1)).alias("rows")), tuple(columns), *finer)
     .write.partitionBy(*columns).parquet(out))
    copy = spark.read.schema(cur.schema).parquet(out).select(*CONTENT, "load_id")
    n_src, n_copy = written.get["rows"], copy.count()
    if n_src != n_copy:
        raise RuntimeError(f"relayout copy holds {n_copy} rows, source {n_src}; not switching")
    return copy


def compact(wh: Warehouse, run_id: str, layout: str = "compacted") -> DataFrame:
    """Rewrite every table's current content as one new load in another layout, logged as one table-wide snapshot."""
    token = uuid.uuid4().hex[:16]
    wh.append_rows(wh.content().withColumn("load_id", fresh_load_id(token, F.lit("compact"))), layout)
    tables = (wh.written_loads(token).groupBy("table_name", "load_id").agg(F.sum("added_records").alias("added_records"))
              .withColumn("partition_key", F.lit(None).cast("string")))
    return wh.log_loads(tables, token, run_id, operation="replace")


def change_layout(wh: Warehouse, layout: str, run_id: str) -> None:
    """Rewrite the current content in ``layout`` and store all later loads in it. Earlier versions stay where they are."""
    compact(wh, run_id, layout)
    wh.layout = layout


def compact_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Compact each table's current content into one new version, then read it back."""
    wh = copy_warehouse(spark, root, "compact_current_rows")
    compact(wh, run_id=str(uuid.uuid4()))
    return wh.content().select(*CONTENT)


def differing_days(wh: Warehouse, target: DataFrame) -> DataFrame:
    """(table_name, partition_key) of days whose current content isn't that of ``target`` (table_name, upto_seq).

    Only days that show another load now than at the target are read and compared.
    """
    log, day = wh.snapshots(), ["table_name", "partition_key"]
    shown = lambda loads, name: loads.select(*day, F.struct("load_id", "wide").alias(name))
    now = versions.day_loads(log).join(target.select("table_name"), "table_name", "left_semi")
    changed = (shown(now, "now").join(shown(versions.day_loads(log, target), "then"), day, "full")
               .where(~F.col("now.load_id").eqNullSafe(F.col("then.load_id"))))

    def sums(side: str) -> DataFrame:
        loads = changed.where(f"{side} is not null").select(*day, f"{side}.*")
        rows = versions.select_rows(wh.rows(), versions.visible_loads(loads)).select("r.*")
        return rows.groupBy("table_name", day_key("measurement_date").alias("partition_key")).agg(
            F.struct(F.count("*"), F.sum(F.xxhash64(*[c for c in rows.columns if c != "load_id"]).cast("decimal(38,0)"))).alias(side))

    return (sums("now").join(sums("then"), day, "full").where(~F.col("now").eqNullSafe(F.col("then")))
            .select(*day, F.col("then").isNull().alias("empty")))


def rollback(wh: Warehouse, target: DataFrame, run_id: str) -> DataFrame:
    """Make each table's current content equal its content as of ``target`` (table_name, upto_seq).

    Days whose content matches already are left alone; the others get a new
    load holding the target's rows, or a 0-record load when the day was empty
    at the target. Every earlier snapshot stays in the log.
    """
    days = settled(differing_days(wh, target))
    loads = versions.day_loads(wh.snapshots(), target).join(days, ["table_name", "partition_key"], "left_semi")
    loads = loads.select("table_name", "load_id", key_date("partition_key").alias("only_day"))
    batch = versions.select_rows(wh.rows(), loads).select(*[F.col(f"r.{c}").alias(c) for c in CONTENT])
    return wh.commit_days(batch, run_id, clear=days.where("empty"), operation="overwrite")


def rollback_to_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Restore every table to its middle snapshot by committing new loads; return the content after it."""
    wh = copy_warehouse(spark, root, "rollback_to_snapshot")
    target = versions.middle_snapshots(wh.snapshots()).select("table_name", "upto_seq")
    rollback(wh, target, run_id=str(uuid.uuid4()))
    return wh.content().select(*CONTENT)


def needed_loads(snapshots: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(retained snapshots, loads some retained snapshot can read) under a retention cutoff.

    Retained: snapshots committed at or after the cutoff plus each table's
    latest. A day's snapshot x stays readable when some retained snapshot
    lies between x and the day's next snapshot, found with windows over the
    log of each table.
    """
    latest = snapshots.groupBy("table_name").agg(F.max("sequence_number").alias("tip"))
    flagged = (snapshots.join(latest, "table_name")
               .withColumn("retained", (F.col("committed_at") >= F.lit(cutoff)) | (F.col("sequence_number") == F.col("tip"))))
    retained = flagged.where("retained").drop("tip", "retained")
    marks = flagged.select("table_name", "sequence_number", F.when(F.col("retained"), F.col("sequence_number")).alias("r"))
    ahead = Window.partitionBy("table_name").orderBy("sequence_number").rowsBetween(0, Window.unboundedFollowing)
    next_retained = marks.select("table_name", "sequence_number", F.min("r").over(ahead).alias("next_retained"))
    days = versions.day_snapshots(snapshots)
    per_day = Window.partitionBy("table_name", "partition_key").orderBy("sequence_number")
    days = days.withColumn("next_seq", F.lead("sequence_number").over(per_day))
    readable = (days.join(next_retained, ["table_name", "sequence_number"])
                .where(F.col("next_retained").isNotNull()
                       & (F.col("next_seq").isNull() | (F.col("next_retained") < F.col("next_seq")))))
    return retained, versions.visible_loads(readable)


def expire(wh_rows: DataFrame, snapshots: DataFrame, cutoff: dt.datetime, spark: SparkSession, path: str) -> Warehouse:
    """Write the expired warehouse to ``path``: retained snapshots and only the rows they can read.

    Days whose latest snapshot has expired keep an entry beside the log, so
    the retained versions still find their loads.
    """
    retained, loads = needed_loads(snapshots, cutoff)
    oldest = retained.groupBy("table_name").agg(F.min("sequence_number").alias("upto_seq"))
    base = versions.day_loads(snapshots, oldest).join(retained, ["table_name", "sequence_number"], "left_anti")
    kept = versions.select_rows(wh_rows, loads).select(*[F.col(f"r.{c}") for c in wh_rows.columns])
    return Warehouse.create(spark, path, kept, retained, base)


def expire_superseded_loads(spark: SparkSession, root: str, cutoff: str = "2025-03-01T00:00:00Z") -> DataFrame:
    """Apply retention: drop versions committed before the cutoff and the rows no remaining version reads."""
    t = Tables(spark, root)
    wh = expire(t.warehouse_rows, t.snapshots, instant(cutoff), spark, work_dir(spark, "expire_superseded_loads"))
    return wh.rows().select(*CONTENT, "load_id")


# -- loads ---------------------------------------------------------------------

def load_batch(landed: DataFrame, stations: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """Rows to load: clean readings of the current landing in the day range, routed to their network's table."""
    if first is None and last is None:
        clean = readings.clean_readings(landed)
    else:
        clean = readings.clean_readings_between(landed, *local_bounds(first or FIRST_DAY, last or LAST_DAY))
    routed = clean.join(stations.select("station_number", "network"), "station_number")
    return routed.select(F.concat(F.lit(TABLE_PREFIX), "network").alias("table_name"), "measurement_date",
                         "station_number", "formula", "timestamp_measured", "value")


def load_days(wh: Warehouse, batch: DataFrame, run_id: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Commit the batch day by day; days outside first..last are rejected before logging."""
    allowed = days_inclusive(first, last) if first and last else None
    return wh.commit_days(batch, run_id, days=allowed)


def load_resumable(wh: Warehouse, batch: DataFrame, run_id: str, days: list[str], chunk_days: int = 14,
                   max_chunks: int | None = None) -> bool:
    """Load ``days`` a chunk at a time under one ``run_id``, skipping days that run already committed.

    Each chunk writes its rows, then logs its snapshots in one append, so a
    stop leaves either a committed chunk or rows no snapshot points to
    (invisible, reported by abandoned_loads). A restart with the same
    run_id finds the committed days in the log and loads the rest, so no
    day is committed twice and sequence numbers stay gap-free. Returns True
    when every day is committed.
    """
    log = wh.snapshots()
    done = {r[0] for r in log.where(F.col("run_id") == run_id).select("partition_key").distinct().collect()}
    todo = [d for d in days if d not in done]
    chunks = [todo[i:i + chunk_days] for i in range(0, len(todo), chunk_days)]
    for chunk in chunks[:max_chunks]:
        part = batch.where(day_key("measurement_date").isin(chunk))
        wh.commit_days(part, run_id, days=chunk)
    return max_chunks is None or len(chunks) <= max_chunks


def loaded_content(wh: Warehouse, loads: DataFrame) -> DataFrame:
    """Current content of the tables' days that ``loads`` (logged snapshots) loaded."""
    days = loads.select("table_name", F.col("partition_key").cast("date").alias("measurement_date")).distinct()
    return (wh.content().join(days, ["table_name", "measurement_date"], "left_semi")
            .select("table_name", "measurement_date", "station_number", "formula", "timestamp_measured", "value"))


def load_daily_warehouse(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Load the current landing into each network's table for a day range; return the loaded days' content."""
    t = Tables(spark, root)
    wh = copy_warehouse(spark, root, "load_daily_warehouse")
    loads = load_days(wh, load_batch(t.landed_records, t.stations, first, last), str(uuid.uuid4()), first, last)
    return loaded_content(wh, loads)


def daily_partition_write(spark: SparkSession, root: str, day: str = "2024-11-07") -> DataFrame:
    """Commit one local day as a new load of each network's table; return the logged snapshot rows."""
    t = Tables(spark, root)
    wh = copy_warehouse(spark, root, "daily_partition_write")
    loads = load_days(wh, load_batch(t.landed_records, t.stations, day, day), str(uuid.uuid4()), day, day)
    return loads.select("table_name", "sequence_number", "parent_snapshot_id", "operation", "partition_key", "added_records")


def reconcile(clean: DataFrame, stations: DataFrame, current: DataFrame) -> DataFrame:
    """Per table and day: readings only in the landing, only in the warehouse, or with differing values."""
    land = (clean.join(stations.select("station_number", "network"), "station_number")
            .select(F.concat(F.lit(TABLE_PREFIX), "network").alias("table_name"), "measurement_date",
                    "station_number", "formula", "timestamp_measured", F.col("value").alias("lv")))
    ware = (current.groupBy("table_name", "measurement_date", "station_number", "formula", "timestamp_measured")
            .agg(F.max(F.struct(F.col("value").isNotNull(), "value"))["value"].alias("wv")))
    ident = ["table_name", "station_number", "formula", "timestamp_measured"]
    j = land.alias("a").join(ware.alias("b"), ident, "full")
    day = F.coalesce(F.col("a.measurement_date"), F.col("b.measurement_date")).alias("measurement_date")
    in_a, in_b = F.col("a.measurement_date").isNotNull(), F.col("b.measurement_date").isNotNull()
    return (j.groupBy("table_name", day).agg(
        F.count_if(in_a).alias("n_landing"), F.count_if(in_b).alias("n_warehouse"),
        F.count_if(in_a & ~in_b).alias("n_only_landing"), F.count_if(in_b & ~in_a).alias("n_only_warehouse"),
        F.count_if(in_a & in_b & ~F.col("lv").eqNullSafe(F.col("wv"))).alias("n_value_differs")))


def reconcile_landing_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Compare the current landing with the current warehouse per table and day, to find days to reload."""
    t = Tables(spark, root)
    return reconcile(readings.clean_readings(t.landed_records), t.stations,
                     versions.content(t.warehouse_rows, t.snapshots))


def run_day(spark: SparkSession, landing_store, responses: DataFrame, stations: DataFrame, wh: Warehouse,
            day: str, out: str) -> DataFrame:
    """One day of the pipeline: land every response, load day ``day``, refresh its averages.

    Writes the failure table of the day's keys under ``out``, commits the
    day to each network's table and replaces the day in the average table
    under ``out``; returns the day's averages as stored.
    """
    from aerolake.plans.landing import failure_table, land_responses

    landed = land_responses(spark, landing_store, responses, f"{out}/failures-all")
    failure_table(spark, f"{out}/failures-all").read().where(F.col("partition_key") == day) \
        .write.mode("overwrite").parquet(f"{out}/failures")
    run_id = str(uuid.uuid4())
    load_days(wh, load_batch(landed, stations, day, day), run_id, day, day)
    fresh = versions.group_averages(wh.content().where(F.col("measurement_date") == F.lit(day).cast("date")))
    averages = average_table(spark, f"{out}/daily_average")
    averages.rewrite_days(fresh, spark.createDataFrame([(dt.date.fromisoformat(day),)], "measurement_date DATE"))
    loaded = wh.snapshots().where(F.col("run_id") == run_id)
    return averages.read().where(F.col("measurement_date") == F.lit(day).cast("date")).join(loaded, "table_name", "left_semi")


def daily_end_to_end(spark: SparkSession, root: str, day: str = "2024-11-07") -> DataFrame:
    """Land all responses, load one local day into the warehouse and return its fresh daily averages."""
    from aerolake.sources.landing import LandingStore

    t = Tables(spark, root)
    out = work_dir(spark, "daily_end_to_end")
    store = LandingStore(spark, f"{out}/landing")
    store.write_batch(t.landed_records)
    wh = copy_warehouse(spark, root, "daily_end_to_end-warehouse")
    return run_day(spark, store, t.api_responses, t.stations, wh, day, out)
