"""From landed rows to clean readings.

The landing zone keeps every generation of a key (partition_key,
station_number): a re-fetch writes a new run beside the old one. Readings are
taken from each key's newest run only, formula codes are normalised, and one
reading is kept per (station, formula, instant), since a reading can be stored
under two keys (late rows land under the next day's key).

Plan shape: the newest run per key is taken from the runs' latest times, which
each task finds by hashing, so a hot key costs a row per run and task. The winners
are joined back through a hash table per partition, past which the rows stream
unsorted; adaptive execution splits skewed partitions. The per-instant choice
is an aggregate on a fine-grained key, which no station can skew. Only it sorts
rows, after their shuffle and with no more columns than it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.text import formula_code
from aerolake.functions.time import local_date

KEY = ["partition_key", "station_number"]
READING_ID = ["station_number", "formula", "timestamp_measured"]
# Rows that one task groups or sorts at a time. Larger inputs get more tasks, not larger ones.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, *keys: str, expected: int = 0) -> DataFrame:
    """``rows`` partitioned by ``keys``, with at most about ROWS_PER_TASK of the ``expected`` rows in a partition.

    Adaptive execution merges partitions by their compressed size, which says
    little about their rows, so the partitions are fixed if one could get too many.
    """
    if expected <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    spark = rows.sparkSession
    fewest = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(max(fewest, -(-expected // ROWS_PER_TASK)), *keys)


def newest_runs(landed: DataFrame) -> DataFrame:
    """(partition_key, station_number, run_id) of each key's newest run.

    Newest is the greatest fetched_at, ties going to the greater run_id.
    """
    best = F.max(F.struct("fetched_at", "run_id")).alias("best")
    runs = landed.groupBy(*KEY, "run_id").agg(F.max("fetched_at").alias("fetched_at"))
    return (runs.groupBy(*KEY).agg(best)
            .select(*KEY, F.col("best.run_id").alias("run_id")))


def of_runs(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of the given runs (partition_key, station_number, run_id), unchanged and unsorted."""
    return landed.join(runs.hint("shuffle_hash"), KEY + ["run_id"], "left_semi").select(*landed.columns)


def current_landing(landed: DataFrame) -> DataFrame:
    """Rows of each key's newest run, unchanged, duplicates inside the run kept."""
    return of_runs(landed, newest_runs(landed))


def normalised(landed: DataFrame) -> DataFrame:
    """Formula trimmed and upper-cased; rows without a formula dropped."""
    return (landed.withColumn("formula", formula_code("formula"))
            .where(F.col("formula").isNotNull()))


def one_per_instant(rows: DataFrame, carry: tuple[str, ...] = (), expected: int = 0) -> DataFrame:
    """One row per (station, formula, instant): latest fetched_at, then larger value, nulls last.

    ``carry`` names further columns of the chosen row to keep (they also
    break remaining ties). Only what is carried crosses the shuffle, so
    jobs that need just the value leave the run and key columns behind.
    ``expected`` is about how many rows there are, for a choice of partitions.
    """
    pick = F.max(F.struct(
        "fetched_at",
        F.col("value").isNotNull().alias("has_value"),
        "value",
        *carry,
    )).alias("pick")
    dealt = spread(rows.select(*READING_ID, "fetched_at", "value", *carry), *READING_ID, expected=expected)
    return (dealt.groupBy(*READING_ID).agg(pick)
            .select(*READING_ID,
                    F.col("pick.value").alias("value"),
                    F.col("pick.fetched_at").alias("fetched_at"),
                    *[F.col(f"pick.{c}").alias(c) for c in carry]))


def clean_readings_between(landed: DataFrame, start: dt.datetime, stop: dt.datetime) -> DataFrame:
    """``clean_readings`` whose instant lies in [start, stop).

    The time range reaches the scan, so only matching rows are read in full. A
    key's newest run is chosen over all of the key's rows, but only for keys
    with a row in the range, whichever day they were landed under.
    """
    instant = F.col("timestamp_measured")
    in_range = landed.where((instant >= F.lit(start)) & (instant < F.lit(stop)))
    touched = landed.join(in_range.select(*KEY).distinct(), KEY, "left_semi")
    current = of_runs(in_range, newest_runs(touched))
    picked = one_per_instant(normalised(current))
    return picked.select(local_date("timestamp_measured").alias("measurement_date"), *picked.columns)


def clean_readings(landed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Current landing reduced to one normalised reading per (station, formula, instant).

    Columns: measurement_date (local day of the instant), station_number,
    formula, timestamp_measured, value, fetched_at, and the ``carry``
    columns (for instance run_id and partition_key) of the chosen row.
    """
    picked = one_per_instant(normalised(current_landing(landed)), carry, expected=landed.count())
    return picked.select(local_date("timestamp_measured").alias("measurement_date"), *picked.columns)
