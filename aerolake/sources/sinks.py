"""Writing derived tables partitioned by day, replacing only the days written."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Shuffled data that one task sorts and writes.
WRITE_SIZE = "16MB"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Writes in here get tasks of about WRITE_SIZE of shuffled data.

    Measurements compress to a few bytes a row, so tasks of the usual size
    would sort many millions of rows in memory.
    """
    before = spark.conf.get(TASK_SIZE)
    spark.conf.set(TASK_SIZE, WRITE_SIZE)
    try:
        yield
    finally:
        spark.conf.set(TASK_SIZE, before)


def clustered(df: DataFrame, folder_keys: tuple[str, ...], *order: str) -> DataFrame:
    """Prepare ``df`` for a write partitioned by ``folder_keys``, rows sorted by ``order`` inside files.

    The REBALANCE hint hash-partitions by the folder keys, so each task
    writes into few folders, and lets adaptive execution split any
    partition above the advisory size (a big day becomes several files
    written by several tasks, never one task holding the whole day) and
    merge small ones, without a sampling pass over the input.
    """
    return df.hint("rebalance", *folder_keys).sortWithinPartitions(*folder_keys, *order)


def write_days(df: DataFrame, path: str, day_column: str = "measurement_date",
               cluster_by: tuple[str, ...] = ("station_number",)) -> None:
    """Write ``df`` partitioned by ``day_column``; days present in ``df`` are replaced, others kept."""
    with small_tasks(df.sparkSession):
        (clustered(df, (day_column,), *[c for c in cluster_by if c in df.columns])
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(day_column)
         .parquet(path))


def read_days(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    """Read a day-partitioned table back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*columns)
