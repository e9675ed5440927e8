"""Spark session defaults and the shared scratch location for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.speculation": "false",
}


def build_session(master: str | None = None, app_name: str = "aerolake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC session zone.

    Every job in the package gives the same answer under any session time
    zone; UTC only makes printed timestamps read as stored.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a fresh folder is created and registered as the checkpoint
    dir; on a cluster an unset setting is an error, because a machine-local
    folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one job run's tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(table: DataFrame) -> DataFrame:
    """The table computed once and stored under the shared folder, where later steps and retried tasks read it."""
    path = work_dir(table.sparkSession, "settled")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
