"""Shared steps of the text operators: inputs as bytes, settled tables, list columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import shared_dir, work_dir


#: Makes Spark remove a query's shuffle files when it ends, not when the driver happens to collect garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that are planned and run in here leave no shuffle files. Use it where only a stored result is read again."""
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def settled(table: DataFrame) -> DataFrame:
    """The table computed once and stored in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs only the step
    that was running.
    """
    shared_dir(table.sparkSession)
    with shuffles_removed(table.sparkSession):
        return table.select("*").checkpoint()


def packed(table: DataFrame) -> DataFrame:
    """Like ``settled``, for large tables that compress well."""
    path = work_dir(table.sparkSession, "packed")
    with shuffles_removed(table.sparkSession):
        table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def id_and_text(docs: DataFrame) -> list[Column]:
    """``doc_id`` and the whole text as UTF-8 bytes, null where the text is null.

    Bytes that aren't UTF-8 become U+FFFD.
    """
    return [docs["doc_id"].cast("long").alias("doc_id"),
            F.make_valid_utf8(docs["text"].cast("string")).cast("binary").alias("text")]


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with nothing but the columns of ``id_and_text``."""
    return docs.select(*id_and_text(docs))


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column cut from one flat array, one list per length."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

