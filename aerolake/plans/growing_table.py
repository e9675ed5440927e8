"""Load API responses into one table whose columns grow with the fields that the API sends.

Each landing day is one load. The fields of its records are found in the JSON
itself. A new field becomes a column with the first load that has values for it;
earlier loads stay as they are and read as null there. A load whose values don't
fit a column's type is left out as a whole, before anything of it is written.
"""

from __future__ import annotations

import json
import uuid
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import responses as R
from aerolake.operators import landing
from aerolake.session import work_dir
from aerolake.sources.sinks import clustered
from aerolake.sources.tables import Tables

#: The columns that the table starts with. Other numbers are stored as DOUBLE, nested values as JSON text.
FIRST_COLUMNS = {"station_number": "BIGINT", "formula": "STRING", "timestamp_measured": "TIMESTAMP", "value": "DOUBLE"}
#: JSON kinds that fit a column of each type.
FITTING = {"BIGINT": {"whole number"}, "DOUBLE": {"number", "whole number"}, "STRING": {"text"}, "TIMESTAMP": {"text"},
           "BOOLEAN": {"truth value"}, "JSON": {"nested"}}
NEW_TYPES = {"whole number": "DOUBLE", "number": "DOUBLE", "text": "STRING", "truth value": "BOOLEAN", "nested": "JSON"}
LOADS = "load_id STRING, partition_key STRING, columns STRING, conflicts ARRAY<STRING>"


def _kind(value: Column) -> Column:
    """What a JSON value is; null for JSON null."""
    name = F.schema_of_variant(value)
    return (F.when(name == "VOID", None).when(name == "STRING", "text").when(name == "BOOLEAN", "truth value")
            .when(name.rlike(r"^(ARRAY|OBJECT|VARIANT)"), "nested")
            .when(name.rlike(r"INT$|^DECIMAL\(\d+,0\)$"), "whole number").otherwise("number"))


def newest_records(responses: DataFrame) -> DataFrame:
    """``partition_key`` and ``fields`` (name to JSON value) of every record in each key's newest usable response.

    A day whose responses are all empty has one row with null ``fields``.
    """
    usable = landing.landable(responses).where("landable")
    newest = usable.groupBy(*landing.KEY).agg(F.max(F.struct("requested_at", "request_id"))["request_id"].alias("request_id"))
    chosen = usable.join(newest.select("request_id"), "request_id", "left_semi")
    return chosen.select("partition_key", F.explode_outer(F.from_json("body", "array<map<string,variant>>")).alias("fields"))


def fields_per_load(records: DataFrame) -> dict[str, dict[str, set[str]]]:
    """For each day in order, the fields of its records and the kinds of their values: a few names per day."""
    named = records.select("partition_key", F.explode_outer("fields").alias("field", "value"))
    kinds = named.groupBy("partition_key", "field").agg(F.collect_set(_kind(F.col("value"))).alias("kinds"))
    found: dict[str, dict[str, set[str]]] = {}
    for row in kinds.orderBy("partition_key").collect():
        fields = found.setdefault(row.partition_key, {})
        if row.field is not None and row.kinds:
            fields[row.field] = set(row.kinds)
    return found


def _column(name: str, kind: str) -> Column:
    value = F.col("fields")[name]
    if kind == "JSON":
        return F.when(F.schema_of_variant(value) != "VOID", F.to_json(value))
    text_or_value = F.try_variant_get(value, "$", "string" if kind == "TIMESTAMP" else kind.lower())
    return R.instant(text_or_value) if kind == "TIMESTAMP" else text_or_value


class GrowingTable:
    """Records at ``path``, partitioned by landing day and load, and a log of the loads. A day's latest load counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows_path, self.log_path = f"{path}/rows", f"{path}/loads"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def loads(self) -> DataFrame:
        """The loads so far: the table's columns after each (JSON, name to type), and the fields for which a load was left out."""
        return self._read(self.log_path, LOADS)

    def columns(self) -> dict[str, str]:
        """The table's columns and their types after its latest load."""
        latest = self.loads().agg(F.max_by("columns", "load_id")).first()[0]
        return json.loads(latest) if latest else dict(FIRST_COLUMNS)

    def load(self, responses: DataFrame) -> None:
        """Load each landing day of ``responses`` in order, replacing days that were loaded before.

        Days in a row that leave the table with the same columns are written together.
        """
        records = newest_records(responses)
        columns, planned = self.columns(), []
        before, run = self.loads().count(), uuid.uuid4().hex[:8]
        for number, (day, fields) in enumerate(fields_per_load(records).items(), before):
            conflicts = sorted(x for x, kinds in fields.items()
                               if not kinds <= FITTING[columns.get(x, NEW_TYPES[min(kinds)])])
            if not conflicts:
                columns = columns | {x: NEW_TYPES[min(kinds)] for x, kinds in fields.items() if x not in columns}
            planned.append((f"{number:010d}-{run}", day, json.dumps(columns), conflicts))
        for described, loads in groupby(planned, key=lambda x: x[2]):
            log = self.spark.createDataFrame(list(loads), LOADS)
            accepted = log.where("size(conflicts) = 0").select("partition_key", "load_id")
            rows = records.where("fields is not null").join(accepted, "partition_key").select(
                "partition_key", "load_id", *[_column(name, kind).alias(name) for name, kind in json.loads(described).items()])
            (clustered(rows, ("partition_key", "load_id"), "station_number", "timestamp_measured")
             .write.mode("append").partitionBy("partition_key", "load_id").parquet(self.rows_path))
            log.coalesce(1).write.mode("append").parquet(self.log_path)

    def read(self) -> DataFrame:
        """All records, with null where a load had no such column yet."""
        columns = ", ".join(f"`{name}` {'STRING' if kind == 'JSON' else kind}" for name, kind in self.columns().items())
        latest = self.loads().where("size(conflicts) = 0").groupBy("partition_key").agg(F.max("load_id").alias("load_id"))
        rows = self._read(self.rows_path, f"partition_key STRING, load_id STRING, {columns}")
        return rows.join(latest, ["partition_key", "load_id"], "left_semi").drop("load_id")


def load_added_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every record of each key's newest usable response, from a table that gained ``unit`` when the API began to send it."""
    table = GrowingTable(spark, work_dir(spark, "load_added_fields"))
    table.load(Tables(spark, root).api_responses)
    return table.read().select("partition_key", *FIRST_COLUMNS, "unit")
