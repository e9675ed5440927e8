"""Schemas of the input tables, read with explicit types.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Reading with a
declared schema keeps key columns as text (partition inference would turn a
key such as ``007`` into a number) and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMPONENTS = "formula STRING, name STRING, unit STRING, max_plausible DOUBLE"

STATIONS = (
    "station_number BIGINT, station_code STRING, name STRING, network STRING, "
    "municipality STRING, latitude DOUBLE, longitude DOUBLE, station_type STRING, "
    "components ARRAY<STRING>, opened_on DATE, closed_on DATE, updated_at TIMESTAMP"
)

API_RESPONSES = (
    "request_id BIGINT, run_id STRING, backfill_id STRING, partition_key STRING, "
    "station_number BIGINT, attempt INT, requested_at TIMESTAMP, status_code INT, "
    "elapsed_ms INT, body STRING"
)

LANDED_RECORDS = (
    "partition_key STRING, station_number BIGINT, formula STRING, "
    "timestamp_measured TIMESTAMP, value DOUBLE, run_id STRING, fetched_at TIMESTAMP"
)

SNAPSHOTS = (
    "snapshot_id BIGINT, table_name STRING, sequence_number BIGINT, "
    "parent_snapshot_id BIGINT, committed_at TIMESTAMP, operation STRING, "
    "partition_key STRING, load_id STRING, run_id STRING, added_records BIGINT, "
    "schema_json STRING"
)

WAREHOUSE_ROWS = (
    "table_name STRING, measurement_date DATE, station_number BIGINT, formula STRING, "
    "timestamp_measured TIMESTAMP, value DOUBLE, unit STRING, load_id STRING"
)

FETCH_CALLS = (
    "call_id BIGINT, fetch_id STRING, lane INT, lane_run INT, executor STRING, called_at TIMESTAMP, "
    "partition_key STRING, station_number BIGINT"
)

SCHEMAS = {
    "components": COMPONENTS,
    "stations": STATIONS,
    "api_responses": API_RESPONSES,
    "landed_records": LANDED_RECORDS,
    "snapshots": SNAPSHOTS,
    "warehouse_rows": WAREHOUSE_ROWS,
    "fetch_calls": FETCH_CALLS,
}

LANDED_COLUMNS = ["partition_key", "station_number", "formula", "timestamp_measured",
                  "value", "run_id", "fetched_at"]
WAREHOUSE_COLUMNS = ["table_name", "measurement_date", "station_number", "formula",
                     "timestamp_measured", "value", "unit", "load_id"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).landed_records``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
