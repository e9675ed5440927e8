"""Data-quality and profiling jobs over the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import quality, readings, sketches
from aerolake.session import work_dir
from aerolake.sources.tables import LANDED_COLUMNS, Tables


def dedup_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each distinct landed row (all seven columns, nulls equal)."""
    landed = Tables(spark, root).landed_records
    return readings.spread(landed, *landed.columns, expected=landed.count()).dropDuplicates()


def local_measurement_day(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with its local measurement day and whether it matches the key's day."""
    return quality.with_local_day(Tables(spark, root).landed_records)


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows stored under another day's key, with how many days apart."""
    return quality.late_rows(Tables(spark, root).landed_records)


def validate_landed_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every landed row; write valid rows on and quarantine the rest with a reason."""
    out = out or work_dir(spark, "validate_landed_records")
    t = Tables(spark, root)
    checked = quality.validate(t.landed_records, t.stations, t.components)
    checked.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{out}/checked")
    return stored.select(*LANDED_COLUMNS, "reason")


def valid_rows(spark: SparkSession, checked_path: str) -> DataFrame:
    """Rows that passed validation: the null-reason partition of a table written by ``validate_landed_records``."""
    return spark.read.parquet(checked_path).where(F.col("reason").isNull())


def normalize_formula(spark: SparkSession, root: str) -> DataFrame:
    """Every raw formula spelling with its normalised code and row count."""
    t = Tables(spark, root)
    return quality.formula_spellings(t.landed_records, t.components)


def records_outside_service(spark: SparkSession, root: str) -> DataFrame:
    """Readings dated before a station opened or after it closed."""
    t = Tables(spark, root)
    return quality.outside_service(t.landed_records, t.stations)


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per station: span and volume of landed data."""
    return quality.station_activity(Tables(spark, root).landed_records)


def landing_key_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per landing key: rows, runs, duplicates and share, to see skew and re-fetch waste."""
    return quality.key_sizes(Tables(spark, root).landed_records)


def approx_distinct_stations_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of stations reporting per local day."""
    return sketches.distinct_stations_per_day(Tables(spark, root).landed_records)


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, p90 and p99 of clean readings per formula."""
    return sketches.value_quantiles(readings.clean_readings(Tables(spark, root).landed_records))


def approx_heavy_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations holding at least 1% of the landing zone's rows."""
    return sketches.heavy_stations(Tables(spark, root).landed_records)
