"""Data-quality checks on landed rows: local days, registries, plausible ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.text import formula_code
from aerolake.functions.time import day_key, key_date, local_date
from aerolake.sources.tables import LANDED_COLUMNS

NULL_FORMULA, UNKNOWN_FORMULA, UNKNOWN_STATION, IMPLAUSIBLE = (
    "null_formula", "unknown_formula", "unknown_station", "implausible_value")


def with_local_day(landed: DataFrame) -> DataFrame:
    """Every row with its local measurement_date and whether that is its landing key's day."""
    d = local_date("timestamp_measured")
    return landed.select(*LANDED_COLUMNS, d.alias("measurement_date"),
                         (F.col("partition_key") == day_key(d)).alias("on_key_day"))


def late_rows(landed: DataFrame) -> DataFrame:
    """Rows stored under a key whose day is not their own local day, with the gap in days."""
    d = with_local_day(landed)
    return (d.where(~F.col("on_key_day"))
            .select(*LANDED_COLUMNS, "measurement_date",
                    F.date_diff(key_date("partition_key"), F.col("measurement_date")).alias("days_late")))


def validate(landed: DataFrame, stations: DataFrame, components: DataFrame) -> DataFrame:
    """Every row with the reason of the first failed check, null when it passes.

    Both registries are small reference tables joined by key; the formula
    check uses the normalised code, so case and padding never reject a row.
    """
    comp = components.select(F.col("formula").alias("code"), "max_plausible", F.lit(True).alias("known"))
    reg = stations.select("station_number", F.lit(True).alias("registered"))
    j = (landed.withColumn("code", formula_code("formula"))
         .join(comp, "code", "left")
         .join(reg, "station_number", "left"))
    reason = (F.when(F.col("code").isNull(), F.lit(NULL_FORMULA))
              .when(F.col("known").isNull(), F.lit(UNKNOWN_FORMULA))
              .when(F.col("registered").isNull(), F.lit(UNKNOWN_STATION))
              .when(F.col("value") > F.col("max_plausible"), F.lit(IMPLAUSIBLE)))
    return j.select(*LANDED_COLUMNS, reason.alias("reason"))


def formula_spellings(landed: DataFrame, components: DataFrame) -> DataFrame:
    """Each raw formula spelling with its normalised code, whether it is known, and its row count."""
    counts = landed.groupBy(F.col("formula").alias("raw_formula")).agg(F.count("*").alias("n_rows"))
    known = components.select(F.col("formula").alias("code"), F.lit(True).alias("known"))
    return (counts.withColumn("code", formula_code("raw_formula"))
            .join(known, "code", "left")
            .select("raw_formula", F.col("code").alias("formula"),
                    F.coalesce("known", F.lit(False)).alias("known"), "n_rows"))


def outside_service(landed: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows of registered stations dated before opening or after closing."""
    d = local_date("timestamp_measured")
    j = landed.withColumn("measurement_date", d).join(
        stations.select("station_number", "opened_on", "closed_on"), "station_number")
    issue = (F.when(F.col("measurement_date") < F.col("opened_on"), F.lit("before_opening"))
             .when(F.col("measurement_date") > F.col("closed_on"), F.lit("after_closing")))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select(*LANDED_COLUMNS, "measurement_date", "issue"))


def station_activity(landed: DataFrame) -> DataFrame:
    """Per station: span of local days, distinct days, rows, runs and null values."""
    d = local_date("timestamp_measured")
    return landed.groupBy("station_number").agg(
        F.min(d).alias("first_day"), F.max(d).alias("last_day"),
        F.count_distinct(d).alias("n_days"), F.count("*").alias("n_rows"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"))


def key_sizes(landed: DataFrame) -> DataFrame:
    """Per landing key: rows, runs, distinct rows and share of all rows.

    Distinct rows are counted by first reducing to distinct full rows (one
    fine-grained aggregate) and then counting per key, so a hot key never has
    to hold its rows in one set; the total comes from a scalar subquery.
    """
    per_row = landed.groupBy(*LANDED_COLUMNS).agg(F.count("*").alias("copies"))
    per_key = per_row.groupBy("partition_key", "station_number").agg(
        F.sum("copies").alias("n_rows"), F.count_distinct("run_id").alias("n_runs"),
        F.count("*").alias("n_distinct_rows"))
    total = landed.select(F.count("*")).scalar()
    return per_key.select("partition_key", "station_number", "n_rows", "n_runs", "n_distinct_rows",
                          (F.col("n_rows") / total).alias("share"))
