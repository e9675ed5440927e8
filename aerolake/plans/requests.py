"""Jobs over the request log: outcomes per request, key, station, day and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import responses as R
from aerolake.operators import keys, records, requests
from aerolake.operators.schema_check import record_verdicts
from aerolake.session import work_dir
from aerolake.sources.landing import LandingStore
from aerolake.sources.tables import Tables

GRID_START, GRID_END = "2024-10-20", "2025-04-20"


def classify_requests(api: DataFrame) -> DataFrame:
    """Every distinct request with its outcome: ok, empty, http_error, timeout or bad_body."""
    return requests.outcomes(api).select(
        "request_id", "partition_key", "station_number", "attempt", "status_code", "outcome",
        F.when(F.col("succeeded"), F.col("n_records")).cast("int").alias("n_records"))


def fetch_failure_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify every stored request; land the records of ok ones and write failures to their own table.

    Both outputs derive from the one stored copy of the responses, so no
    request is ever sent twice to produce them.
    """
    out = out or work_dir(spark, "fetch_failure_split")
    api = Tables(spark, root).api_responses
    classified = classify_requests(api)
    (classified.where(F.col("outcome").isin(*R.FAILED_OUTCOMES))
     .write.mode("overwrite").parquet(f"{out}/failures"))
    ok = requests.distinct_requests(api).join(
        classified.where(F.col("outcome") == R.OK).select("request_id"), "request_id", "left_semi")
    rows = records.response_records(ok, ["partition_key", "station_number", "run_id", "requested_at"])
    LandingStore(spark, f"{out}/landing").write_batch(rows.select(
        "partition_key", "station_number", "formula", "timestamp_measured", "value", "run_id",
        F.col("requested_at").alias("fetched_at")))
    return classified


def final_attempt_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per requested key: its latest attempt, attempt count and whether any attempt succeeded."""
    k = requests.key_attempts(requests.outcomes(Tables(spark, root).api_responses))
    return k.select("partition_key", "station_number", "request_id", "run_id", "requested_at",
                    "status_code", "succeeded", "n_attempts", "ever_succeeded")


def partition_grid(spark: SparkSession, root: str, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Every local day in [start, end) times every registered station, with its network."""
    return keys.partition_grid(Tables(spark, root).stations, start, end)


def key_status_grid(spark: SparkSession, root: str, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """One status per grid key: landed, empty, failed or never_requested."""
    t = Tables(spark, root)
    return keys.key_status(keys.partition_grid(t.stations, start, end), t.landed_records,
                           requests.key_attempts(requests.outcomes(t.api_responses)))


def missing_partitions(spark: SparkSession, root: str, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Grid keys a backfill must fetch: no landed rows and no successful answer."""
    t = Tables(spark, root)
    return keys.missing_keys(keys.partition_grid(t.stations, start, end), t.landed_records,
                             requests.key_attempts(requests.outcomes(t.api_responses)))


def missing_key_ranges(spark: SparkSession, root: str, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Per station, the unbroken ranges of days that a backfill must fetch."""
    return keys.day_ranges(missing_partitions(spark, root, start, end))


def backfill_rounds_report(spark: SparkSession, root: str) -> DataFrame:
    """Per backfill round, the gaps before and after it and what it cost in requests."""
    t = Tables(spark, root)
    return requests.backfill_rounds(requests.outcomes(t.api_responses), keys.landed_keys(t.landed_records))


def fetch_budget_per_lane(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch lane, its busiest five minutes against its share of the request budget."""
    return requests.lane_budgets(Tables(spark, root).fetch_calls)


def station_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per station: failed requests and keys, to spot stations that keep failing."""
    return requests.station_failures(requests.outcomes(Tables(spark, root).api_responses))


def daily_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per requested day: keys that landed data, came back empty or ended failed."""
    return requests.day_summary(requests.outcomes(Tables(spark, root).api_responses))


def backfill_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per backfill: keys, successful keys, requests and time span."""
    return requests.backfill_progress(requests.outcomes(Tables(spark, root).api_responses))


def request_budget_check(spark: SparkSession, root: str, calls: int = 100, period_seconds: int = 300) -> DataFrame:
    """Busiest window of the request budget per backfill, for scheduled runs and overall."""
    return requests.busiest_window(requests.outcomes(Tables(spark, root).api_responses), calls, period_seconds)


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Requests by attempt number and status code, with their share of the attempt."""
    return requests.attempt_outcomes(requests.outcomes(Tables(spark, root).api_responses))


def stations_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Registered stations with nothing landed and no response that returned records."""
    t = Tables(spark, root)
    outs = requests.outcomes(t.api_responses)
    with_records = outs.where(F.col("succeeded") & (F.col("n_records") > 0)).select("station_number")
    silent = (t.stations.select("station_number", "network")
              .join(t.landed_records.select("station_number").distinct(), "station_number", "left_anti")
              .join(with_records, "station_number", "left_anti"))
    history = outs.groupBy("station_number").agg(
        F.count("*").alias("n_requests"),
        F.sum(F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), 1).otherwise(0))
        .cast("bigint").alias("n_failed"))
    return (silent.join(history, "station_number", "left")
            .select("station_number", "network",
                    F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
                    F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed")))


def response_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Per non-empty successful response: its record fields against the landing schema."""
    return record_verdicts(requests.distinct_requests(Tables(spark, root).api_responses))


def unpack_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed rows from the JSON bodies; 200 bodies that are not arrays go to a failure table."""
    out = out or work_dir(spark, "unpack_records")
    api = requests.distinct_requests(Tables(spark, root).api_responses)
    records.bad_bodies(api).write.mode("overwrite").parquet(f"{out}/failures")
    rows = records.response_records(api, ["request_id"], station_alias="station_number")
    return rows.select("request_id", "station_number", "formula", "timestamp_measured", "value", "unit")


def stamp_partition_key(spark: SparkSession, root: str) -> DataFrame:
    """The request's landing key on every record, beside the record's own station field."""
    api = requests.distinct_requests(Tables(spark, root).api_responses)
    rows = records.response_records(api, ["request_id", "partition_key", "station_number"])
    rec = F.col("record_station_number")
    return rows.select("request_id", "partition_key", "station_number", "record_station_number",
                       "formula", "timestamp_measured", "value",
                       F.when(rec.isNotNull(), rec == F.col("station_number")).alias("station_matches"))


def concat_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows and response records stacked by column name, every duplicate kept."""
    t = Tables(spark, root)
    landed = t.landed_records.withColumn("source", F.lit("landing")).withColumn("unit", F.lit(None).cast("string"))
    api = requests.distinct_requests(t.api_responses)
    resp = (records.response_records(api, ["partition_key", "station_number", "run_id", "requested_at"])
            .withColumn("source", F.lit("response"))
            .withColumnRenamed("requested_at", "fetched_at")
            .drop("record_station_number"))
    cols = ["source", "partition_key", "station_number", "formula", "timestamp_measured", "value",
            "unit", "run_id", "fetched_at"]
    return landed.select(*cols).unionByName(resp.select(*cols))


def pack_records(spark: SparkSession, root: str) -> DataFrame:
    """One sorted list of records per landing key and run."""
    return records.pack(Tables(spark, root).landed_records)
