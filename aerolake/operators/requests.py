"""The request log: outcomes of stored API requests, per request, key, station and day.

A response row is one HTTP request for one (day, station) key. The log may
hold re-delivered copies of a request (same request_id, equal rows); they
count once. Bodies are reduced to a record count before the copies are
removed, so the de-duplicating shuffle moves thin rows, not 10 KB bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import responses as R

KEY = ["partition_key", "station_number"]
REQUEST_COLUMNS = ["request_id", "run_id", "backfill_id", "partition_key", "station_number",
                   "attempt", "requested_at", "status_code", "elapsed_ms"]


def distinct_requests(api: DataFrame) -> DataFrame:
    """One full response row (body included) per request_id."""
    return api.dropDuplicates(["request_id"])


def outcomes(api: DataFrame) -> DataFrame:
    """One thin row per request_id with n_records, outcome and succeeded.

    succeeded: status 200 and a body that is a JSON array, empty allowed.
    n_records: the array length for succeeded requests, else null.
    """
    thin = api.select(*REQUEST_COLUMNS, R.body_length().alias("n_records"))
    return (thin.dropDuplicates(["request_id"])
            .withColumn("outcome", R.outcome())
            .withColumn("succeeded", F.col("outcome").isin(R.OK, R.EMPTY)))


def _latest(*fields: str) -> Column:
    """The key's final attempt: greatest requested_at, ties to the greater request_id."""
    return F.max(F.struct("requested_at", "request_id", *fields)).alias("final")


def key_attempts(outs: DataFrame) -> DataFrame:
    """Per key: its final attempt, attempt counts and whether any attempt succeeded."""
    return (outs.groupBy(*KEY).agg(
        _latest("run_id", "status_code", "succeeded", "n_records"),
        F.count("*").alias("n_attempts"),
        F.sum(F.when(~F.col("succeeded"), 1).otherwise(0)).alias("n_failed"),
        F.bool_or("succeeded").alias("ever_succeeded"),
        F.bool_or(F.col("succeeded") & (F.col("n_records") > 0)).alias("ever_records"),
        F.bool_or(F.col("succeeded") & (F.col("n_records") == 0)).alias("ever_empty"),
    ).select(*KEY,
             F.col("final.request_id").alias("request_id"),
             F.col("final.run_id").alias("run_id"),
             F.col("final.requested_at").alias("requested_at"),
             F.col("final.status_code").alias("status_code"),
             F.col("final.succeeded").alias("succeeded"),
             F.col("final.n_records").alias("n_records"),
             "n_attempts", "n_failed", "ever_succeeded", "ever_records", "ever_empty"))


def final_state() -> Column:
    """ok (final attempt returned records), empty (returned []), or failed."""
    return (F.when(F.col("succeeded") & (F.col("n_records") > 0), F.lit("ok"))
            .when(F.col("succeeded"), F.lit("empty"))
            .otherwise(F.lit("failed")))


def station_failures(outs: DataFrame) -> DataFrame:
    """Per station: requests, failed requests, keys and keys whose final attempt failed."""
    keys = key_attempts(outs)
    return (keys.groupBy("station_number").agg(
        F.sum("n_attempts").alias("n_requests"),
        F.sum("n_failed").alias("n_failed"),
        F.count("*").alias("n_keys"),
        F.sum(F.when(~F.col("succeeded"), 1).otherwise(0)).cast("bigint").alias("n_keys_failed"),
    ).select("station_number", "n_requests", F.col("n_failed").cast("bigint").alias("n_failed"),
             (F.col("n_failed") / F.col("n_requests")).alias("failure_rate"),
             "n_keys", "n_keys_failed"))


def day_summary(outs: DataFrame) -> DataFrame:
    """Per requested day: keys by the outcome of their final attempt, and requests."""
    keys = key_attempts(outs).withColumn("state", final_state())
    n = lambda s: F.sum(F.when(F.col("state") == s, 1).otherwise(0)).cast("bigint")
    return keys.groupBy("partition_key").agg(
        F.count("*").alias("n_keys"), n("ok").alias("n_ok"), n("empty").alias("n_empty"),
        n("failed").alias("n_failed"), F.sum("n_attempts").alias("n_requests"))


def backfill_progress(outs: DataFrame) -> DataFrame:
    """Per backfill: keys, keys with a successful attempt in it, requests and time span."""
    per_key = (outs.where(F.col("backfill_id").isNotNull())
               .groupBy("backfill_id", *KEY).agg(
                   F.bool_or("succeeded").alias("ok"), F.count("*").alias("n"),
                   F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")))
    return (per_key.groupBy("backfill_id").agg(
        F.count("*").alias("n_keys"),
        F.sum(F.when(F.col("ok"), 1).otherwise(0)).cast("bigint").alias("n_keys_ok"),
        F.sum("n").alias("n_requests"),
        F.min("first_at").alias("first_requested_at"),
        F.max("last_at").alias("last_requested_at"),
        F.min("partition_key").alias("first_day"),
        F.max("partition_key").alias("last_day"),
    ).select("backfill_id", "n_keys", "n_keys_ok", (F.col("n_keys") - F.col("n_keys_ok")).alias("n_keys_failed"),
             "n_requests", "first_requested_at", "last_requested_at", "first_day", "last_day"))


def busiest_window(outs: DataFrame, calls: int = 100, period_seconds: int = 300) -> DataFrame:
    """Largest number of requests in any half-open window [t, t + period), per scope.

    Scopes: 'all' requests, 'scheduled' ones (no backfill_id), and each backfill.
    The best window starts at some request, and a window starting in time
    bucket b (of one period) ends inside bucket b + 1. So each request is
    placed in its own bucket and, as a look-ahead copy, in the previous one;
    a range-frame count within (scope, bucket) then evaluates every start,
    and no task sees more than two periods of requests.
    """
    period = period_seconds * 1_000_000
    t = F.unix_micros("requested_at")
    scoped = outs.select(
        "request_id", t.alias("t"),
        F.explode(F.array(
            F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("backfill_id")),
            F.struct(F.when(F.col("backfill_id").isNull(), F.lit("scheduled")).otherwise(F.lit("backfill")).alias("scope"),
                     F.col("backfill_id").alias("backfill_id")),
        )).alias("s")).select("request_id", "t", "s.scope", "s.backfill_id")
    bucket = F.floor(F.col("t") / period)
    placed = scoped.select("*", F.explode(F.array(
        F.struct(bucket.alias("bucket"), F.lit(True).alias("own")),
        F.struct((bucket - 1).alias("bucket"), F.lit(False).alias("own")))).alias("p")
    ).select("scope", "backfill_id", "t", "p.bucket", "p.own")
    w = (Window.partitionBy("scope", "backfill_id", "bucket").orderBy("t")
         .rangeBetween(0, period - 1))
    counted = placed.withColumn("in_window", F.count("*").over(w)).where("own")
    return (counted.groupBy("scope", "backfill_id")
            .agg(F.count("*").alias("n_requests"), F.max("in_window").alias("max_in_window"))
            .withColumn("over_budget", F.col("max_in_window") > calls))


def attempt_outcomes(outs: DataFrame) -> DataFrame:
    """Requests per (attempt, status_code) and their share of all requests with that attempt number."""
    counts = outs.groupBy("attempt", "status_code").agg(F.count("*").alias("n_requests"))
    per_attempt = Window.partitionBy("attempt")
    return counts.withColumn("share", F.col("n_requests") / F.sum("n_requests").over(per_attempt))


def backfill_rounds(outs: DataFrame, landed_keys: DataFrame) -> DataFrame:
    """Per backfill and round (attempt number): its requests, and the gaps before and after it.

    A backfill's gaps are the keys that it asks for and that hold no landed
    rows. A gap closes with the backfill's first successful round for it.
    """
    asked = outs.where(F.col("backfill_id").isNotNull())
    rounds = asked.groupBy("backfill_id", F.col("attempt").alias("round")).agg(F.count("*").alias("n_requests"))
    gaps = (asked.groupBy("backfill_id", *KEY).agg(F.min(F.when(F.col("succeeded"), F.col("attempt"))).alias("round"))
            .join(landed_keys, KEY, "left_anti"))
    total = gaps.groupBy("backfill_id").agg(F.count("*").alias("gaps"))
    closed = gaps.where(F.col("round").isNotNull()).groupBy("backfill_id", "round").agg(F.count("*").alias("closed"))
    so_far = Window.partitionBy("backfill_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    after = F.coalesce("gaps", F.lit(0)) - F.sum(F.coalesce("closed", F.lit(0))).over(so_far)
    return (rounds.join(closed, ["backfill_id", "round"], "left").join(total, "backfill_id", "left")
            .withColumn("gaps_after", after)
            .select("backfill_id", "round", (F.col("gaps_after") + F.coalesce("closed", F.lit(0))).alias("gaps_before"),
                    "gaps_after", "n_requests"))


def lane_budgets(fetch_calls: DataFrame, calls: int = 100, period_seconds: int = 300) -> DataFrame:
    """Per lane of each fetch: its calls, its runs, and its busiest period against its share of the budget.

    Calls are counted in the periods that start with one of them. As in
    ``busiest_window``, each call also lies in the time bucket before its own,
    so that no task sees more than two periods of a lane.
    """
    period = period_seconds * 1_000_000
    made = (fetch_calls.dropDuplicates(["call_id"])
            .select("fetch_id", "lane", "lane_run", F.unix_micros("called_at").alias("t"))
            .withColumn("bucket", F.floor(F.col("t") / period)))
    placed = made.select("fetch_id", "lane", "lane_run", "t", F.col("bucket").alias("own"),
                         F.explode(F.array("bucket", F.col("bucket") - 1)).alias("bucket"))
    ahead = Window.partitionBy("fetch_id", "lane", "bucket").orderBy("t").rangeBetween(0, period - 1)
    lanes = (placed.withColumn("in_window", F.count("*").over(ahead)).where("own = bucket").groupBy("fetch_id", "lane")
             .agg(F.count("*").alias("n_calls"), F.count_distinct("lane_run").alias("n_runs"), F.max("in_window").alias("max_in_window")))
    share = F.floor(F.lit(calls) / F.count("*").over(Window.partitionBy("fetch_id")))
    return lanes.withColumn("lane_budget", share).withColumn("over_budget", F.col("max_in_window") > F.col("lane_budget"))
