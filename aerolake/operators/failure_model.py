"""Predicting which API requests will fail, from the request log.

Features per request: the station's smoothed failure rate in the training
window (target encoding with a prior, as a logit), indicators of a second
and a third attempt (a retry follows a failure), and whether the request
belongs to a backfill. Hour of day, weekday and the registry attributes
were tried and carried no signal on the request log. A logistic regression
(MLlib, trained with distributed L-BFGS) turns them into p_fail. Rates are
computed with group-bys over the training requests only, so no label of a
scored request is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators import requests

PRIOR_WEIGHT = 5.0


def labelled(api: DataFrame) -> DataFrame:
    """Distinct requests with label 1.0 when the request failed."""
    return requests.outcomes(api).withColumn("label", (~F.col("succeeded")).cast("double"))


def rate_encoding(train: DataFrame, key: str, name: str) -> DataFrame:
    """Smoothed failure rate per ``key`` value: (failures + w * base) / (requests + w)."""
    base = train.select(F.avg("label")).scalar()
    return (train.groupBy(key).agg(F.sum("label").alias("f"), F.count("*").alias("n"))
            .select(key, ((F.col("f") + PRIOR_WEIGHT * base) / (F.col("n") + PRIOR_WEIGHT)).alias(name)))


def features(df: DataFrame, station_rates: DataFrame, stations: DataFrame, base_rate: float) -> DataFrame:
    attrs = stations.select("station_number", F.coalesce("network", F.lit("?")).alias("network"),
                            F.coalesce("station_type", F.lit("?")).alias("station_type"))
    return (df.join(station_rates, "station_number", "left")
            .join(attrs, "station_number", "left")
            .fillna({"station_rate": base_rate, "network": "?", "station_type": "?"})
            .withColumn("retry2", (F.col("attempt") == 2).cast("double"))
            .withColumn("retry3", (F.col("attempt") >= 3).cast("double"))
            .withColumn("backfill", F.col("backfill_id").isNotNull().cast("double"))
            .withColumn("station_logit", F.log((F.col("station_rate") + 1e-3) / (1.001 - F.col("station_rate")))))


def fit_and_score(api: DataFrame, stations: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Fit on requests before ``cutoff``; return (request_id, p_fail) for requests at or after it."""
    data = labelled(api)
    train = data.where(F.col("requested_at") < F.lit(cutoff))
    score = data.where(F.col("requested_at") >= F.lit(cutoff))
    rates = rate_encoding(train, "station_number", "station_rate")
    base = train.select(F.avg("label")).first()[0] or 0.0
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["station_logit", "retry2", "retry3", "backfill"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(features(train, rates, stations, base))
    scored = model.transform(features(score, rates, stations, base))
    return scored.select("request_id", vector_to_array("probability")[1].alias("p_fail"))
