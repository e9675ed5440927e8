"""Jobs without an exact statement: anomaly flags by brute force, the failure model on held-out requests."""

import datetime as dt
import os
import statistics

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from aerolake.operators import failure_model
from aerolake.sources.tables import Tables

UTC = dt.timezone.utc


def test_failure_model_on_held_out_requests(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = Tables(spark, root)
    cutoff = dt.datetime(2025, 3, 1, tzinfo=UTC)
    scores = failure_model.fit_and_score(t.api_responses, t.stations, cutoff)
    labels = failure_model.labelled(t.api_responses)
    joined = scores.join(labels, "request_id")
    assert joined.count() == labels.where(labels.requested_at >= cutoff).count()
    assert joined.where("p_fail < 0 OR p_fail > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="label").evaluate(joined)
    assert auc >= 0.65
