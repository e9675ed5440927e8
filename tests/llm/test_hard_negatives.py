"""Mined negatives against scores of all rows."""

import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from aerolake.llm import hard_negatives as mining
from aerolake.llm.queries import mined_negatives


def brute_force(rows, positives=5, negatives=10):
    """``rows`` are (id, label, vector, anchor)."""
    for anchor, label, vector, chosen in rows:
        if not chosen:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other, _ in rows if i != anchor)
        for positive, positive_id, _ in [x for x in scored if x[2] == label][:positives]:
            fitting = [x for x in scored if x[2] != label and 30 * -positive <= 100 * -x[0] <= 90 * -positive]
            for rank, (score, i, _) in enumerate(fitting[:negatives], 1):
                yield anchor, positive_id, rank, i, -positive, -score


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force_on_given_vectors(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = []
    for x in pq.read_table(f"{folder}/embeddings.parquet").to_pylist():
        if x["label"] is None or x["embedding"] is None or any(y is None or not math.isfinite(y) for y in x["embedding"]):
            continue
        label = (x["label"] + 1) % 10 if x["vec_id"] % 7 == 0 else x["label"]
        rows.append((x["vec_id"], label, [math.floor(256 * y) for y in x["embedding"]], x["vec_id"] % 100 == 0))
    assert sorted(map(tuple, mined_negatives(spark, folder).collect())) == sorted(brute_force(rows))


def test_odd_vectors_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 3)
    monkeypatch.setattr(mining, "PAIRS", 50)
    draw = np.random.default_rng(1)
    rows = [(i, int(draw.integers(3)), draw.integers(-9, 30, draw.choice([0, 3, 70])).tolist(), i % 11 == 0) for i in range(200)]
    rows += [(200 + i, 1, [5, 5, 5], i == 0) for i in range(20)]
    odd = [(None, 1, [1], True), (900, None, [1], True), (901, 1, None, True), (902, 1, [1, None], True)]
    table = spark.createDataFrame([(*x, "x") for x in rows + odd], "id long, label int, vector array<int>, anchor boolean, score string")
    assert sorted(map(tuple, mining.hard_negatives(table).collect())) == sorted(brute_force(rows))
    assert mining.hard_negatives(table.limit(0)).count() == 0


def test_intervals_hold_and_rule_most_rows_out():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-60, 61, (800, 100))
    turn = mining.rotation(100)
    anchors = mining.Anchors(np.arange(20), np.zeros(20), vectors[:20], turn)
    low, high = anchors.intervals(*mining.coded_vectors(vectors, turn), np.linalg.norm(vectors, axis=1))
    scores = vectors[:20] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    tenth = np.sort(scores, axis=1)[:, -10]
    assert (high >= tenth[:, None]).mean() < 0.5
