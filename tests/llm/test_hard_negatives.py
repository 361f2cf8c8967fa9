"""Hard negatives against a version that scores all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobilake.llm import hard_negatives
from mobilake.llm.hard_negatives import Rows, angles, mine, score_bounds

SCHEMA = "rank string, vec_id long, embedding array<double>, label int"


def brute_force(rows, every, positives=5, negatives=10):
    held = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab in rows if v is not None and lab is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = max(len(v) for _, _, v in held)
    vectors = np.array([v + [0] * (size - len(v)) for _, _, v in held], np.int64)
    out = []
    for (i, lab, _), scores in zip(held, vectors @ vectors.T, strict=True):
        if i % every:
            continue
        order = sorted(range(len(held)), key=lambda j: (-scores[j], held[j][0]))
        for j in [j for j in order if held[j][1] == lab and held[j][0] != i][:positives]:
            near = [n for n in order if held[n][1] != lab and 30 * scores[j] <= 100 * scores[n] <= 90 * scores[j]][:negatives]
            out += [(i, held[j][0], r + 1, held[n][0], int(scores[j]), int(scores[n])) for r, n in enumerate(near)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Clusters, a large group of equal vectors, ones far longer than others, and odd ones."""
    r = np.random.default_rng(2)
    centres = r.standard_normal((6, 8))
    made = [(centres[i % 6] + 0.4 * r.standard_normal(8)) * (50 if i % 97 == 0 else 1) for i in range(900)]
    made += [centres[0]] * 700
    out = [(i, v.tolist(), int(r.integers(0, 4))) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 8, [1.0, None], [math.nan] * 8, [math.inf, 1.0], [0.5, -0.5, 0.25]]
    return out + [(5000 + 10 * i, v, i % 2) for i, v in enumerate(odd)] + [(6000, [1.0] * 8, None)]


def test_mined_rows_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 40)
    vectors = spark.createDataFrame([("x", *r) for r in rows], SCHEMA).repartition(3)
    got = mine(vectors, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows, 10)
    assert len(want) > 1000
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows_anchors_or_neighbours(spark, rows):
    vectors = spark.createDataFrame([("x", *r) for r in rows[:30]], SCHEMA)
    for some, anchors in ((vectors.limit(0), F.lit(True)), (vectors, F.lit(False)), (vectors.limit(1), F.lit(True)), (vectors.filter("label = 1"), F.lit(True)), (vectors.withColumn("embedding", F.lit(None)), F.lit(True))):
        assert mine(some, anchors).count() == 0


def test_scores_lie_within_their_bounds():
    r = np.random.default_rng(4)
    rows = np.floor(r.standard_normal((300, 5)) * r.choice([1, 300], (300, 1)))
    rows[:3], rows[3] = rows[9], 0
    directions = hard_negatives.reference_directions(rows[:50])
    held = lambda x: Rows(np.arange(len(x)), np.zeros(len(x)), x, np.linalg.norm(x, axis=1), angles(x, np.linalg.norm(x, axis=1), directions))
    anchors, parts = held(rows), hard_negatives.windows(held(rows))
    for size in (1, 10, 300):
        for at in range(0, 300, size):
            part = parts[0].take(slice(at, at + size))
            low, high = score_bounds(anchors, part)
            scores = rows @ part.vectors.T
            assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()
    low, high = score_bounds(anchors, parts[0].take(slice(0, 1)))
    assert ((high - low) < 1.9 * anchors.norms * parts[0].norms[0] + 2).mean() > 0.3  # and they tell something
