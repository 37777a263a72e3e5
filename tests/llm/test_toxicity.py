"""Toxicity scores: held-out quality and odd texts."""

import math
import random

import numpy as np
import pytest

from bazaar.llm.queries import toxicity_scores
from bazaar.llm.toxicity import BUCKETS, Ftrl, train, with_scores


def test_held_out_quality(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = toxicity_scores(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.toPandas()
    assert rows.score.between(0, 1).all() and ((rows.score >= 0.3) == rows.predicted).all()
    held = rows[rows.held_out].merge(labels.toPandas(), on="doc_id")
    toxic = held.toxic == 1
    assert toxic.sum() > 50
    # With three hundred toxic texts to learn from; some words of four languages are still new.
    assert held.predicted[toxic].mean() > 0.8
    assert held.predicted[~toxic].mean() < 0.02


def test_odd_texts_and_no_labels(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "bad word", "x"), (3, "bad word", "x"), (None, "bad", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    assert [r.score for r in with_scores(docs, model).select("score").collect()] == [0.5] * 5
    assert with_scores(docs.limit(0), model).count() == 0


def test_learning_matches_the_update_rule_one_weight_at_a_time():
    """The published per-coordinate rule; the bias is a feature of every text and has no L1 term."""
    rate, l1, l2, dice = 0.5, 0.8, 0.1, random.Random(3)
    learner, z, n = Ftrl(rate, l1, l2), {}, {}

    def weight(i):
        limit = 0 if i == BUCKETS else l1
        if abs(z.get(i, 0)) <= limit:
            return 0.0
        return -(z[i] - math.copysign(limit, z[i])) / ((1 + math.sqrt(n[i])) / rate + l2)

    for _ in range(300):
        found = dice.sample(range(40), dice.randrange(6))
        label = int(3 in found or dice.random() < 0.1)
        learner.learn(np.array(found, np.int64), label)
        weights = {i: weight(i) for i in [*found, BUCKETS]}
        slope = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i, w in weights.items():
            before = n.get(i, 0)
            n[i] = before + slope ** 2
            z[i] = z.get(i, 0) + slope - (math.sqrt(n[i]) - math.sqrt(before)) / rate * w
    used = [*range(40), BUCKETS]
    expected = [weight(i) for i in used]
    assert learner.weights(np.array(used)) == pytest.approx(expected)
    assert 0 < expected.count(0) < 40 and expected[3] == max(expected[:40])
