"""Hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest

from bazaar.llm import hard_negatives
from bazaar.llm.hard_negatives import SplitTree, mine

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute(rows, anchors, positives=5, negatives=3):
    good = [(i, [math.floor(256 * x) for x in np.array(v, np.float64)], label) for i, v, label, _ in rows
            if v and label is not None and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, a, mine_ in good:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, b, label in good
                        if i != anchor and len(a) == len(b))
        for p, positive, _ in [x for x in scored if x[2] == mine_][:positives]:
            fits = [x for x in scored if x[2] != mine_ and 50 * -p <= 100 * -x[0] <= 95 * -p]
            out += [(anchor, positive, r + 1, i, -p, -n) for r, (n, i, _) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    dice = np.random.default_rng(2)
    centers = dice.normal(size=(6, 8))
    of = dice.integers(0, 6, 1500)
    vectors = (centers[of] + 0.5 * dice.normal(size=(1500, 8))).astype(np.float32)
    # A third of all rows hold one vector, under two labels.
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), int((of[i] + i % 2) % 6), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [float("inf")] + [1.0] * 7,
           [1.0, 2.0], [2.0, 1.0], [1.5, 1.0], [1e15] * 8]
    return rows + [(1500 + i, v, i % 2, None) for i, v in enumerate(odd)] + [(1600, [1.0] * 8, None, None)]


def test_every_pair_that_a_full_comparison_finds(spark, rows):
    rows = [r for r in rows if r[1] != [1e15] * 8]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mine(vectors, vectors.where("vec_id % 50 = 0 OR vec_id >= 1500"))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute(rows, {i for i, *_ in rows if i % 50 == 0 or i >= 1500})


def test_huge_components_do_no_harm(spark, rows):
    vectors = spark.createDataFrame(rows[-20:], SCHEMA)
    assert mine(vectors, vectors).count() >= 0


@pytest.mark.parametrize("spread", [0.05, 5.0])
def test_subtrees_are_passed_over_without_loss(spread, monkeypatch):
    dice = np.random.default_rng(3)
    vectors = np.floor(100 * (dice.normal(size=(40, 4))[np.repeat(np.arange(40), 250)]
                              + spread * dice.normal(size=(10_000, 4)))).astype(np.int64)
    labels = dice.integers(0, 3, 10_000)
    tree = SplitTree(vectors, labels)
    asked, compared = np.arange(0, 10_000, 500), []
    scores = vectors[asked] @ vectors.T
    best = scores.max(axis=1)
    low, high = (np.stack([best * a // 100, best * b // 100], axis=1) for a, b in ((50, 70), (60, 95)))
    plain = hard_negatives.inner_products
    monkeypatch.setattr(hard_negatives, "inner_products", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    who, window, entry, score = tree.search(vectors[asked], labels[asked], low, high, 4, False)
    assert (scores[who, entry] == score).all()
    for q in range(len(asked)):
        for w in range(2):
            fits = np.flatnonzero((labels != labels[asked[q]]) & (scores[q] >= low[q, w]) & (scores[q] <= high[q, w]))
            expected = fits[np.lexsort((fits, -scores[q, fits]))][:4]
            mine_ = (who == q) & (window == w)
            assert set(entry[mine_]) == set(expected)
    if spread < 1:
        assert sum(compared) < 0.6 * scores.size


def test_empty_table(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert mine(vectors, vectors).count() == 0
