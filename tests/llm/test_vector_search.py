"""Vector search against brute force."""

import numpy as np
import pytest

from bazaar.llm.queries import VECTOR_RELAXATION
from bazaar.llm.vector_search import VantagePointTree, chords, cosines, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute(rows, queries, k):
    good = [(i, np.array(v, np.float64)) for i, v, _ in rows
            if v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, a in good:
        if q in queries:
            scores = [(-float((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())), i)
                      for i, b in good if i != q and len(a) == len(b)]
            out[q] = sorted((round(s, 12), i) for s, i in scores)[:k]
    return out


@pytest.fixture(scope="module")
def rows():
    dice = np.random.default_rng(4)
    vectors = dice.normal(size=(3000, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] + [1.0] * 15,
           [1.0, 2.0], [2.0, 1.0]]
    return rows + [(3000 + i, v, "x") for i, v in enumerate(odd)]


def test_exact_search(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0 or vec_id >= 3000"), k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], round(-r.score, 12), r.vec_id))
    queries = {i for i, *_ in rows if i % 50 == 0 or i >= 3000}
    assert {q: [(s, i) for _, s, i in sorted(v)] for q, v in found.items()} == brute(rows, queries, 5)


def test_relaxed_search_recalls_most(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = brute(rows, {i for i in range(0, 3000, 50)}, 5)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(
        vectors, vectors.where("vec_id % 50 = 0"), k=5, relaxation=1.2).collect()}
    hits = [(q, i) in found for q, best in expected.items() for _, i in best]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("spread", [None, 0.1, 1.0])
def test_large_shards_keep_their_recall(spread):
    dice = np.random.default_rng(1)
    units = dice.normal(size=(5000, 64))
    if spread:
        units = dice.normal(size=(100, 64))[dice.integers(0, 100, 5000)] + spread * units
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    queries = units[::25]
    nearest = np.argsort(chords(queries, units), axis=1)[:, 1:6]
    found = VantagePointTree(units).nearest(queries, 6, VECTOR_RELAXATION)
    assert np.mean([np.isin(best, mine).mean() for best, mine in zip(nearest, found)]) >= 0.9


def test_empty_table(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(vectors, vectors).count() == 0


def test_one_vector_at_many_lengths(spark):
    """Scores differ in their last bits at most; the highest come first, whatever the shard's order."""
    dice = np.random.default_rng(7)
    vectors = np.concatenate([np.outer(dice.permutation(1000) + 1, dice.integers(-9, 9, 8)),
                              dice.integers(-9, 9, (500, 8))]).astype(np.float64)
    vectors = vectors[(vectors != 0).any(axis=1)][dice.permutation(len(vectors))]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q, best in found.items():
        a = np.broadcast_to(vectors[q], vectors.shape)
        scores = cosines(a, vectors)
        order = np.lexsort((np.arange(len(vectors)), -scores))
        assert best == order[order != q][:5].tolist()
    assert len(found) == 30
