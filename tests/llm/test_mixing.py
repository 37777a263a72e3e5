"""Source targets and what the mix takes, against plain Python."""

import random

import pytest

from bazaar.llm.mixing import mixed_documents, mixture, source_targets

WEIGHTS = (5, 2, 1)


def plain_targets(sizes, share=1.5, repeats=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s])
    names += [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > repeats * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = repeats * sizes[s]
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    dice = random.Random(seed)
    sizes = {dice.choice(["a", "B", "é", "z", "\U0001f600"]) + str(i): dice.choice([0, 3, 50, 4000])
             for i in range(12)} | {None: 70}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows, WEIGHTS, 1.5, 2).collect()}
    assert found == pytest.approx(plain_targets(sizes))


@pytest.fixture(scope="module")
def docs(spark):
    dice = random.Random(2)
    rows = [(i, " ".join(["word"] * dice.randrange(1, 60)), dice.choice(["a", "a", "a", "b", None, "c"]), "x")
            for i in range(600)]
    rows += [(600, None, "a", None), (601, "", "d", None), (None, "one two", "c", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(4)


def test_sources_come_near_their_targets(docs):
    rows = mixture(docs).collect()
    assert len(rows) == docs.count()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        name = source[r.doc_id]
        sizes[name] = sizes.get(name, 0) + r["size"]
        taken[name] = taken.get(name, 0) + r.taken
        target[name] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[name] - target[name]) <= 30 for name in target)
    assert sorted(map(str, rows)) == sorted(map(str, mixture(docs.repartition(3)).collect()))


def test_documents_are_repeated_as_planned(docs):
    planned = {r.doc_id: r.taken for r in mixture(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = {}
    for r in mixed.collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + len((r.text or "").split())
    assert {k: v for k, v in found.items() if v} == {k: v for k, v in planned.items() if v}


def test_plainer_texts_are_preferred(spark):
    rows = [(i, "plain words only here" if i % 2 else "#1 $2 %3 &4", s) for i in range(2000) for s in ["a"]]
    rows += [(i, "more words here now", "b") for i in range(2000, 4000)]
    taken = mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                    weights=(1, 7), share=0.5).where("doc_id < 2000").collect()
    plain, junk = (sum(r.taken for r in taken if r.doc_id % 2 == k) for k in (1, 0))
    assert plain > 3 * junk


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixture(docs).count() == mixed_documents(docs).count() == 0
