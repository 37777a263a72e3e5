"""The class model: exact base scores, a gain on held-out texts, total probability one."""

import math
from collections import Counter

import numpy as np
import pytest

from bazaar.llm import class_lm
from bazaar.llm.queries import text_probabilities


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def check_base(rows, texts, held):
    counts = Counter(t for i, text in texts.items() if i not in held for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    for r in rows:
        words = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        expected = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert r.base_score == pytest.approx(expected, rel=1e-9)
    return total


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = text_probabilities(spark, sf0001).collect()
    assert len(rows) == len(texts)
    total = check_base(rows, texts, {r.doc_id for r in rows if r.held_out})
    assert {r.train_tokens for r in rows} == {total}
    for part in (True, False):
        mine = [r for r in rows if r.held_out == part]
        assert sum(r.score for r in mine) > 0.97 * sum(r.base_score for r in mine)


def test_rare_words_meet_their_counts(spark):
    texts = {0: None, 1: "", 2: "a b c d e f g", 3: "A a a B", 4: "new words", 5: "h i j k l m a"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    model = class_lm.train(docs.where("doc_id != 4"), classes=4, slots=4)
    check_base(class_lm.score(docs, model).collect(), texts, {4})


def test_probabilities_of_all_tokens_sum_to_one(spark):
    texts = ["the cat sat", "the dog sat on the cat", "a dog", None] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = class_lm.train(docs, classes=4)
    counts = model.counts.toPandas()
    for before in range(4):
        seen = (10 ** model.steps[before, counts["class"]] * (counts.n + 1)).sum()
        unseen = (10 ** model.steps[before]).sum()
        assert seen + unseen == pytest.approx(1)


def test_rare_words_with_one_ending_learn_their_own_classes(spark):
    # More frequent words than nouns and verbs, which all end alike; some share a slot.
    texts = [f"the n{i % 40}xx will v{i * 7 % 40}xx" for i in range(400)] + [f"f{i % 800}" for i in range(9600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = 8
    model = class_lm.train(docs, classes=classes, slots=1 << 12)
    counts = {r.word: r for r in model.counts.collect()}

    def path(text):
        data = text.encode()
        words, _, _ = class_lm.token_hashes(data, np.array([0, len(data)]), class_lm.WordHasher())
        return [counts[word] for word in words.tolist()]

    nouns, verbs = ({path(f"{letter}{i}xx")[0]["class"] for i in range(40)} for letter in "nv")
    assert not nouns & verbs

    table, size = np.zeros((classes, classes)), np.ones(classes)
    np.add.at(size, [r["class"] for r in counts.values()], [r.n + 1 for r in counts.values()])
    for text in texts:
        of = [0, *(r["class"] for r in path(text))]
        np.add.at(table, (of[:-1], of[1:]), 1)
    follows = (table + class_lm.PRIOR * size / size.sum()) / (table.sum(axis=1, keepdims=True) + class_lm.PRIOR)
    assert model.steps == pytest.approx(np.log10(follows / size))
    for r in class_lm.score(docs.where("doc_id % 50 = 0"), model).collect():
        words = path(texts[r.doc_id])
        of = [0, *(w["class"] for w in words)]
        assert r.score == pytest.approx(model.steps[of[:-1], of[1:]].sum() + sum(math.log10(w.n + 1) for w in words))


def likelihood(bigrams, of, classes):
    member = np.eye(classes)[of]
    table = member.T @ bigrams @ member
    weight = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return weight(table) - weight(table.sum(axis=0)) - weight(table.sum(axis=1))


@pytest.mark.parametrize("seed", range(3))
def test_exchange_ends_where_no_single_move_helps(seed):
    bigrams, classes = np.random.default_rng(seed).integers(0, 40, (15, 15)).astype(float), 4
    of = class_lm.exchange(bigrams, classes, sweeps=100)
    best = likelihood(bigrams, of, classes)
    assert of[0] == 0 and (of[1:] > 0).all()
    for unit in range(1, 15):
        for other in range(1, classes):
            moved = of.copy()
            moved[unit] = other
            assert likelihood(bigrams, moved, classes) <= best + 1e-6


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = class_lm.score(docs, class_lm.train(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
