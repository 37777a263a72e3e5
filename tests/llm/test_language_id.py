"""Language prediction: held-out accuracy, mixtures and odd texts."""

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import language_id
from bazaar.llm.language_id import (BUCKETS, PENALTY, ROUNDS, LanguageModel, drop_unknown, train, trigram_buckets,
                                    with_languages)
from bazaar.llm.queries import document_languages


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return train(docs.where("doc_id % 5 != 0"))


def test_held_out_accuracy(spark, sf001, docs):
    found = document_languages(spark, sf001)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(rows) == docs.count()
    assert rows.score.between(0, 1).all()
    held = rows[rows.held_out]
    assert len(held) > 100
    assert (held.lang == held.lang_pred).mean() > 0.97


def test_mixture_gives_both_languages_and_their_proportions(spark, docs, model):
    words = {r.lang: r.text.split()[:400] for r in
             docs.where("doc_id % 5 = 0 and n_chars > 4000 and lang in ('de', 'fr')").collect()}
    text = " ".join(words["de"][:300] + words["fr"][:100])
    row = with_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert (row.lang_pred, row.languages) == ("de", ["de", "fr"])
    assert row.score == pytest.approx(0.75, abs=0.07)


def test_odd_texts(spark, model):
    texts = [None, "", "123 !? 45", " \n", "a", "日本語", "the and of " * 100_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] * 2 + [(None, "the and", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = with_languages(docs, model).select("record.*", "lang_pred", F.col("`score`").alias("s")).toPandas()
    assert ((found.lang_pred == "und") == found.doc_id.isin([0, 1, 2, 3])).all()
    assert (found.s[found.lang_pred == "und"] == 0).all()
    kept = drop_unknown(docs, model)
    assert kept.columns == docs.columns and kept.count() == 7


def test_no_labels_and_no_rows(spark, model):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert with_languages(docs, train(docs)).first().lang_pred == "und"
    assert with_languages(docs.limit(0), model).count() == 0


def test_copies_do_not_crowd_out_other_texts(spark):
    copies = spark.range(30_000).selectExpr("'de' lang", "'immer derselbe Satz' text")
    texts = [("de", f"der Hund und die Katze {i}") for i in range(15)] + [("en", "the dog and the cat")]
    model = train(copies.union(spark.createDataFrame(texts, "lang string, text string")), texts_per_language=20)
    docs = spark.createDataFrame([("der Hund und die Katze",), ("the dog and the cat",)], "text string")
    assert [r.lang_pred for r in with_languages(docs, model).collect()] == ["de", "en"]
    assert np.ptp(model.table, axis=0).min() > 1


def plain_fit(words, allowed):
    """Proportions of the allowed languages and the log-likelihood, word by word."""
    shares = {k: 1 / len(allowed) for k in allowed}
    for _ in range(ROUNDS):
        sums = dict.fromkeys(allowed, 0.0)
        for word in words:
            total = sum(shares[k] * word[k] for k in allowed)
            for k in allowed:
                sums[k] += shares[k] * word[k] / total
        shares = {k: sums[k] / len(words) for k in allowed}
    return shares, sum(math.log(sum(shares[k] * word[k] for k in allowed)) for word in words)


def plain_mixture(words, languages):
    full, _ = plain_fit(words, range(languages))
    order = sorted(full, key=lambda k: -full[k])
    shares, score = plain_fit(words, order[:1])
    for size in range(2, languages + 1):
        wider, likelier = plain_fit(words, order[:size])
        if full[order[size - 1]] <= 0.5 / len(words) or likelier - score <= PENALTY * math.log(len(words) + 1):
            break
        shares, score = wider, likelier
    return [shares.get(k, 0) for k in range(languages)]


def test_mixtures_match_a_plain_word_by_word_computation():
    dice = random.Random(6)
    table = np.log(np.random.default_rng(0).dirichlet(np.full(BUCKETS, 0.3), 4).T + 1e-6)
    model = LanguageModel(["a", "b", "c", "d"], table)
    vocabulary = ["".join(dice.choices("abcdeé", k=dice.randrange(1, 9))).encode() for _ in range(60)]
    texts = [dice.choices(vocabulary[:dice.choice([5, 60])], k=dice.choice([1, 2, 30, 200])) for _ in range(25)]
    shares, chosen = model.mixtures([b" \n".join(words) for words in texts])
    sizes = set()
    for words, found, used in zip(texts, shares, chosen):
        logs = [table[trigram_buckets(b" " + word + b" ")[1:-1]].sum(axis=0) for word in words]
        expected = plain_mixture([np.exp(log - log.max()).tolist() for log in logs], 4)
        assert found == pytest.approx(expected, abs=1e-6)
        assert (found[~used] == 0).all()
        sizes.add(int(used.sum()))
    assert len(sizes) > 1


def test_words_are_summed_alike_in_any_number_of_steps(monkeypatch):
    model = LanguageModel(["a", "b"], np.random.default_rng(1).random((BUCKETS, 2)))
    words = [b"a", b"bc", b"x" * 50, "é".encode(), b"last"]
    whole = model.word_likelihoods(words)
    for cells in (2, 6, 14, 100):
        monkeypatch.setattr(language_id, "CELLS", cells)
        assert model.word_likelihoods(words) == pytest.approx(whole)


def test_memory_for_many_languages_and_a_very_long_text():
    """Twenty million bytes and a hundred languages take less than 600 MB."""
    model = LanguageModel([str(i) for i in range(100)], np.random.default_rng(1).random((BUCKETS, 100)))
    text = b" ".join(b"word%d" % (i * i % 50_021) for i in range(2_000_000))
    assert len(text) > 19_000_000
    tracemalloc.start()
    try:
        model.mixtures([text])
        assert tracemalloc.get_traced_memory()[1] < 600e6
    finally:
        tracemalloc.stop()
