"""Text statistics against a plain recomputation, and rules on held-out rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm.quality_rules import DecisionList, learn, with_statistics

SCHEMA = "doc_id long, text string, words string, n_lines int"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute(text):
    text = text or ""
    words, seen, places = re.findall(r"[^\x20\x09-\x0D]+", text), {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for found in seen.values():
        if len(found) > 1:
            places |= {i + k for i in found for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(places))


@pytest.fixture(scope="module")
def texts():
    dice = np.random.default_rng(6)
    parts = ["a", "b", "Ünï", "日本", "<p>", "$5", "\n", "\n\n", "\x0b", "\x85", " ", "x\r\n", "a b c d e", "\x00"]
    texts = [" ".join(dice.choice(parts, size=dice.integers(0, 50))) for _ in range(500)]
    return texts + [None, "", " ", "\n \n", "a b c d e", "a b c d e a b c d e", "w " * 6, "same line here\n" * 3000,
                    " ".join(map(str, range(100_000)))]


def test_statistics(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r.doc_id: tuple(r[c] for c in COUNTS) for r in with_statistics(docs).collect()}
    assert found == {i: brute(t) for i, t in enumerate(texts)}


def test_no_python_runs_in_tasks(spark, texts):
    docs = spark.createDataFrame([(1, "a", "x", 1)], SCHEMA)
    plan = with_statistics(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_learned_rules_hold_on_other_rows(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    statistics = with_statistics(docs.join(labels, "doc_id", "left_semi")).checkpoint()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rules = learn(statistics, labels.where(~held_out))
    assert 1 <= len(rules.rules) <= 12
    found = {(r.quality, r.bad): r["count"] for r in statistics.join(labels.where(held_out), "doc_id").groupBy(
        "quality", rules.first_match().isNotNull().alias("bad")).count().collect()}
    assert found[0, True] >= 0.9 * (found[0, True] + found.get((0, False), 0))
    assert found.get((1, True), 0) <= 0.01 * found[1, False]


def test_a_rule_is_the_threshold_between_the_kinds(spark):
    rows = [(i, "word " * 30 + ("| " * 10 if i % 4 == 0 else "") + str(i), "x", 1) for i in range(400)]
    statistics = with_statistics(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    # Copies, other labels and unlabelled documents change nothing.
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] * 2 + [(1, None), (5, 7), (None, 0)],
                                   "doc_id long, quality int")
    rules = learn(statistics, labels)
    bad = {r.doc_id for r in statistics.where(rules.first_match().isNotNull()).collect()}
    assert len(rules.rules) == 1 and bad == set(range(0, 400, 4))


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)], [(1, 0), (2, 0)]])
def test_labels_of_one_kind_teach_nothing(spark, marks):
    statistics = with_statistics(spark.createDataFrame([(1, "a", None, 1), (2, None, None, None)], SCHEMA))
    rules = learn(statistics, spark.createDataFrame(marks, "doc_id long, quality int"))
    assert rules == DecisionList(())
    assert statistics.where(rules.first_match().isNotNull()).count() == 0


def test_empty_table(spark):
    statistics = with_statistics(spark.createDataFrame([], SCHEMA))
    assert learn(statistics, spark.createDataFrame([], "doc_id long, quality int")).rules == ()
