"""Exact copies against grouping the same rows in plain Python."""

import hashlib
import os
import random

import pytest

from bazaar.llm.exact_dedup import RadixTrie, copy_groups, drop_copies

SCHEMA = "doc_id long, text string, length int, record string"


def normal(text):
    return (text or "").encode().lower()


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(5)
    texts = ["", None, "Same text", "same TEXT", "same text ", "É", "é", "x" * 300_000,
             "x" * 299_999 + "y", "a", "ab", "abc"]
    return [(i, dice.choice(texts), i % 3, None) for i in range(400)]


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
def test_groups_match_plain_grouping(spark, rows, keep, pick):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(normal(text), []).append(doc_id)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = {tuple(r) for r in copy_groups(docs, keep).collect()}
    assert found == {(i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(text).hexdigest())
                     for text, ids in groups.items() for i in ids}


def test_one_row_of_each_text_stays_with_all_its_columns(spark, rows):
    repeated = rows + rows[:50] + [(None, "only null ids", 1, "r"), (None, "ONLY null ids", 1, "r")]
    kept = drop_copies(spark.createDataFrame(repeated, SCHEMA).repartition(5))
    assert kept.columns == ["doc_id", "text", "length", "record"]
    result = [tuple(r) for r in kept.collect()]
    assert len(result) == len({normal(t) for _, t, *_ in repeated})
    assert set(result) <= set(repeated)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert copy_groups(docs).count() == 0
    assert drop_copies(docs).count() == 0


def test_trie_tells_all_strings_apart():
    dice = random.Random(1)
    keys = [bytes(dice.choice(b"ab") for _ in range(dice.randrange(12))) for _ in range(2000)]
    keys += [os.urandom(0), b"a" * 1000, b"a" * 999 + b"b"]
    trie, seen = RadixTrie(), {}
    for key in keys:
        node = trie.terminal(key)
        assert node.value == seen.get(key)
        node.value = seen[key] = seen.get(key, 0) + 1
