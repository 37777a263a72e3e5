"""SimHash fingerprints and components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from bazaar.llm.components import connected_components
from bazaar.llm.simhash import (components, drop_near_duplicates, fingerprint, near_duplicates,
                                near_links, trie_join)


def plain_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, distance=4):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def clustered(dice, centres, copies, flips=5):
    found = set()
    for _ in range(centres):
        centre = dice.getrandbits(64)
        for _ in range(dice.randrange(1, copies)):
            value = centre
            for _ in range(dice.randrange(flips)):
                value ^= 1 << dice.randrange(64)
            found.add(value)
    return sorted(found)


@pytest.mark.parametrize("text", [None, "", "one", "Two words", "a b c d", "A b  c\td e f g a b c d e",
                                  "é " * 1000, " ".join(map(str, range(700)))])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint((text or "").encode().lower()) == plain_fingerprint(text)


@pytest.mark.parametrize("centres, copies", [(1, 400), (60, 12), (500, 2)])
def test_trie_join_connects_what_is_near(centres, copies):
    values = clustered(random.Random(centres), centres, copies)
    roots = trie_join(np.array(values, np.uint64), 0, 4).tolist()
    assert roots == plain_components(values)


@pytest.mark.parametrize("blocks", [5, 6])
def test_links_of_all_prefixes_give_the_components(spark, blocks):
    values = clustered(random.Random(9), 80, 12)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    marked = spark.createDataFrame([(i, v) for i, v in enumerate(signed)], "doc_id long, fingerprint long")
    links = near_links(marked.select("fingerprint"), blocks=blocks)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    groups, expected = {}, {}
    for value, root in zip(signed, plain_components(values)):
        groups.setdefault(roots.get(value, value), set()).add(value)
        expected.setdefault(root, set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))
    found = {r.fingerprint: r.component_id for r in components(marked).collect()}
    assert [found[v] for v in signed] == plain_components(values)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert {r.root for r in connected_components(links).collect()} == {0}


def test_documents(spark):
    dice = random.Random(3)
    base = [str(dice.randrange(1000)) for _ in range(500)]
    edited = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in (10, 200, 400)]
    texts = [" ".join(base), *edited, None, "", "   ", "one", "ONE", "other words stand here now"]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    result = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert result == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, plain_components(prints)))}
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_components(prints)))


def test_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "same text here"), (None, "same text here"), (4, "same text here")], schema)
    assert [r.component_id for r in near_duplicates(docs).collect()] == [4, 4, 4]
    assert [r.doc_id for r in drop_near_duplicates(docs).collect()] == [4]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
