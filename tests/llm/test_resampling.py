"""Importance resampling against a plain recomputation."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from bazaar.llm.resampling import BUCKETS, CrcShifter, resample, run_checksums

SCHEMA = "doc_id long, text string, rank string"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [crc32(b" ".join(words[i:i + n])) % BUCKETS
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(docs, target, longest=1, least=20, percent=10):
    s, t = (Counter(f for text in texts for f in features(text, longest)[1])
            for texts in ([text for _, text, _ in docs], target))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS))))
             for b in range(BUCKETS)]
    rows = []
    for i, text, _ in docs:
        n, found = features(text, longest)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-score, i) for i, n, *_, score in rows if n >= least)
    rank = {i: r + 1 for r, (_, i) in enumerate(able[:percent * len(able) // 100])}
    return sorted((i, f, w, score, rank.get(i)) for i, _, f, w, score in rows)


@pytest.fixture(scope="module")
def docs():
    dice = np.random.default_rng(5)
    words = ["Der", "die", "ÄPFEL", "naïve", "x1", "the", "THE", "of", "日本", "don't", "a-b", "Z" * 300, "É", "[", "\x00"]
    texts = [" \n,".join(dice.choice(words, size=dice.integers(0, 60))) for _ in range(400)]
    # A third of the documents are one text, and one is very long.
    texts[::3] = [texts[0]] * len(texts[::3])
    texts += [None, "", " \t", "word " * 300_000, "?!"]
    return [(i, text, "x") for i, text in enumerate(texts)]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks(spark, docs, longest):
    target = ["the naïve x1", "of the DER", None]
    found = resample(spark.createDataFrame(docs, SCHEMA).repartition(7),
                     spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == brute(docs, target, longest)


def test_a_run_of_words_has_the_checksum_of_its_text():
    texts = [[], [b"a", b"bcd" * 500, b"e", b"\xc3\xa9"], [], [b"one"], [b"x", b"y"]]
    of, found = run_checksums(texts, 4, CrcShifter())
    expected = [(t, crc32(b" ".join(words[i:i + n]))) for n in range(1, 5) for t, words in enumerate(texts)
                for i in range(len(words) - n + 1)]
    assert list(zip(of.tolist(), found.tolist())) == expected


def test_repeated_rows_are_documents_of_their_own(spark):
    rows = [(1, "a b c d", "x")] * 6 + [(None, "a b", None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    ranks = [r["rank"] for r in resample(docs, docs, percent=50, least_words=1).collect()]
    assert len(ranks) == 8 and sorted(r for r in ranks if r) == [1, 2, 3, 4]


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b", None)], SCHEMA)
    assert resample(none, some).count() == 0
    assert resample(some, none).first().n_features == 2
