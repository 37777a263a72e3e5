"""Scoring texts for toxicity with sparse logistic regression.

A text's features are its words and their stems, pairs of neighbouring words and pairs with
one word between them, hashed into buckets; a bucket counts once a text. FTRL-proximal learning
gives each bucket a rate of its own, and its L1 term keeps most weights at exactly zero,
so that the model is small enough to go to every task. Words are runs of ASCII letters,
digits and bytes beyond ASCII, with A-Z lower-cased.

Defined cases: a null or empty text gets the score of a text without features;
without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.schemas import extended
from bazaar.llm.text import WordHasher, blocks, mixed, word_spans

BUCKETS = 1 << 18
# Bytes at the beginning of a word that its inflected forms share.
STEM = 4
LETTERS = np.zeros(256, bool)
LETTERS[128:] = True
LETTERS[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = True


def features(data: bytes, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The text number and bucket of each word, stem, word pair and skipping pair."""
    starts, ends, first = word_spans(data, offsets, LETTERS)
    words = hasher(data, starts, ends)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    stems = mixed(~hasher(data, starts, np.minimum(starts + STEM, ends)))
    rows, found = [texts, texts], [words, stems]
    for gap in (1, 2):
        together = texts[gap:] == texts[:-gap]
        rows.append(texts[gap:][together])
        found.append(mixed(words[:-gap][together] * np.uint64(2 * gap + 1) + words[gap:][together]))
    return np.concatenate(rows), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """A bias and the weights of all buckets."""

    bias: float
    weights: np.ndarray

    def scores(self, data: bytes, offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
        texts, buckets = features(data, offsets, hasher)
        used = self.weights[buckets] != 0
        once = np.unique(texts[used] * BUCKETS + buckets[used])
        sums = np.bincount(once // BUCKETS, self.weights[once % BUCKETS], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(self.bias + sums, -30, 30)))


class Ftrl:
    """Follow-the-regularised-leader for one logistic output over binary features."""

    def __init__(self, rate: float, l1: float, l2: float):
        self.rate, self.l1, self.l2 = rate, l1, l2
        # The last coordinate is the bias.
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        l1 = np.where(at == BUCKETS, 0, self.l1)
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, buckets: np.ndarray, label: int) -> None:
        """Take one text's label into account; no bucket may come twice."""
        at = np.append(buckets, BUCKETS)
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        before = self.n[at]
        self.n[at] = before + slope * slope
        self.z[at] += slope - (np.sqrt(self.n[at]) - np.sqrt(before)) / self.rate * weights


def train(docs: DataFrame, labels: DataFrame, rows: int = 10_000, passes: int = 3, rate: float = 1.0,
          l1: float = 3.0, l2: float = 0.0) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` of ``labels`` with the same ``doc_id``.

    At most ``rows`` labelled documents are used, chosen by a hash of the id. Learning
    goes through them one after the other, ``passes`` times, so they meet in one task.
    """
    place = F.xxhash64("doc_id")
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "toxic").orderBy(place, "doc_id").limit(rows))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, hasher, known = Ftrl(rate, l1, l2), WordHasher(), []
        for part, data, offsets in blocks(batches, "text"):
            texts, buckets = features(data, offsets, hasher)
            order = np.argsort(texts, kind="stable")
            cuts = np.searchsorted(texts[order], np.arange(1, len(part)))
            known += zip((np.unique(x).astype(np.int32) for x in np.split(buckets[order], cuts)),
                         part.column("toxic").to_pylist())
        for found, label in known * passes:
            learner.learn(found, label)
        weights = learner.weights(np.arange(BUCKETS + 1))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .repartition(1).sortWithinPartitions(place, "doc_id").select("text", "toxic")
             .mapInArrow(learn, "bucket long, weight double").toArrow())
    weights = np.zeros(BUCKETS + 1)
    weights[found["bucket"].to_numpy()] = found["weight"].to_numpy()
    return ToxicityModel(float(weights[-1]), weights[:-1])


def with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row of ``docs`` as ``record``, with its toxicity ``score`` from 0 to 1."""
    rows = docs.select(F.struct("*").alias("record"), F.col("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part, data, offsets in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("record"), pa.array(model.scores(data, offsets, hasher))], ["record", "score"])

    return rows.mapInArrow(run, extended(rows.select("record").schema, "score double"))
