"""The languages of a document and their proportions, by expectation-maximisation.

Each language is a distribution over hashed byte trigrams of words, learned from
labelled texts. A document is a mixture: each of its words comes from one of its
languages, with the likelihood of the word's trigrams. For a set of languages, EM finds
the proportions that make the document likeliest. The set grows by the language with
the largest proportion left, as long as the log-likelihood rises by more than a penalty
that grows with the logarithm of the number of words.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; a label
is any non-null string; without labelled texts every document is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.schemas import extended
from bazaar.llm.text import IS_SPACE, blocks, mixed

UNKNOWN = "und"
BUCKETS = 1 << 15
# Trigrams count as seen this often before any is counted.
PRIOR = 0.5
# A language joins a document's set if it adds this much log-likelihood times log(words).
PENALTY = 3.0
ROUNDS = 12
# Bytes times languages that are looked up at once, and that a block of texts holds.
CELLS = 1 << 20
BLOCK_CELLS = 8 << 20
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def trigram_buckets(data: bytes) -> np.ndarray:
    """The bucket of the three bytes around each byte; white space of any kind is one byte."""
    letters = np.zeros(len(data) + 2, np.uint64)
    letters[1:-1] = np.frombuffer(data, np.uint8)
    letters[1:-1][IS_SPACE[letters[1:-1].astype(np.uint8)]] = 0
    return (mixed((letters[:-2] << np.uint64(16)) | (letters[1:-1] << np.uint64(8)) | letters[2:])
            & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets, one column per language."""

    languages: list[str]
    table: np.ndarray

    def word_likelihoods(self, words: list[bytes]) -> np.ndarray:
        """The log-likelihood of each word in each language."""
        data = b" ".join([b"", *words, b""])
        # Where the white space behind each word stands.
        spaces = np.cumsum([len(word) + 1 for word in words])
        logs = np.zeros((len(words), len(self.languages)))
        step = max(1, CELLS // len(self.languages))
        for start in range(1, len(data) - 1, step):
            end = min(start + step, len(data) - 1)
            found = self.table[trigram_buckets(data[start - 1:end + 1])[1:-1]]
            first, last = np.searchsorted(spaces, [start, end])
            found[spaces[first:last] - start] = 0
            heads = np.append(start, spaces[first:last] + 1)
            heads = heads[heads < end] - start
            logs[first:first + len(heads)] += np.add.reduceat(found, heads, axis=0)
        return logs

    def mixtures(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``proportions`` of texts, none of which may be without words.

        Memory is needed for the different words of a text only, however often they are repeated.
        """
        numbers: dict[bytes, int] = {}
        words, times, first = [], [], [0]
        for text in texts:
            found = Counter(text.split())
            words += [numbers.setdefault(word, len(numbers)) for word in found]
            times += found.values()
            first.append(len(words))
        return self.proportions(self.word_likelihoods(list(numbers))[words], np.array(times), np.array(first))

    def proportions(self, logs: np.ndarray, times: np.ndarray,
                    first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions of the languages in each text, and which of them are in its set.

        ``logs`` holds the log-likelihoods of each text's different words, ``times`` how often
        each occurs in it, ``first`` the number of rows before each text.
        """
        rows, counts = np.diff(first), np.add.reduceat(times, first[:-1])
        top = logs.max(axis=1, keepdims=True)
        likelihood = np.exp(logs - top)

        def fit(words: np.ndarray, often: np.ndarray, sizes: np.ndarray, allowed: np.ndarray):
            heads = np.cumsum(sizes) - sizes
            total = np.add.reduceat(often, heads)[:, None]
            shares = allowed / allowed.sum(axis=1, keepdims=True)
            for _ in range(ROUNDS):
                joint = np.repeat(shares, sizes, axis=0)
                joint *= words
                joint *= (often / np.maximum(joint.sum(axis=1), 1e-300))[:, None]
                shares = np.add.reduceat(joint, heads, axis=0) / total
            joint = np.repeat(shares, sizes, axis=0)
            joint *= words
            return shares, np.add.reduceat(often * np.log(np.maximum(joint.sum(axis=1), 1e-300)), heads)

        every = np.ones((len(counts), len(self.languages)))
        full, _ = fit(likelihood, times, rows, every)
        order = np.argsort(-full, axis=1, kind="stable")
        chosen = np.zeros_like(every)
        np.put_along_axis(chosen, order[:, :1], 1, axis=1)
        shares = chosen.copy()
        alone = np.take_along_axis(logs - top, np.repeat(order[:, :1], rows, axis=0), axis=1)[:, 0]
        score = np.add.reduceat(times * alone, first[:-1])
        growing = np.arange(len(counts))
        for size in range(1, len(self.languages)):
            growing = growing[full[growing, order[growing, size]] > 0.5 / counts[growing]]
            if not len(growing):
                break
            wider = chosen[growing]
            np.put_along_axis(wider, order[growing, size:size + 1], 1, axis=1)
            mine = np.zeros(len(counts), bool)
            mine[growing] = True
            used = np.repeat(mine, rows)
            found, likelier = fit(likelihood[used], times[used], rows[growing], wider)
            better = likelier - score[growing] > PENALTY * np.log(counts[growing] + 1)
            growing = growing[better]
            chosen[growing], shares[growing], score[growing] = wider[better], found[better], likelier[better]
        return shares, chosen > 0


def train(labelled: DataFrame, texts_per_language: int = 2000, parts: int = 8) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang``; at most about so many texts of each language are used.

    The bound holds for the number of texts that are counted, chosen by a hash of the
    text; copies of a text count once, however many there are, also for the share of a
    language's texts that is used. What reaches the driver is at most one count per language and bucket.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = {r.lang: r.texts for r in
             labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    languages = sorted(sizes)
    part = F.create_map(*(F.lit(x) for lang in languages
                          for x in (lang, min(1.0, texts_per_language / sizes[lang]))))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows, data, offsets in blocks(batches, "text"):
            for lang, a, b in zip(rows.column("lang").to_pylist(), offsets[:-1], offsets[1:]):
                if lang not in totals:
                    totals[lang] = np.zeros(BUCKETS)
                totals[lang] += np.bincount(trigram_buckets(data[a:b]), minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                ["lang", "bucket", "n"])

    sample = labelled.where(place < part[F.col("lang")]).distinct().repartition(parts, F.xxhash64("text"))
    found = (sample.mapInArrow(count, "lang string, bucket long, n double")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    table = np.full((BUCKETS, len(languages)), PRIOR)
    column = found["lang"].to_pandas().map({lang: i for i, lang in enumerate(languages)})
    table[found["bucket"].to_numpy(), column.to_numpy(int)] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``docs`` as ``record``, with ``lang_pred``, its proportion as ``score``, and
    the ``languages`` of the document."""
    rows = docs.select(F.struct("*").alias("record"), F.col("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in blocks(batches, "text", BLOCK_CELLS // max(8, len(model.languages))):
            lettered = np.array([
                bool(ASCII_LETTER.search(data, a, b)) or any(map(str.isalpha, data[a:b].decode()))
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            lettered &= len(model.languages) > 0
            names, scores = np.full(len(lettered), UNKNOWN, object), np.zeros(len(lettered))
            sets: list[list[str]] = [[] for _ in names]
            if lettered.any():
                shares, chosen = model.mixtures(
                    [data[offsets[i]:offsets[i + 1]] for i in np.flatnonzero(lettered)])
                best = shares.argmax(axis=1)
                names[lettered] = np.array(model.languages, object)[best]
                scores[lettered] = np.clip(shares.max(axis=1), 0, 1)
                for i, row in zip(np.flatnonzero(lettered), chosen):
                    sets[i] = [model.languages[j] for j in np.flatnonzero(row)]
            yield pa.RecordBatch.from_arrays(
                [part.column("record"), pa.array(names, pa.string()), pa.array(scores),
                 pa.array(sets, pa.list_(pa.string()))], ["record", "lang_pred", "score", "languages"])

    return rows.mapInArrow(predict, extended(
        rows.select("record").schema, "lang_pred string, score double, languages array<string>"))


def drop_unknown(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language can't be told, columns unchanged.

    If the model knows no language, all rows with a letter stay.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return with_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select("record.*")
