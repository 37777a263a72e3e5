"""Drawing documents that resemble a target corpus by importance weights.

A text's features are its runs of one to n consecutive words, counted in buckets by
checksum. A bucket is worth more the more often the target texts hold it and the less
often all documents do; a document's weight is the mean over its features. With Gumbel
noise added to the weights, taking the highest scores draws documents without replacement
in proportion to their weights' exponentials.

Each text is brought to words with single spaces between them and read once, storing the
running CRC after every word. A CRC is linear over GF(2), so that of any run of words
follows from the two stored ones around it: the earlier one is moved on by the run's
length and cancelled. The time for a feature therefore doesn't depend on its length.

Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z is
lower-cased. Defined cases: a null text has no features and weight 0; repeated rows are
documents of their own; without target texts or documents the counts are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.schemas import extended
from bazaar.llm.text import blocks
from bazaar.session import ensure_checkpoint_dir

BUCKETS = 10_000
# Lower-cases A-Z and makes a space of every byte outside words.
PLAIN = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper()
              else 32 for b in range(256))
# The generator of CRC-32 with its bits reversed, as the usual byte tables have it.
GENERATOR = 0xEDB88320


def _byte_table() -> np.ndarray:
    """What a byte leaves of the running CRC after eight more bits."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(GENERATOR), np.uint32(0))
    return table


def _apply(linear: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, stored as its results for each value of the four bytes."""
    out = linear[0][crc & 0xFF]
    for k in (1, 2, 3):
        out = out ^ linear[k][(crc >> np.uint32(8 * k)) & 0xFF]
    return out


class CrcShifter:
    """Moves CRCs on by a number of zero bytes."""

    def __init__(self) -> None:
        table, values = _byte_table(), np.arange(256, dtype=np.uint32)
        places = [values << np.uint32(8 * k) for k in range(4)]
        # One map for each power of two: the bits of a length say which to apply.
        self.maps = [np.stack([(v >> np.uint32(8)) ^ table[v & 0xFF] for v in places])]

    def __call__(self, crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        crc, bit = crc.copy(), 0
        while (left := lengths >> bit).any():
            if bit == len(self.maps):
                self.maps.append(_apply(self.maps[-1], self.maps[-1]))
            moved = np.flatnonzero(left & 1)
            crc[moved] = _apply(self.maps[bit], crc[moved])
            bit += 1
        return crc


def run_checksums(texts: list[list[bytes]], longest: int, shifter: CrcShifter) -> tuple[np.ndarray, np.ndarray]:
    """Text number and CRC-32 of every run of 1 to ``longest`` words, joined by single spaces."""
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    of, lengths = np.repeat(np.arange(len(texts)), counts), np.fromiter(
        map(len, chain.from_iterable(texts)), np.int64, counts.sum())
    # The running CRC goes on from text to text; each word follows a space.
    spaced = map(b" ".__add__, chain.from_iterable(texts))
    running = np.fromiter(accumulate(spaced, lambda crc, piece: crc32(piece, crc), initial=0), np.uint32, len(of) + 1)
    before = shifter(running[:-1], np.ones(len(of), np.int64)) ^ np.uint32(crc32(b" "))
    ends = np.cumsum(lengths + 1)
    found = []
    for n in range(1, longest + 1):
        first = np.flatnonzero(of[:len(of) - n + 1] == of[n - 1:])
        last = first + n - 1
        size = ends[last] - ends[first] + lengths[first]
        found.append((of[first], running[last + 1] ^ shifter(before[first], size)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _words(data: bytes, offsets: np.ndarray) -> list[list[bytes]]:
    plain, ends = data.translate(PLAIN), offsets.tolist()
    return [plain[a:b].split() for a, b in zip(ends, ends[1:])]


def count_features(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifter, totals = CrcShifter(), np.zeros(BUCKETS, np.int64)
        for _, data, offsets in blocks(batches, "text"):
            _, checksums = run_checksums(_words(data, offsets), longest, shifter)
            totals += np.bincount(checksums % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of its share in the target over that in all documents, floored."""
    s, t = documents.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``docs`` in the column ``record``, with ``n_words``, ``n_features`` and ``weight``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifter = CrcShifter()
        for part, data, offsets in blocks(batches, "text"):
            words = _words(data, offsets)
            texts, checksums = run_checksums(words, longest, shifter)
            features = np.bincount(texts, minlength=len(words))
            worth = np.bincount(texts, gains[checksums % BUCKETS], len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("record"), pa.array([len(w) for w in words], pa.int64()), pa.array(features),
                 pa.array(worth // np.maximum(features, 1))], ["record", "n_words", "n_features", "weight"])

    records = docs.select(F.struct(*docs.columns).alias("record"), "text")
    schema = extended(records.select("record").schema, "n_words long, n_features long, weight long")
    return records.mapInArrow(run, schema)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel variate, floored, that depends on the seed and key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` numbers the drawn ones from the highest score on; ties go to the smaller id.
    Drawn are ``percent`` of the documents with at least ``least_words`` words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(count_features(docs, longest), count_features(target, longest))
    weighted = with_weights(docs.select("doc_id", "text"), gains, longest)
    # Sorted into ranges, so that a row's rank is its place in its range plus the rows of earlier ranges.
    # Finding the ranges takes a pass of its own; it runs over the stored scores, not over the texts.
    able = F.col("n_words") >= least_words
    order = (able.desc(), F.desc("score"), F.col("doc_id").asc_nulls_last())
    scored = (weighted.select("record.doc_id", "n_words", "n_features", "weight")
              .withColumn("score", F.col("weight") + F.coalesce(gumbel_noise(F.col("doc_id"), seed), F.lit(0)))
              .checkpoint().repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint())
    sizes = scored.groupBy("part").agg(F.count_if(able).alias("n")).orderBy("part").collect()
    before = dict(zip((r.part for r in sizes), accumulate((r.n for r in sizes), initial=0)))
    drawn = percent * sum(r.n for r in sizes) // 100
    offsets = docs.sparkSession.createDataFrame(list(before.items()), "part int, earlier long")
    rank = F.col("earlier") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (scored.join(F.broadcast(offsets), "part").withColumn("rank", rank)
            .select("doc_id", "n_features", "weight", "score",
                    F.when(able & (F.col("rank") <= drawn), F.col("rank")).alias("rank")))
