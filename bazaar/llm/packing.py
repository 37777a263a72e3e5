"""Packing documents into token sequences of one length with a steady mix of sources.

Documents are tokenized once and stored, then dealt over shards. A shard keeps one
queue per source and serves them by deficit round-robin: in each round a source is
credited its proportion of a sequence, and sends documents while its credit lasts. Short
documents are sent whole; a longer one is cut where the credit ends, and its rest stays
at the head of the queue, so that it leaves room for the other sources in every sequence.
Credits left over are carried to the next sequence, and those a shard can't settle to
the shards after it. Pieces follow each other without gaps, so each sequence but the last
of a shard is full; what is left at the end of a shard fills shorter sequences whose
lengths are powers of two.

Defined cases: a null or empty text is its end token alone, a null source is a source
of its own, and rows that repeat an id are packed each by itself.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tokens import encoder, id_type
from bazaar.session import ensure_checkpoint_dir, new_run_dir

# Sequences' worth of tokens that wait in a shard's queues before it starts to serve them.
LOOKAHEAD = 1024
# Documents up to this part of a sequence are sent whole; of a longer one, a source sends at least so
# large a part of a sequence at once.
WHOLE = 1 / 4
LEAST = 1 / 16
PIECES = ("doc_id long, source string, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, tokens binary")


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int, shards: int,
              words_apart: bool) -> DataFrame:
    """``doc_id``, ``source``, packed ``ids`` with the end token, their number, and a shard in turn."""
    dtype = id_type(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer_json, dtype), np.array([end_id], dtype).tobytes()
        encode = ids_of.of_words if words_apart else ids_of.whole
        place = TaskContext.get().partitionId()
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = [encode(text or "") + end for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(ids, pa.binary()),
                     pa.array([len(x) // int(dtype[-1]) for x in ids], pa.int64()),
                     pa.array((np.arange(len(ids)) + place) % shards, pa.int32())],
                    ["doc_id", "source", "ids", "doc_tokens", "shard"])
                place += len(ids)
        ids_of.end_task()

    return docs.select("doc_id", "source", "text").mapInArrow(
        run, "doc_id long, source string, ids binary, doc_tokens long, shard int")


def source_credits(stored: DataFrame, proportions: Mapping[str, float] | None) -> DataFrame:
    """For each shard and source in it: the source's proportion, and the tokens it is still owed
    from the shards before."""
    loads = stored.groupBy("shard", "source").agg(F.sum("doc_tokens").alias("tokens")).checkpoint()
    shards = loads.groupBy("shard").agg(F.sum("tokens").alias("all")).select(
        "shard", (F.sum("all").over(Window.orderBy("shard")) - F.col("all")).alias("before"))
    natural = F.sum("tokens").over(Window.partitionBy("source")) / F.lit(
        loads.agg(F.sum("tokens")).first()[0] or 1)
    if proportions:
        given = F.create_map(*(F.lit(x) for pair in proportions.items() for x in pair))
        natural = F.coalesce(given[F.coalesce("source", F.lit(""))].cast("double"), natural)
    earlier = F.sum("tokens").over(Window.partitionBy("source").orderBy("shard")) - F.col("tokens")
    return (loads.withColumn("proportion", natural).withColumn("earlier", earlier).join(shards, "shard")
            .select("shard", "source", "proportion",
                    (F.col("proportion") * F.col("before") - F.col("earlier")).alias("owed")))


class Shard:
    """The queues of one shard and the sequence that it fills."""

    def __init__(self, number: int, length: int):
        self.base, self.length = number << 32, length
        self.credit: dict[str | None, list[float]] = {}
        self.queues: dict[str | None, deque] = {}
        self.turns: list[tuple[int, int, int, str | None]] = []
        self.waiting = self.sequence = self.filled = 0
        self.open: list[list] = []
        self.done: list[tuple] = []

    def join(self, source: str | None, proportion: float, owed: float) -> None:
        """Open a source's queue; ``credit`` holds its pay per round and what it has sent."""
        self.credit[source] = [max(proportion, 1e-12) * self.length, -owed, len(self.credit)]
        self.queues[source] = deque()

    def _wait(self, source: str | None) -> None:
        """Note the round in which the source's credit covers its next document, or enough of a long one."""
        pay, sent, order = self.credit[source]
        _, ids, start = self.queues[source][0]
        size = len(ids) - start
        if len(ids) > self.length * WHOLE:
            size = min(size, max(1, int(self.length * LEAST)))
        heapq.heappush(self.turns, (max(0, math.ceil((sent + size) / pay)), order, size, source))

    def add(self, source: str | None, doc_id: int | None, ids: np.ndarray) -> None:
        self.queues[source].append((doc_id, ids, 0))
        self.waiting += len(ids)
        if len(self.queues[source]) == 1:
            self._wait(source)

    def serve(self, until: int) -> None:
        """Send what the credits cover, the earliest round first, until so few tokens wait."""
        while self.turns and self.waiting > until:
            turn, _, size, source = heapq.heappop(self.turns)
            pay, sent, _ = self.credit[source]
            doc_id, ids, start = self.queues[source].popleft()
            end = min(len(ids), start + max(size, int(turn * pay - sent)))
            if end < len(ids):
                self.queues[source].appendleft((doc_id, ids, end))
            self.credit[source][1] += end - start
            self.waiting -= end - start
            if self.queues[source]:
                self._wait(source)
            self._lay(doc_id, source, ids, start, end)

    def _lay(self, doc_id: int | None, source: str | None, ids: np.ndarray, start: int, end: int) -> None:
        """Put a document's tokens from ``start`` to ``end`` behind those laid before."""
        while start < end:
            stop = min(end, start + self.length - self.filled)
            if self.open and self.open[-1][2] is ids:
                self.open[-1][4] = stop
            else:
                self.open.append([doc_id, source, ids, start, stop])
            self.filled += stop - start
            start = stop
            if self.filled == self.length:
                self._close(self.length)

    def _close(self, length: int) -> None:
        """Number the first ``length`` tokens that were laid as one sequence."""
        offset, rest = 0, []
        for doc_id, source, ids, start, end in self.open:
            stop = min(end, start + length - offset)
            if start < stop:
                self.done.append((doc_id, source, start, stop - start, len(ids), self.base + self.sequence,
                                  offset, ids[start:stop].astype("<u4").tobytes()))
            if stop < end:
                rest.append([doc_id, source, ids, stop, end])
            offset += stop - start
        self.open, self.filled = rest, self.filled - length
        self.sequence += 1

    def finish(self) -> None:
        """Send everything, then fill sequences of the largest power of two left."""
        self.serve(0)
        while self.filled:
            self._close(1 << (self.filled.bit_length() - 1))


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096,
         proportions: Mapping[str, float] | None = None, words_apart: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts and how long it is, its place in its
    sequence, and its ``tokens`` as little-endian 32-bit ids.

    ``proportions`` gives sources their part of each sequence; others, and all by
    default, have their part of all tokens. ``words_apart`` tells that the tokenizer
    encodes each word alone as it does within a text, which saves most of the work.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dtype, path = id_type(tokenizer_json), new_run_dir(spark, "tokens")
    tokenized(docs, tokenizer_json, end_id, shards, words_apart).write.parquet(path)
    stored = spark.read.parquet(path)
    credits = source_credits(stored, proportions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def release(shard: Shard) -> pa.RecordBatch:
            rows, shard.done = shard.done, []
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()))],
                ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

        shard, number = None, None
        for batch in batches:
            for at, source, proportion, owed, doc_id, ids in zip(
                    *(batch.column(c).to_pylist() for c in
                      ("shard", "source", "proportion", "owed", "doc_id", "ids"))):
                if at != number:
                    if shard:
                        shard.finish()
                        yield release(shard)
                    shard, number = Shard(at, length), at
                if ids is None:
                    shard.join(source, proportion, owed)
                    continue
                shard.add(source, doc_id, np.frombuffer(ids, dtype))
                if shard.waiting > 2 * LOOKAHEAD * length:
                    shard.serve(LOOKAHEAD * length)
                    if shard.done:
                        yield release(shard)
        if shard:
            shard.finish()
            yield release(shard)

    rows = stored.drop("doc_tokens").withColumn("order", F.xxhash64("doc_id", "ids"))
    return (credits.unionByName(rows, allowMissingColumns=True)
            .repartitionById(shards, F.col("shard"))
            .sortWithinPartitions("shard", F.col("order").asc_nulls_first(), "source")
            .mapInArrow(run, PIECES))
