"""Nearest neighbours by cosine with one vantage-point tree per shard.

Equal vectors are reduced to one entry with its smallest ids, and the entries are dealt
over shards. Each shard builds a tree: a node keeps a vantage point and the median
distance to it, which parts the other vectors into an inner and an outer half. Queries
pass through every shard in blocks. A query first goes down to the leaf that it lies in.
By the triangle inequality another half holds nothing nearer if the query's distance to
it exceeds that of the k-th neighbour so far. ``relaxation`` multiplies the former:
one gives the exact search, more skips further halves and may miss neighbours. Each
shard returns at most k + 1 entries a query, scored anew on the original vectors. If more
entries lie at the last distance, such as one vector at several lengths, all of them are scored first.

Defined cases: vectors that are null, empty or zero or hold null or non-finite
components take no part; vectors of other dimensions than the query's are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a leaf, which are compared with a query as one block.
LEAF = 128
# Queries that pass through a tree together.
BLOCK = 1024
# Distances this close may be equal but for rounding.
ROUNDING = 1e-7


class VantagePointTree:
    """A tree over unit vectors; their chord length is the metric."""

    def __init__(self, units: np.ndarray):
        self.units = units
        self.root = self._build(np.arange(len(units)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        point, rest = members[0], members[1:]
        distances = chords(self.units[point:point + 1], self.units[rest])[0]
        median = np.median(distances)
        inner = distances < median
        if not inner.any():
            inner = np.arange(len(rest)) < len(rest) // 2
        return (point, distances[inner].max(), distances[~inner].min(),
                self._build(rest[inner]), self._build(rest[~inner]))

    def nearest(self, queries: np.ndarray, k: int, relaxation: float) -> np.ndarray:
        """For each unit query the indices of its k nearest entries, -1 where there are fewer."""
        far = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def meet(members: np.ndarray, who: np.ndarray) -> None:
            distances = chords(queries[who], self.units[members])
            nearer = distances.min(axis=1) < far[who, -1]
            who = who[nearer]
            distances = np.concatenate([far[who], distances[nearer]], axis=1)
            ids = np.concatenate([found[who], np.broadcast_to(members, (len(who), len(members)))], axis=1)
            best = np.argpartition(distances, k - 1, axis=1)[:, :k]
            distances = np.take_along_axis(distances, best, axis=1)
            order = np.argsort(distances, axis=1)
            far[who] = np.take_along_axis(distances, order, axis=1)
            found[who] = np.take_along_axis(np.take_along_axis(ids, best, axis=1), order, axis=1)

        home = np.full(len(queries), -1)

        def descend(node, who: np.ndarray) -> None:
            """Give each query a first distance to beat from the leaf that it lies in."""
            if isinstance(node, np.ndarray):
                if len(node) and len(who):
                    home[who] = node[0]
                    meet(node, who)
                return
            point, inner_end, outer_start, inner, outer = node
            distances = chords(queries[who], self.units[point:point + 1])[:, 0]
            inside = distances <= (inner_end + outer_start) / 2
            descend(inner, who[inside])
            descend(outer, who[~inside])

        def sweep(node, who: np.ndarray) -> None:
            """Pass the other halves that may hold something nearer."""
            if isinstance(node, np.ndarray):
                who = who[home[who] != node[0]] if len(node) else who[:0]
                if len(who):
                    meet(node, who)
                return
            point, inner_end, outer_start, inner, outer = node
            meet(np.array([point]), who)
            distances = chords(queries[who], self.units[point:point + 1])[:, 0]
            sweep(inner, who[relaxation * (distances - inner_end) <= far[who, -1]])
            sweep(outer, who[relaxation * (outer_start - distances) <= far[who, -1]])

        everyone = np.arange(len(queries))
        descend(self.root, everyone)
        sweep(self.root, everyone)
        return found


    def within(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Indices of all entries at most so far from one unit query."""
        found = []

        def walk(node) -> None:
            if isinstance(node, np.ndarray):
                found.append(node[chords(query[None], self.units[node])[0] <= radius])
                return
            point, inner_end, outer_start, inner, outer = node
            distance = chords(query[None], self.units[point:point + 1])[0, 0]
            if distance <= radius:
                found.append(np.array([point]))
            if distance - inner_end <= radius:
                walk(inner)
            if outer_start - distance <= radius:
                walk(outer)

        walk(self.root)
        return np.concatenate(found)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of a with the same row of b."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all unit vectors a from all unit vectors b."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and ``size`` of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(finite & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", "embedding", F.size("embedding").alias("size")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, relaxation: float = 1.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's k nearest other vectors.

    Both tables hold ``vec_id`` and ``embedding``. Scores are cosines of the original
    vectors in double precision; ties go to the smaller id.
    """
    shards = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = Window.partitionBy("size", "embedding").orderBy("vec_id")
    entries = (usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
               .groupBy("size", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
               .withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")))
    asked = (usable(queries).withColumnRenamed("vec_id", "query_id")
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tree = group = None

        def search(part: pa.RecordBatch) -> pa.RecordBatch:
            asking = _matrix(part.column("embedding"))
            units = _units(asking)
            found = tree.nearest(units, k + 2, relaxation)
            nearer, last = (np.sqrt(np.maximum(0, 2 - 2 * (units * tree.units[column]).sum(axis=1)))
                            for column in (found[:, -2], found[:, -1]))
            for tied in np.flatnonzero((found[:, -1] >= 0) & (last - nearer < ROUNDING)):
                near = tree.within(units[tied], last[tied] + ROUNDING)
                scores = cosines(np.broadcast_to(asking[tied], (len(near), asking.shape[1])), vectors_[near])
                found[tied, :-1] = near[np.lexsort((first_ids[near], -scores))[:k + 1]]
            row, place = np.nonzero(found[:, :-1] >= 0)
            entry = found[row, place]
            scores = cosines(asking[row], vectors_[entry])
            return pa.RecordBatch.from_arrays(
                [part.column("query_id").take(pa.array(row)), ids.take(pa.array(entry)), pa.array(scores)],
                ["query_id", "ids", "score"])

        vectors_ = ids = first_ids = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "size")])
            is_query = batch.column("query_id").is_valid().to_numpy(zero_copy_only=False)
            marks = np.concatenate([keys, is_query[None]])
            cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
                part, now = batch.slice(first, last - first), tuple(keys[:, first])
                if now != group:
                    held, tree, group = [], None, now
                if not is_query[first]:
                    held.append(part)
                    continue
                if held and tree is None:
                    vectors_ = np.concatenate([_matrix(x.column("embedding")) for x in held])
                    ids = pa.chunked_array([x.column("ids") for x in held]).combine_chunks()
                    first_ids = pc.list_element(ids, 0).to_numpy()
                    tree = VantagePointTree(_units(vectors_))
                if tree is not None:
                    for at in range(0, len(part), BLOCK):
                        yield search(part.slice(at, BLOCK))

    found = (entries.unionByName(asked, allowMissingColumns=True)
             .repartitionById(shards, F.col("shard"))
             .sortWithinPartitions("shard", "size", F.col("query_id").asc_nulls_first())
             .mapInArrow(run, "query_id long, ids array<long>, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", "score", F.explode("ids").alias("vec_id"))
            .where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
