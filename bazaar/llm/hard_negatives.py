"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

An anchor's positives are its nearest vectors of the same label. For each, the negatives are
the nearest vectors of other labels whose score lies in a window below the positive's.

Both searches walk through multiway trees. A node deals its vectors to the nearest of
several split points and stores, for every split point and every subtree, the least and the
greatest distance between them. A window of scores is a ring of distances around the anchor. By the
triangle inequality a subtree is passed over as soon as one split point's distances to it miss the
ring; leaves are compared in full, so that the result is exact. The inner product becomes a
distance by one more component that brings all stored vectors to the same length.

Vectors are dealt over shards by hash; equal ones of a label are one entry with its smallest
ids. Each shard builds its tree once and takes the anchors in blocks.

Defined cases: rows with a null label, a null vector, or a null or non-finite component take
no part; vectors of other dimensions than the anchor's are not compared. Ids that occur
more than once are rows of their own, but no row is compared with one of its own id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir

LEAF = 256
SPLITS = 16
# Anchors that pass through a tree together, and vector components in a shard.
BLOCK = 512
SHARD_SIZE = 1 << 23
# Share of a distance that rounding may cost.
SLACK = 1e-6
# Ends of a window that lets every score pass.
FAR = 1 << 61


def exact(vectors: np.ndarray) -> np.ndarray:
    """The vectors as doubles if their inner products stay exact that way, which is much faster."""
    small = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2**52
    return vectors.astype(np.float64) if small else vectors


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of a with all rows of b."""
    if a.dtype != b.dtype:
        a, b = a.astype(np.int64), b.astype(np.int64)
    return (a @ b.T).astype(np.int64)


class SplitTree:
    """A tree over integer vectors, searched by windows of inner products."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self.vectors, self.labels = exact(vectors), labels
        self.squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.length = self.squares.max(initial=0)
        # With this component every stored vector has the squared length ``length``.
        self.lifts = np.sqrt(self.length - self.squares)
        self.root = self._build(np.arange(len(vectors)))

    def _between(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Distances between stored vectors."""
        products = inner_products(self.vectors[some], self.vectors[others])
        return np.sqrt(np.maximum(2 * (self.length - products - np.outer(self.lifts[some], self.lifts[others])), 0))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        # Each further split point is the one farthest from those before it, among a few.
        some = members[np.linspace(0, len(members) - 1, 8 * SPLITS).astype(int)]
        apart, chosen = self._between(some, some), [0]
        for _ in range(SPLITS - 1):
            chosen.append(int(apart[chosen].min(axis=0).argmax()))
        points = some[np.unique(chosen)]
        distances = self._between(points, members)
        nearest = distances.argmin(axis=0)
        # Half of the members at most go to one subtree, so that the tree stays shallow.
        halves = [part for i in range(len(points)) if len(own := np.flatnonzero(nearest == i))
                  for part in np.array_split(own, 1 + (2 * len(own) > len(members)))]
        return (points, np.stack([distances[:, h].min(axis=1) for h in halves]),
                np.stack([distances[:, h].max(axis=1) for h in halves]), [self._build(members[h]) for h in halves])

    def search(self, anchors: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
               same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The k highest scores in each window: anchor, window, entry and score, in no order.

        ``low`` and ``high`` hold each anchor's windows, both ends included; a window without
        scores has its ends in the wrong order. Ties go to the earlier entry.
        """
        anchors, floor = exact(anchors), low.copy()
        squares = (anchors.astype(np.float64) ** 2).sum(axis=1) + self.length
        found = np.empty((4, 0), np.int64)

        def ring(ends: np.ndarray, who: np.ndarray) -> np.ndarray:
            """The distance that belongs to a score."""
            return np.sqrt(np.maximum(squares[who] - 2.0 * ends, 0))

        def meet(members: np.ndarray, who: np.ndarray) -> None:
            nonlocal found
            scores = inner_products(anchors[who], self.vectors[members])
            allowed = (labels[who][:, None] == self.labels[members]) == same_label
            for window in range(low.shape[1]):
                row, column = np.nonzero(allowed & (scores >= floor[who, window][:, None])
                                         & (scores <= high[who, window][:, None]))
                if not len(row):
                    continue
                new = np.stack([who[row], np.full(len(row), window), members[column], scores[row, column]])
                mine = np.isin(found[0], who[row]) & (found[1] == window)
                both = np.concatenate([found[:, mine], new], axis=1)
                both = both[:, np.lexsort((both[2], -both[3], both[0]))]
                place = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
                # From the k-th score on, only a higher one or an earlier entry can enter.
                last = both[:, place == k - 1]
                floor[last[0], window] = last[3]
                found = np.concatenate([found[:, ~mine], both[:, place < k]], axis=1)

        def walk(node, who: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                meet(node, who)
                return
            points, least, greatest, subtrees = node
            away = ring(inner_products(anchors[who], self.vectors[points]).T, who).T[:, None]
            slack = SLACK * np.sqrt(squares[who])
            # How near and how far the anchor's nearest and farthest vector in each subtree may be.
            nearest = np.maximum(least - away, away - greatest).max(axis=2) - slack[:, None]
            farthest = (away + greatest).min(axis=2) + slack[:, None]
            for j in np.argsort(nearest.mean(axis=0)):
                used = floor[who] <= high[who]
                outer = ring(np.where(used, floor[who], FAR).min(axis=1), who)
                inner = ring(np.where(used, high[who], -FAR).max(axis=1), who)
                meets = used.any(axis=1) & (nearest[:, j] <= outer) & (farthest[:, j] >= inner)
                if meets.any():
                    walk(subtrees[j], who[meets])

        if len(self.vectors):
            walk(self.root, np.arange(len(anchors)))
        return tuple(found)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``vector`` and ``size`` of the rows that take part, in whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.size("embedding").alias("size"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
        .where("size > 0"))


def _search(entries: DataFrame, anchors: DataFrame, shards: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``window``, ``ids`` and ``score`` of each shard's k best entries in each window.

    ``anchors`` holds ``low`` and ``high``, lists with the ends of each anchor's windows.
    """
    # Searches within a label have a tree for each; the others one for the whole shard.
    tree = ["shard", "size", *(["label"] if same_label else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        built = ids = now = None
        for batch in batches:
            asks = batch.column("anchor_id").is_valid().to_numpy(zero_copy_only=False)
            keys = np.stack([*(batch.column(c).to_numpy() for c in tree), asks])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(first, last - first)
                if now != (now := tuple(keys[:-1, first])):
                    held, built = [], None
                if not asks[first]:
                    held.append(part)
                    continue
                if held:
                    rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    order = np.argsort(rows.column("first_id").to_numpy(), kind="stable")
                    built = SplitTree(_matrix(rows.column("vector"))[order], rows.column("label").to_numpy()[order])
                    ids, held = rows.column("ids").take(pa.array(order)), []
                for at in range(0, len(part) if built else 0, BLOCK):
                    block = part.slice(at, BLOCK)
                    who, window, entry, score = built.search(
                        _matrix(block.column("vector")), block.column("label").to_numpy(),
                        _matrix(block.column("low")), _matrix(block.column("high")), k, same_label)
                    yield pa.RecordBatch.from_arrays(
                        [block.column("anchor_id").take(pa.array(who)), pa.array(window), ids.take(pa.array(entry)),
                         pa.array(score)], ["anchor_id", "window", "ids", "score"])

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    return (entries.unionByName(anchors.select("*", everywhere), allowMissingColumns=True)
            .repartitionById(shards, F.col("shard"))
            .sortWithinPartitions(*tree, F.col("anchor_id").asc_nulls_first())
            .mapInArrow(run, "anchor_id long, window long, ids array<long>, score long"))


def _ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The first k rows of each group by score, with ``rank``; ties go to the smaller ``vec_id``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, scale: int = 256,
         low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Both tables hold ``vec_id``, ``embedding`` and ``label``. Scores are inner products of the
    vectors times ``scale``, rounded down. A negative's score lies between the two
    percentages of the positive's.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    # An anchor may find itself among its positives, hence one more.
    most = max(positives + 1, negatives)
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    entries = (scaled_vectors(vectors, scale).withColumn("copy", F.row_number().over(copies))
               .where(F.col("copy") <= most).groupBy("label", "size", "vector")
               .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
               .withColumn("first_id", F.col("ids")[0]).checkpoint())
    total = entries.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_SIZE))
    entries = entries.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    asking = (scaled_vectors(anchors, scale).groupBy(F.col("vec_id").alias("anchor_id"))
              .agg(F.min(F.struct("label", "size", "vector")).alias("first")).select("anchor_id", "first.*"))

    unbounded = [F.array(F.lit(-FAR)).alias("low"), F.array(F.lit(FAR)).alias("high")]
    near = (_search(entries, asking.select("*", *unbounded), shards, positives + 1, True)
            .select("anchor_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != anchor_id"))
    near = (_ranked(near, ["anchor_id"], positives)
            .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
            .checkpoint())

    # The least and greatest whole scores in each positive's window; missing positives have an empty one.
    def ends(edge: Callable[[Column], Column], missing: int) -> Column:
        none = F.array_repeat(F.lit(missing).cast("long"), positives - F.size("near"))
        return F.concat(F.transform("near", lambda p: edge(p["score"].cast("double"))), none)

    low = ends(lambda score: F.ceil(score * low_percent / 100), 1)
    high = ends(lambda score: F.floor(score * high_percent / 100), 0)
    found = _search(entries, asking.join(near, "anchor_id").select(
        asking["*"], low.alias("low"), high.alias("high")), shards, negatives, False)
    found = _ranked(found.select("anchor_id", "window", "score", F.explode("ids").alias("vec_id")),
                    ["anchor_id", "window"], negatives)
    positive = near.select("anchor_id", F.posexplode("near").alias("window", "positive"))
    return found.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
