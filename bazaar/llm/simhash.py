"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's fingerprint has 64 bits; each is set when it is set in more than half of
the XXH64 hashes (seed 42) of its word shingles. Documents whose fingerprints differ
in at most ``max_distance`` bits are linked, and linked documents form one component.

To find the links, the 64 bits are cut into blocks. Two fingerprints within the
distance agree in all bits of at least ``blocks - max_distance`` blocks, so each choice
of that many blocks gives an order of the bits under which the pair shares a prefix.
The prefixes are subtrees of a binary trie and spread over the cluster. Inside, pairs of
trie nodes are traversed together: their differing bits add up, a pair over the
budget is pruned, and so is a pair whose fingerprints are all known to be connected.
A task passes on one link per fingerprint at most, however dense its subtree is.

Defined cases: a null or empty text has fingerprint zero and is linked like any other;
a text with fewer words than a shingle is one shingle; null ids sort last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.schemas import extended
from bazaar.llm.text import lowered
from bazaar.session import ensure_checkpoint_dir

SEED = 42
BITS = 64
# Fingerprints that a task joins at once, subtrees permitting; node pairs that it expands at
# once; fingerprint pairs of two nodes up to which it compares them without going deeper.
JOINED = 1 << 17
EXPANDED = 1 << 14
LEAF_PAIRS = 256


def fingerprint(text: bytes, words: int = 4) -> int:
    """The SimHash of a text whose A-Z are lower-cased already."""
    found = text.split()
    if not found:
        return 0
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[words - 1:] or [ends[-1] - 1]
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes.

    Eight one-byte counters share a 64-bit word, so up to 255 hashes are added at once.
    """
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255):
        part = np.ascontiguousarray(hashes[at:at + 255].astype("<u8"))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.view(np.uint64).sum(axis=0).view(np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """Each row of ``docs`` as ``record``, with its ``fingerprint`` as a signed long."""
    rows = docs.select(F.struct("*").alias("record"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = lowered(batch.column("record").field("text"))
            values = [fingerprint(data[a:b], words) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("record"), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["record", "fingerprint"])

    return rows.mapInArrow(run, extended(rows.schema, "fingerprint long"))


def _cuts(blocks: int) -> list[tuple[int, int]]:
    """First bit and width of each block."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:])]


def _permuted(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """The values with their blocks of bits laid out anew, the first one on top."""
    out = np.zeros_like(values)
    for first, width in order:
        out = (out << np.uint64(width)) | ((values >> np.uint64(first)) & np.uint64((1 << width) - 1))
    return out


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of each a and b; every member then points at its set's smallest member."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(roots, higher := roots[roots]):
            roots = higher


def _all_pairs(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index of each range [a, b) beside every index of the range [c, d)."""
    width, sizes = d - c, (b - a) * (d - c)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = np.repeat(width, sizes)
    return np.repeat(a, sizes) + place // width, np.repeat(c, sizes) + place % width


def trie_join(values: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """For each of the sorted, distinct values the smallest index that it is connected with.

    Two values are joined if they share their first ``depth`` bits and differ in
    ``budget`` bits at most. A trie node is a range of the sorted values; a pair of
    nodes is its two ranges, the bits read and the differing bits so far. Pairs of
    close nodes come first, so that most pairs of distant ones are connected already.
    """
    n = len(values)
    roots = sets = np.arange(n)
    prefixes = values >> np.uint64(BITS - depth)
    first = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1])[:n])
    end = np.append(first[1:], n)
    stack = [np.stack([first, end, first, end, np.full_like(first, depth), np.zeros_like(first)])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > EXPANDED:
            stack.append(pairs[:, EXPANDED:])
            pairs = pairs[:, :EXPANDED]
        a, b, c, d = pairs[:4]
        connected = (sets[a] == sets[b - 1]) & (sets[c] == sets[d - 1]) & (roots[a] == roots[c])
        pairs = pairs[:, ~connected]
        small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAF_PAIRS
        left, right = _all_pairs(*pairs[:4, small])
        near = np.bitwise_count(values[left] ^ values[right]) <= budget
        roots = _merge(roots, left[near], right[near])
        # Numbers the runs of equal roots: a range within one run is connected.
        sets = np.cumsum(np.append(False, roots[1:] != roots[:-1])[:n])
        a, b, c, d, bit, spent = pairs[:, ~small]
        if not len(a):
            continue
        one = np.uint64(1) << (BITS - 1 - bit).astype(np.uint64)
        above = ~(one | (one - np.uint64(1)))
        middle = np.clip(np.searchsorted(values, values[a] & above | one), a, b)
        centre = np.clip(np.searchsorted(values, values[c] & above | one), c, d)
        other, bit = a != c, bit + 1
        across = np.concatenate([np.stack([a, middle, centre, d, bit, spent + 1]),
                                 np.stack([middle, b, c, centre, bit, spent + 1])[:, other]], axis=1)
        along = np.concatenate([np.stack([a, middle, c, centre, bit, spent]),
                                np.stack([middle, b, centre, d, bit, spent])], axis=1)
        for part in (across, along):
            stack.append(part[:, (part[0] < part[1]) & (part[2] < part[3]) & (part[5] <= budget)])
    return roots


def near_links(fingerprints: DataFrame, max_distance: int = 4, blocks: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within the distance, directly or in steps.

    ``fingerprints`` holds distinct longs in ``fingerprint``. More blocks than the
    least, ``max_distance + 1``, make longer prefixes and thus smaller subtrees, for
    more copies of each fingerprint.
    """
    blocks = blocks or max_distance + 1
    cuts = _cuts(blocks)
    orders = [[*chosen, *(cut for cut in cuts if cut not in chosen)]
              for chosen in combinations(cuts, blocks - max_distance)]
    depths = [sum(width for _, width in order[:blocks - max_distance]) for order in orders]

    def prefix(order: list[tuple[int, int]]) -> Column:
        bits = F.lit(0).cast("long")
        for first, width in order[:blocks - max_distance]:
            block = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)
            bits = F.shiftleft(bits, width).bitwiseOR(block)
        return bits

    keys = [F.struct(F.lit(i).alias("layout"), prefix(order).alias("prefix"))
            for i, order in enumerate(orders)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(layout: int, values: np.ndarray) -> pa.RecordBatch:
            shuffled = _permuted(values, orders[layout])
            rank = np.argsort(shuffled)
            roots = trie_join(shuffled[rank], depths[layout], max_distance)
            linked = roots != np.arange(len(roots))
            values = values[rank].view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(values[linked]), pa.array(values[roots[linked]])], ["a", "b"])

        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64)
                             for c in ("layout", "prefix", "fingerprint")])
            held = np.concatenate([held, rows], axis=1)
            if held.shape[1] >= JOINED:
                whole = (held[:2] != held[:2, -1:]).any(axis=0)
                for layout in np.unique(held[0, whole]):
                    yield links(layout, held[2, whole & (held[0] == layout)].view(np.uint64))
                held = held[:, ~whole]
        for layout in np.unique(held[0]):
            yield links(layout, held[2, held[0] == layout].view(np.uint64))

    return (fingerprints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
            .select("key.*", "fingerprint")
            .repartition("layout", "prefix").sortWithinPartitions("layout", "prefix")
            .mapInArrow(run, "a long, b long"))


def components(marked: DataFrame, max_distance: int = 4) -> DataFrame:
    """``fingerprint``, ``component_id`` (smallest ``doc_id`` reachable) of each fingerprint.

    ``marked`` holds ``fingerprint`` and ``doc_id`` of every document.
    """
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    roots = connected_components(near_links(distinct, max_distance))
    classed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = classed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return classed.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` for every document."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs.select("doc_id", "text"), words).select(
        "record.doc_id", "fingerprint").checkpoint()
    return (marked.join(components(marked, max_distance), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with the smallest-id row of each component, columns unchanged.

    Of rows that share this id one text stays, and of repeated rows one. Components are
    settled on ids, fingerprints and digests alone. The texts are then shuffled once, by
    their digests, so that no task gets all texts of a large component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Together 96 bits that tell one row's id and text from another's.
    keys = {"digest": F.xxhash64("record.doc_id", "record.text"), "check": F.hash("record.doc_id", "record.text")}
    marked = with_fingerprints(docs.select("doc_id", "text"), words).withColumns(keys).select(
        "record.doc_id", "fingerprint", *keys).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *keys)).alias("first")
    kept = (marked.join(components(marked, max_distance), "fingerprint")
            .groupBy("root").agg(first).select(*(f"first.{key}" for key in keys)))
    repeats = Window.partitionBy(*keys).orderBy("digest")
    return (docs.select(F.struct("*").alias("record")).withColumns(keys)
            .join(kept, [*keys], "left_semi")
            .withColumn("place", F.row_number().over(repeats)).where("place = 1")
            .select("record.*"))
