"""Exact de-duplication of documents with compressed radix tries.

Texts are equal when they are identical after lower-casing A-Z; a null text is
empty. Each task first elects one owner among the equal texts it has read, so a
text repeated in a third of all rows leaves every task once. The owners are then
partitioned by text length and content hash and sorted by both, so that all candidates
for equality follow each other. Each task inserts the full byte strings that it holds into
one compressed trie, whose terminal nodes store the owners, and passes these on before it
reads further. Spark's sort spills what does not fit in memory.

Defined cases: the owner is the row with the largest (or smallest) id, null ids last;
of rows that repeat an id and a text, any one may be the owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.schemas import extended
from bazaar.llm.text import lowered

# A task holds about so many bytes of text before it passes its owners on.
WINDOW_BYTES = 32 << 20


class Node:
    """A trie node: the bytes on the way to it, its children by first byte, its value."""

    __slots__ = ("edge", "children", "value")

    def __init__(self, edge: bytes, value=None):
        self.edge, self.children, self.value = edge, {}, value


def _common(edge: bytes, key: bytes, at: int) -> int:
    """Length of the common prefix of ``edge`` and ``key[at:]``, by halving."""
    low, high = 0, min(len(edge), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[low:middle] == key[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """A compressed radix trie from byte strings to values."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def terminal(self, key: bytes) -> Node:
        """The node of ``key``, made if there is none; a new node has the value None."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                return child
            if not key.startswith(child.edge, at):
                shared = _common(child.edge, key, at)
                upper = Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                upper.children[child.edge[0]] = child
                node.children[key[at]] = child = upper
            at += len(child.edge)
            node = child
        return node


def _electing(sorted_input: bool, keep_largest: bool):
    """A task that reduces equal texts to their owners.

    Unsorted input is resolved window by window. Sorted input is resolved up to the
    last (length, hash) of each batch, whose owners wait for the next batch.
    """
    def better(new, old) -> bool:
        if new is None or old is None:
            return old is None and new is not None
        return new > old if keep_largest else new < old

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        trie, owners, size = RadixTrie(), [], 0

        def release(rows: list[list]) -> Iterator[pa.RecordBatch]:
            for number, found in groupby(sorted(rows, key=itemgetter(0, 1)), itemgetter(0)):
                found = list(found)
                batch = held[number].take(pa.array([row[1] for row in found], pa.int64()))
                copies = pa.array([row[2] for row in found], pa.int64())
                yield batch.set_column(batch.schema.get_field_index("group_size"), "group_size", copies)

        def insert(batch: pa.RecordBatch) -> list[int]:
            """Put a batch's texts into the trie; gives the length and hash of the last one."""
            number = len(held)
            held.append(batch)
            data, offsets = lowered(batch.column("record").field("text"))
            ids = batch.column("record").field("doc_id").to_pylist()
            for i, (*key, copies) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("length", "content_hash", "group_size")))):
                node = trie.terminal(data[offsets[i]:offsets[i + 1]])
                if node.value is None:
                    node.value = [number, i, copies, ids[i], key]
                    owners.append(node.value)
                else:
                    node.value[2] += copies
                    if better(ids[i], node.value[3]):
                        node.value[0], node.value[1], node.value[3] = number, i, ids[i]
            return key

        for batch in batches:
            if not batch.num_rows:
                continue
            last = insert(batch)
            size += batch.nbytes
            if sorted_input or size > WINDOW_BYTES:
                going_on = last if sorted_input else None
                yield from release([row for row in owners if row[4] != going_on])
                waiting = list(release([row for row in owners if row[4] == going_on]))
                held, trie, owners, size = [], RadixTrie(), [], 0
                for rest in waiting:
                    insert(rest)
        yield from release(owners)

    return run


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add length, content hash and SHA-256 digest of each record's normalised text."""
    for batch in batches:
        data, offsets = lowered(batch.column("record").field("text"))
        digests = [hashlib.sha256(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        short = np.frombuffer(b"".join(d.digest()[:8] for d in digests), np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("record"), pa.array(np.diff(offsets)), pa.array(short),
             pa.array([d.hexdigest() for d in digests], pa.string()),
             pa.array(np.ones(batch.num_rows, np.int64))],
            ["record", "length", "content_hash", "text_sha256", "group_size"])


def owners_of_texts(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per distinct text: its owner's whole row as ``record``, ``text_sha256``, ``group_size``.

    ``keep`` names the id that owns a text, ``smallest`` or ``largest``. ``docs`` needs
    ``doc_id`` and ``text``; other columns of any name travel inside ``record``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    rows = docs.select(F.struct("*").alias("record"))
    schema = extended(rows.schema, "length long, content_hash long, text_sha256 string, "
                                   "group_size long")
    local = _electing(sorted_input=False, keep_largest=keep == "largest")
    final = _electing(sorted_input=True, keep_largest=keep == "largest")
    return (rows.mapInArrow(lambda batches: local(_hashed(batches)), schema)
            .repartition("length", "content_hash")
            .sortWithinPartitions("length", "content_hash")
            .mapInArrow(final, schema)
            .select("record", "text_sha256", "group_size"))


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each distinct text, columns unchanged."""
    return owners_of_texts(docs, keep).select("record.*")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = lowered(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.array([hashlib.sha256(data[a:b]).hexdigest()
                       for a, b in zip(offsets[:-1], offsets[1:])], pa.string())],
            ["doc_id", "text_sha256"])


def copy_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: the id that owns its text, the size of its group, whether it stays.

    The texts meet as bytes in the tries only; documents then find their owner by digest.
    """
    texts = docs.select("doc_id", "text")
    owners = owners_of_texts(texts, keep).select(
        "text_sha256", F.col("record.doc_id").alias("keep_id"), "group_size")
    schema = extended(docs.select("doc_id").schema, "text_sha256 string")
    return (texts.mapInArrow(_digests, schema).join(owners, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
