"""Bytes, words and hashes of whole Arrow text columns, computed with numpy.

A word is a longest run of bytes other than ASCII white space; only the letters
A-Z are lower-cased, so other scripts keep their bytes. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\t\n\x0b\x0c\r "

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True

# Base of the polynomial word hash (odd, so that it has an inverse modulo 2**64).
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def lowered(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The column's texts in one lower-cased byte string, and where each begins and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2]
    data = bytes(memoryview(data)[offsets[0]:offsets[-1]]).lower() if data else b""
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text, one row at least.

    Gives each run with its lower-cased bytes and offsets, so that the arrays made
    from it stay small however many or long the texts of a batch are.
    """
    for batch in batches:
        data, offsets = lowered(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = max(last, first + 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def word_spans(data: bytes, offsets: np.ndarray,
               letters: np.ndarray = ~IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and the number of words before each text (one more at the end).

    ``letters`` tells for each byte value whether it belongs to words.
    """
    inside = np.empty(len(data) + 1, bool)
    inside[:-1] = letters[np.frombuffer(data, np.uint8)]
    inside[-1] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    ends = inside[:-1] & (~inside[1:] | begins[1:])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


class WordHasher:
    """64-bit hashes of byte ranges: differences of one running polynomial sum."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(n, _BASE, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            self.inverses = np.multiply.accumulate(steps)

    def __call__(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1))
                  * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; different values stay different."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))
