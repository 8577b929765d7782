"""Texts of Arrow batches as NumPy arrays: words, word hashes and bounded slices.

Words are maximal runs of bytes other than space and U+0009 to U+000D. These separators are
ASCII, so cutting UTF-8 bytes cuts whole characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTables:
    """Powers of the hash base and of its inverse, kept for texts of one slice."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_BASE_INVERSE, 1 << 16)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > 2 * SLICE_BYTES:
            return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        if n > len(cls.up):
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(_BASE_INVERSE, 2 * n)
        return cls.up, cls.down


def _cuts(column: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of about 2 MB of text, of one row at least."""
    total, start = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if total and total + size > SLICE_BYTES:
            yield start, i - start
            total, start = 0, i
        total += size
    if start < len(column):
        yield start, len(column) - start


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in pieces of bounded text, so that memory stays bounded."""
    for batch in batches:
        for cut in _cuts(batch.column(column)):
            yield batch.slice(*cut)


def array_slices(column: pa.Array) -> Iterator[pa.Array]:
    """A string column in pieces of bounded text."""
    for cut in _cuts(column):
        yield column.slice(*cut)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of several texts: ``start`` and ``end`` byte offsets, and ``first``, the index of
    each text's first word (with one closing entry)."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~_SEPARATOR[self.data]
        begins = self.offsets[:-1][self.offsets[:-1] < n]
        start = inside[1:-1] & ~inside[:-2]
        start[begins] = inside[1:-1][begins]
        end = inside[1:-1] & ~inside[2:]
        last = begins[begins > 0] - 1
        end[last] = inside[1:-1][last]
        self.start, self.end = np.flatnonzero(start), np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word; ``lower`` lower-cases A-Z first."""
        up, down = _PowerTables.of(len(self.data) + 1)
        values = _BYTE_VALUES[_LOWER[self.data] if lower else self.data]
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes; order matters."""
    n = max(0, len(words) - width + 1)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + words[k : k + n])
    return out
