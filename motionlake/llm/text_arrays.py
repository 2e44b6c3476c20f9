"""Whole texts of an Arrow batch as numpy arrays: bytes, words and hashes.

Texts are handled in slices of a few megabytes (always whole texts), so a
task's memory follows the slice, or the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

# The white space that separates words: space and the controls 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can order or split rows."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


class RunHash:
    """64-bit hashes of any run ``[start, end)`` of a symbol sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        power, self._inverse = _power_tables(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * power[: len(symbols)], out=self._sums[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` symbols, by its start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n] + np.uint64(width))


class Texts(NamedTuple):
    """Consecutive whole texts: their UTF-8 bytes end to end, and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def as_binary(column: pa.Array) -> pa.Array:
    """UTF-8 bytes of a text column; null counts as empty."""
    return column.cast(pa.large_binary()).fill_null(b"")


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into slices of whole texts of about ``max_bytes``."""
    column = as_binary(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def byte_symbols(texts: Texts) -> np.ndarray:
    return _BYTE_CODES[texts.data]


class Words(NamedTuple):
    """Words (runs without white space) of some texts.

    ``start`` and ``end`` are byte positions, ``hashes`` depend on a word's
    bytes alone, and text i has the words ``first[i]`` to ``first[i + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: Texts) -> Words:
    """Find and hash every word; no word reaches from one text into the next."""
    n = len(texts.data)
    inside = ~SPACE[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, RunHash(byte_symbols(texts)).runs(start, end), np.searchsorted(start, texts.offsets))


def word_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin."""
    found = words(texts)
    return found.hashes, found.first


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as Spark's signed longs."""
    return hashes.view(np.int64)
