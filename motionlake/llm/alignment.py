"""Edit distance of many pairs of word sequences at once, within a band."""

from __future__ import annotations

import numpy as np

_FAR = np.int32(1 << 28)


def _pad(sequences: list[np.ndarray], before: int, length: int, fill: int) -> np.ndarray:
    out = np.full((len(sequences), length), fill, np.int32)
    for row, sequence in zip(out, sequences):
        row[before : before + len(sequence)] = sequence
    return out


def band_distances(a: list[np.ndarray], b: list[np.ndarray], band: int, limit: np.ndarray | None = None) -> np.ndarray:
    """Cheapest alignment of each pair that stays within ``band`` of the diagonal.

    It is never below the edit distance, and equals it when it is at most ``band``.
    Where it is over the pair's ``limit``, if given, the result may be any number over it.
    """
    n, m = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    rows, width = int(n.max(initial=0)), 2 * band + 1
    left = _pad(a, 0, max(rows, 1), -1)
    right = _pad(b, band, max(rows + width, band + int(m.max(initial=0))), -2)
    column = np.arange(width, dtype=np.int32)
    cost = np.broadcast_to(np.where(column >= band, column - band, _FAR).astype(np.int32), (len(a), width)).copy()
    at = m - n + band
    inside = (at >= 0) & (at < width)
    result = np.full(len(a), _FAR, np.int64)
    result[(n == 0) & inside] = m[(n == 0) & inside]
    ends = {int(i): np.flatnonzero((n == i) & inside) for i in np.unique(n)}
    for i in range(rows):
        # The least cost of a row never falls again.
        if limit is not None and i % 512 == 511 and (cost.min(axis=1) > limit).all():
            break
        step = cost + (right[:, i : i + width] != left[:, i : i + 1])
        np.minimum(step[:, :-1], cost[:, 1:] + 1, out=step[:, :-1])
        cost = np.minimum.accumulate(step - column, axis=1) + column
        if (done := ends.get(i + 1)) is not None:
            result[done] = cost[done, at[done]]
    return result


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share, in whatever order."""
    (in_a, n_a), (in_b, n_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, at_a, at_b = np.intersect1d(in_a, in_b, assume_unique=True, return_indices=True)
    return int(np.minimum(n_a[at_a], n_b[at_b]).sum())


def within(a: list[np.ndarray], b: list[np.ndarray], limit: np.ndarray, most_cells: int = 1_000_000) -> np.ndarray:
    """Which pairs have an edit distance of at most their ``limit``.

    Narrow bands come first: few pairs need a band as wide as their limit.
    Before a wider one, pairs are refused that share too few words: each word
    of the longer text that the other one lacks takes an edit.
    """
    n, m = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
    near, open_, band = np.zeros(len(a), bool), np.flatnonzero(np.abs(n - m) <= limit), 16
    while len(open_):
        open_ = open_[np.argsort(n[open_], kind="stable")]
        begin = 0
        while begin < len(open_):
            end = begin + 1
            while end < len(open_) and (end - begin) * (n[open_[end]] + 2 * band) < most_cells:
                end += 1
            group = open_[begin:end]
            near[group] = band_distances([a[i] for i in group], [b[i] for i in group], band, limit[group]) <= limit[group]
            begin = end
        open_ = open_[~near[open_] & (limit[open_] > band)]
        if band == 16:
            open_ = np.array([i for i in open_ if max(n[i], m[i]) - _shared(a[i], b[i]) <= limit[i]], np.int64)
        band *= 4
    return near
