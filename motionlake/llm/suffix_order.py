"""Suffix sorting by doubling, on ranks that are refined until no two are equal."""

from __future__ import annotations

import numpy as np


def split_groups(rank: np.ndarray, by: np.ndarray, where: np.ndarray, by_bits: int = 0) -> np.ndarray:
    """Refine ``rank`` (each group's first place in the sorted order) by a second key.

    Only the places in ``where`` are sorted again; it must hold whole groups.
    """
    n = np.arange(len(where))
    if len(rank) >= 2**21:
        item = where[np.lexsort((by[where], rank[where]))]
        new_group = np.r_[True, rank[item][1:] != rank[item][:-1]]
        new_pair = new_group | np.r_[True, by[item][1:] != by[item][:-1]]
        return _with_places(rank, item, n, new_group, new_pair)
    bits = np.uint64(len(rank).bit_length())
    to_group = bits + np.uint64(by_bits or bits)
    key = (rank[where].astype(np.uint64) << to_group) | (by[where].astype(np.uint64) << bits)
    key |= np.arange(len(where), dtype=np.uint64)
    key.sort()
    item = where[(key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
    pair, group = key >> bits, key >> to_group
    new_pair, new_group = np.r_[True, pair[1:] != pair[:-1]], np.r_[True, group[1:] != group[:-1]]
    return _with_places(rank, item, n, new_group, new_pair)


def _with_places(rank: np.ndarray, item: np.ndarray, n: np.ndarray, new_group: np.ndarray, new_pair: np.ndarray) -> np.ndarray:
    refined = rank.copy()
    refined[item] += np.maximum.accumulate(np.where(new_pair, n, 0)) - np.maximum.accumulate(np.where(new_group, n, 0))
    return refined


def unsettled(rank: np.ndarray) -> np.ndarray:
    """Places whose rank is still shared with another."""
    return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
