"""Quality rules on how much of a text repeats itself.

Besides plain counts, each text's words are put into suffix order. Where
neighbours in that order share a prefix of ``min_repeat`` words or more, the
prefix is a repeated substring; the longest one at each place is maximal, and
their spans together are the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionlake.llm.suffix_order import split_groups, unsettled
from motionlake.llm.text_arrays import SPACE, RunHash, Texts, Words, byte_symbols, mix, text_slices, words

# A repeated substring has at least this many words.
MIN_REPEAT = 10
# A text fails when more than this share of its words repeats, or its longest repeat is a larger share of them.
# Repeated substrings lie in repeated 3-word windows and cover about twice their length, so that limits have an
# effect only well below half of the words for the share, and below half of that share for the longest.
MAX_SHARE = 0.2
MAX_LONGEST = 0.05

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][first])


def _seen_twice(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _of_text(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + mix(row.astype(np.uint64) + np.uint64(1)))


def repeated_lines(texts: Texts, found: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    start = np.unique(np.r_[texts.offsets[:-1], np.flatnonzero(texts.data == 10) + 1])
    start = start[start < len(texts.data)]
    end = np.r_[start[1:], len(texts.data)]
    ends_line = (texts.data[end - 1] == 10) if len(end) else np.zeros(0, bool)
    end = end - ends_line
    with_word = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[with_word], end[with_word]
    row = np.searchsorted(texts.offsets, start, "right") - 1
    keys = _of_text(RunHash(byte_symbols(texts)).runs(start, end), row)
    _, first = np.unique(keys, return_index=True)
    return np.bincount(row, minlength=len(texts)) - np.bincount(row[first], minlength=len(texts))


def repeated_window_words(found: Words, width: int = 3) -> np.ndarray:
    """Per text, words in a window of ``width`` words that its text has twice or more."""
    n_texts = len(found.first) - 1
    if len(found.hashes) < width:
        return np.zeros(n_texts, np.int64)
    row = found.row
    start = np.flatnonzero(row[: len(row) - width + 1] == row[width - 1 :])
    start = start[_seen_twice(_of_text(RunHash(found.hashes).windows(width)[start], row[start]))]
    inside = np.zeros(len(row), bool)
    for i in range(width):
        inside[start + i] = True
    return _per_text(inside, found.first)


def longest_repeats(found: Words, min_repeat: int = MIN_REPEAT) -> np.ndarray:
    """For every word, the longest prefix of the text from there that the same text has elsewhere.

    Prefixes of fewer than ``min_repeat`` words count as 0. Prefixes may overlap.
    """
    longest = np.zeros(len(found.hashes), np.int64)
    if not len(longest):
        return longest
    row = found.row
    # A spare place after each text ends every suffix within its own text.
    place = np.arange(len(row)) + row
    n = len(row) + len(found.first) - 1
    keys = mix(np.arange(n, dtype=np.uint64))
    keys[place] = _of_text(found.hashes, row)
    order = np.argsort(keys)
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, depth = [rank], 1
    while len(open_ := unsettled(rank)):
        rank = split_groups(rank, rank[np.minimum(np.arange(n) + depth, n - 1)], open_)
        levels.append(rank)
        depth *= 2
    order[rank] = np.arange(n)
    left, right = order[:-1], order[1:]
    shared = np.zeros(n - 1, np.int64)
    near = np.arange(n - 1)
    for size in range(len(levels) - 1, -1, -1):
        a, b = left[near] + shared[near], right[near] + shared[near]
        same = levels[size][np.minimum(a, n - 1)] == levels[size][np.minimum(b, n - 1)]
        shared[near] += same.astype(np.int64) << size
    shared[shared < min_repeat] = 0
    by_place = np.zeros(n, np.int64)
    by_place[order] = np.maximum(np.r_[0, shared], np.r_[shared, 0])
    return by_place[place]


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "repeated_words long, longest_repeat long, kept boolean"
)


def judge_repetition(
    docs: DataFrame, min_repeat: int = MIN_REPEAT, max_share: float = MAX_SHARE, max_longest: float = MAX_LONGEST
) -> DataFrame:
    """Judge every text by its length and by how much it repeats itself.

    Returns one row per document with its counts: words (runs without white
    space; null has none), code points in words, characters of ``#*$%&|<>``,
    lines with a word that equal an earlier line, and words in 3-word windows
    found twice or more. ``base_failed`` marks texts under 50 words or with
    over half of their words in such windows. ``repeated_words`` lie in
    substrings of ``min_repeat`` words or more that the text holds elsewhere
    too. ``kept`` is false for base_failed, for a repeated share over
    ``max_share``, and for a longest repeat over ``max_longest`` of the words.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found = words(texts)
                n_words = np.diff(found.first)
                chars = ~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)
                windows = repeated_window_words(found)
                repeats = longest_repeats(found, min_repeat)
                depth = np.zeros(len(repeats) + 1, np.int64)
                at = np.flatnonzero(repeats)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + repeats[at], -1)
                repeated = _per_text(np.cumsum(depth[:-1]) > 0, found.first)
                longest = np.zeros(len(texts), np.int64)
                np.maximum.at(longest, found.row[at], repeats[at])
                failed = (n_words < 50) | (100 * windows > 50 * n_words)
                kept = ~failed & (repeated <= max_share * n_words) & (longest <= max_longest * n_words)
                counts = (n_words, _per_text(chars, texts.offsets), _per_text(_SYMBOL[texts.data], texts.offsets), repeated_lines(texts, found), windows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        *(pa.array(x, pa.int64()) for x in counts),
                        pa.array(failed),
                        pa.array(repeated, pa.int64()),
                        pa.array(longest, pa.int64()),
                        pa.array(kept),
                    ],
                    names=[x.split()[0] for x in SCHEMA.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(judge, SCHEMA)
