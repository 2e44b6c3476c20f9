"""Pieces of texts that may recur elsewhere, cut where equal content is cut alike.

A window is ``width`` consecutive symbols (bytes or words). Each window
chooses as its anchor the run of ``gram`` symbols with the smallest hash, and
consecutive windows with the same anchor form a piece. Equal windows choose
equal anchors wherever they stand, so every pair of equal windows meets under
one anchor key, while the tables hold one row for many windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.llm.scratch import written
from motionlake.llm.text_arrays import RunHash, Texts, signed, text_slices

PIECE_SCHEMA = "doc_id long, start long, windows int, anchor long, content long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def cut_pieces(symbols: np.ndarray, first: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of several texts into pieces.

    ``first`` holds where each text begins in ``symbols``, and the end.
    Returns row, start within the row, number of windows, anchor and content
    hashes of every piece. Texts shorter than a window have none.
    """
    n = len(symbols) - width + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int64, np.int64))
    runs = RunHash(symbols)
    grams = runs.windows(gram)
    bits = np.uint64(len(grams).bit_length())
    at = _sliding_min(((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64), width - gram + 1)
    at = (at & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.zeros(n + 1, np.int32)
    begins, ends = first[:-1], first[1:] - width + 1
    long_enough = ends > begins
    np.add.at(whole, begins[long_enough], 1)
    np.add.at(whole, ends[long_enough], -1)
    whole = np.cumsum(whole[:-1]) > 0
    at[~whole] = -1
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    counts = np.diff(np.r_[starts, n])
    keep = at[starts] >= 0
    starts, counts = starts[keep], counts[keep]
    row = np.searchsorted(first, starts, "right") - 1
    content = runs.runs(starts, starts + counts - 1 + width)
    return row, starts - first[row], counts.astype(np.int32), signed(grams[at[starts]]), signed(content)


def piece_table(docs: DataFrame, symbols_of: Callable[[Texts], tuple[np.ndarray, np.ndarray]], width: int, gram: int) -> DataFrame:
    """One row per piece of every text: where it lies, its anchor and its content."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                row, *rest = cut_pieces(*symbols_of(texts), width, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[texts.first_row + row], pa.int64()), *map(pa.array, rest)],
                    names=["doc_id", "start", "windows", "anchor", "content"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def with_pieces(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each text that has some of ``pieces``, with their (start, windows, anchor)."""
    by_doc = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("pieces"))
    return docs.select("doc_id", "text").join(by_doc.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "pieces")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document's id, text and repeated windows (start, windows), and its other columns as one."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeated_windows"))
    rows = docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"))
    return rows.join(by_doc.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "repeated_windows", "others")


def list_column(column: pa.Array, *fields: str) -> tuple[np.ndarray, ...]:
    """An array-of-structs column as the row of every element and its fields."""
    counts = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    counts = np.where(column.is_null().to_numpy(zero_copy_only=False), 0, counts)
    flat = column.flatten()
    return (np.repeat(np.arange(len(column)), counts), *(flat.field(name).to_numpy(zero_copy_only=False) for name in fields))


def covered(first: np.ndarray, row: np.ndarray, start: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Which symbols of some texts lie in the given windows."""
    depth = np.zeros(first[-1] + 1, np.int32)
    begin = first[row] + start
    np.add.at(depth, begin, 1)
    np.add.at(depth, begin + windows - 1 + width, -1)
    return np.cumsum(depth[:-1]) > 0


WINDOW_SCHEMA = "doc_id long, start long, anchor long, window long"


def window_table(located: DataFrame, symbols_of: Callable[[Texts], tuple[np.ndarray, np.ndarray]], width: int) -> DataFrame:
    """One row per window of the given pieces, with a hash of its content."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            row, start, windows, anchor = list_column(batch.column(2), "start", "windows", "anchor")
            for texts in text_slices(batch.column(1)):
                symbols, first = symbols_of(texts)
                lo, hi = np.searchsorted(row, [texts.first_row, texts.first_row + len(texts)])
                n = windows[lo:hi].astype(np.int64)
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(start[lo:hi], n) + step
                begin = np.repeat(first[row[lo:hi] - texts.first_row], n) + at
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids[row[lo:hi]], n), pa.int64()),
                        pa.array(at, pa.int64()),
                        pa.array(np.repeat(anchor[lo:hi], n), pa.int64()),
                        pa.array(signed(RunHash(symbols).runs(begin, begin + width))),
                    ],
                    names=["doc_id", "start", "anchor", "window"],
                )

    return located.mapInArrow(expand, WINDOW_SCHEMA)


def repeated_windows(windows: DataFrame, summary: Column, condition: Column) -> DataFrame:
    """Windows whose content, over all places where it occurs, meets ``condition``."""
    groups = windows.groupBy("anchor", "window").agg(F.count("*").alias("_places"), summary).where("_places > 1").drop("_places")
    return windows.join(written(groups, "repeated-windows"), ["anchor", "window"]).where(condition).select("doc_id", "start", F.lit(1).alias("windows"))
