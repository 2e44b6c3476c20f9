"""Removal of long passages that an earlier document already holds.

The words of the corpus form a de Bruijn graph: every window of ``width``
words is an edge, and consecutive windows of a text are consecutive edges.
Windows that share an anchor are kept as one piece. Where all texts with an
anchor carry the same piece, the path does not branch and stays one row,
joined to the document it comes from first. Where texts part, the pieces are
opened into single edges, which are traced to their first document one by one.
The source coordinates (document, word position) of all edges with an earlier
document are then merged into the spans to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.scratch import written
from motionlake.llm.shared_pieces import covered, list_column, piece_table, repeated_windows, window_table, with_pieces, with_spans
from motionlake.llm.text_arrays import Texts, Words, text_slices, word_symbols, words

WIDTH = 50
GRAM = 20


def repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Windows of ``width`` words that also start in a document with a smaller ``doc_id``.

    Returns doc_id, start (word position) and windows (how many consecutive
    windows from there). ``docs`` needs a unique ``doc_id`` and a ``text``;
    other columns are ignored. Null and short texts have no windows.
    """
    gram = max(1, min(GRAM, width // 2))
    pieces = written(piece_table(docs, word_symbols, width, gram), "passage-pieces")
    shared = (
        pieces.groupBy("anchor")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), (F.min("content") != F.max("content")).alias("branches"))
        .where("first_doc < last_doc")
        .select("anchor", "branches")
    )
    shared = written(pieces.join(written(shared, "shared-anchors"), "anchor"), "shared-passages")
    paths = shared.groupBy("anchor", "content").agg(F.min("doc_id").alias("source"))
    traced = shared.join(written(paths, "paths"), ["anchor", "content"])
    copied = traced.where("doc_id > source").select("doc_id", "start", "windows")
    edges = written(window_table(with_pieces(docs, traced.where("branches AND doc_id = source")), word_symbols, width), "passage-edges")
    opened = repeated_windows(edges, F.min("doc_id").alias("source"), F.col("source") < F.col("doc_id"))
    return copied.unionByName(opened)


def kept_text(texts: Texts, found: Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words joined by one space, as bytes end to end with their offsets."""
    kept = np.flatnonzero(~removed)
    row = np.searchsorted(found.first, kept, "right") - 1
    joins = np.r_[row[1:] == row[:-1], False] if len(kept) else np.zeros(0, bool)
    depth = np.zeros(len(texts.data) + 2, np.int32)
    np.add.at(depth, found.start[kept], 1)
    np.add.at(depth, found.end[kept] + joins, -1)
    taken = np.flatnonzero(np.cumsum(depth[:-2]))
    data = texts.data[taken].copy()
    lengths = found.end[kept] - found.start[kept] + joins
    data[np.cumsum(lengths)[joins] - 1] = 32
    return data, np.searchsorted(taken, texts.offsets)


SUMMARY_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, with_text: bool = True) -> DataFrame:
    """Take every passage of ``width`` words or more out of all documents but the first that has it.

    Returns one row per document: doc_id, n_words, n_removed, kept_sha256 and
    kept_text (the kept words joined by one space; null unless ``with_text``).
    Words are runs without white space; a null text has none. Windows are
    judged on the texts as they come, so all copies of a passage but the first
    go even where they overlap other passages.
    """

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, windows = list_column(batch.column(2), "start", "windows")
            for texts in text_slices(batch.column(1)):
                found = words(texts)
                lo, hi = np.searchsorted(row, [texts.first_row, texts.first_row + len(texts)])
                removed = covered(found.first, row[lo:hi] - texts.first_row, start[lo:hi], windows[lo:hi], width)
                data, offsets = kept_text(texts, found, removed)
                data = data.tobytes()
                parts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                counts = np.r_[0, np.cumsum(removed)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array(np.diff(found.first), pa.int64()),
                        pa.array(np.diff(counts[found.first]), pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string()),
                        pa.array(parts if with_text else [None] * len(parts), pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    return with_spans(docs.select("doc_id", "text"), repeated_passages(docs, width)).mapInArrow(take, SUMMARY_SCHEMA)
