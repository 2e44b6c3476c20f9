"""Removal of long strings found more than once, and of passages that an earlier text has.

Texts are cut into pieces whose equal windows share an anchor. Pieces found
whole in several places are combined first. Where different pieces share an
anchor, they are indexed together, block by block: suffixes are sorted, and
from their Burrows-Wheeler transform common prefixes are derived breadth
first. Intervals of suffixes with a common prefix are extended backwards one
symbol a round, so prefix lengths come out in rising order, and the search
ends at the length that counts as a repeat. Strings are counted in bytes,
passages in words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from motionlake.llm.scratch import written
from motionlake.llm.shared_pieces import covered, list_column, piece_table, repeated_windows, window_table, with_pieces, with_spans
from motionlake.llm.suffix_order import split_groups, unsettled
from motionlake.llm.text_arrays import Texts, byte_symbols, text_slices, word_symbols, words

WIDTH = 400
# Bytes indexed at once, and the number of different pieces under one anchor
# from which its windows are counted by hash instead. Both bound a task's memory.
BLOCK_BYTES = 1_000_000
BLOCK_PIECES = 1_000


def _byte_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return byte_symbols(texts), texts.offsets


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``length`` symbols occur at another position too.

    Returns them in rising order, each with a number that equal strings share.
    ``data`` holds bytes, or other symbols as numbers from 0 on. ``ends`` holds
    where each piece in it ends; strings never cross an end. The transform's
    symbols are the longest strings of up to 8 bytes that divide ``length``, so
    that few rounds reach it. At most 2**21 symbols.
    """
    # A spare place after each piece ends every suffix within its own piece.
    data, ends = np.insert(data, ends, 0), ends + np.arange(len(ends))
    sizes = np.diff(np.r_[-1, ends])
    n = len(data)
    step = next(s for s in (8, 7, 6, 5, 4, 3, 2, 1) if length % s == 0) if data.dtype == np.uint8 else 1
    rounds = length // step
    here = np.arange(n)
    end = np.repeat(ends, sizes)
    # First symbols: strings of `step` bytes. One cut short by its piece's end equals no other.
    half = (step + 1) // 2
    code = np.zeros(n, np.int64)
    for ahead in range(half):
        code = (code << 8) | data[np.minimum(here + ahead, n - 1)]
    rank = split_groups(np.zeros(n, np.int64), code, here, 32)
    rank = split_groups(rank, rank[np.minimum(here + step - half, n - 1)], unsettled(rank))
    short = here + step > end
    rank = split_groups(rank, np.where(short, here + 1, 0), unsettled(rank))
    symbol = rank
    # Suffix order, as deep as the prefixes that count.
    depth = step
    while depth < length and len(open_ := unsettled(rank)):
        rank = split_groups(rank, rank[np.minimum(here + depth, n - 1)], open_)
        depth *= 2
    rank = split_groups(rank, here, unsettled(rank)) if n > 1 else rank
    order = np.empty(n, np.int64)
    order[rank] = here
    symbol = symbol[order]
    # The transform, as a map from each suffix to the one that starts a symbol earlier.
    piece_start = end + 1 - np.repeat(sizes, sizes)
    earlier = order - step
    back = np.where(earlier >= piece_start[order], rank[np.maximum(earlier, 0)], -1)
    # shared[i]: symbols that suffixes i - 1 and i have in common, `rounds` unless found to be fewer.
    shared = np.full(n + 1, rounds, np.int16 if rounds < 2**15 else np.int64)
    new = np.r_[True, symbol[1:] != symbol[:-1]]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], n] - 1
    shared[first], shared[n] = 0, 0
    tag, used = np.full(n + 2, -1, np.int64), 0
    for prefix in range(1, rounds):
        if not len(first):
            break
        size = last - first + 1
        owner = np.repeat(np.arange(len(size)), size)
        member = back[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[owner]]
        owner, member = owner[member >= 0] + used, member[member >= 0]
        used += len(size)
        # Suffixes reached from one interval by one symbol lie side by side: an interval again.
        tag[member + 1] = owner
        begins = (tag[member] != owner) | (symbol[np.maximum(member - 1, 0)] != symbol[member])
        closes = (tag[member + 2] != owner) | (symbol[np.minimum(member + 1, n - 1)] != symbol[member])
        first, last = np.sort(member[begins]), np.sort(member[closes])
        fresh = shared[last + 1] == rounds
        first, last = first[fresh], last[fresh]
        shared[last + 1] = prefix
    alike = shared == rounds
    repeated = np.flatnonzero(alike[:-1] | alike[1:])
    found, same = order[repeated], np.cumsum(~alike[:-1])[repeated]
    rising = np.argsort(found)
    rising = rising[(found + length <= end[found])[rising]]
    return found[rising] - np.searchsorted(ends, found[rising]), same[rising]


def _runs(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive positions of a row as (index of the first, count)."""
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(rows) != 0)]) if len(at) else np.zeros(0, np.int64)
    return first, np.diff(np.r_[first, len(at)])


def repeated_strings(docs: DataFrame, width: int = WIDTH, passages: bool = False) -> DataFrame:
    """Strings of ``width`` bytes that start in more than one place, in any document.

    With ``passages``, strings are of ``width`` words instead, and only those
    count that also start in a document with a smaller ``doc_id``. Returns
    doc_id, start (position of the first byte or word) and windows (how many
    consecutive strings from there). ``docs`` needs a unique ``doc_id`` and a
    ``text``; other columns are ignored. Null and short texts hold no such string.
    """
    gram = max(1, width // 2)
    symbols_of = word_symbols if passages else _byte_symbols
    pieces = written(piece_table(docs, symbols_of, width, gram), "string-pieces")
    common = (
        pieces.groupBy("anchor")
        .agg(F.count("*").alias("places"), (F.min("content") != F.max("content")).alias("differ"))
        .where("places > 1")
        .select("anchor", "differ")
    )
    shared = written(pieces.join(written(common, "shared-anchors"), "anchor"), "shared-strings")
    contents = shared.groupBy("anchor", "content", "differ").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("source")
    )
    contents = written(contents, "piece-contents")
    # All copies count but single ones, or, of passages, those of the first document. Leaving these
    # out by document spreads the copies of one piece over all tasks, however many there are.
    first = contents.where("true" if passages else "copies = 1").select("anchor", "content", "source.doc_id")
    whole = shared.join(first, ["anchor", "content", "doc_id"], "left_anti")
    # One copy of every piece goes to the index, under anchors where pieces differ.
    kinds = contents.where("differ").groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    kinds = written(kinds.where("kinds > 1" if passages else "fewest = 1"), "piece-kinds")
    sources = contents.where("differ").join(kinds, "anchor").select("source.*", "anchor", "kinds")
    sources = written(sources, "string-sources")
    few = _piece_texts(with_pieces(docs, sources.where(f"kinds <= {BLOCK_PIECES}")), width, passages)
    indexed = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index_blocks(width, passages), "doc_id long, start long, windows int")
    many = written(window_table(with_pieces(docs, sources.where(f"kinds > {BLOCK_PIECES}")), symbols_of, width), "string-windows")
    if passages:
        counted = repeated_windows(many, F.min("doc_id").alias("first_doc"), F.col("doc_id") > F.col("first_doc"))
    else:
        counted = repeated_windows(many, F.count("*").alias("places"), F.col("places") > 1)
    return whole.select("doc_id", "start", "windows").unionByName(indexed).unionByName(counted)


def _piece_texts(located: DataFrame, width: int, passages: bool) -> DataFrame:
    """The bytes of each piece, or the 64-bit hashes of its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            row, start, windows, anchor = list_column(batch.column(2), "start", "windows", "anchor")
            for texts in text_slices(batch.column(1)):
                lo, hi = np.searchsorted(row, [texts.first_row, texts.first_row + len(texts)])
                symbols, first = word_symbols(texts) if passages else (texts.data, texts.offsets)
                size, data = symbols.itemsize, symbols.tobytes()
                begin = first[row[lo:hi] - texts.first_row] + start[lo:hi]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[lo:hi], pa.int64()),
                        pa.array(ids[row[lo:hi]], pa.int64()),
                        pa.array(start[lo:hi], pa.int64()),
                        pa.array([data[a:b] for a, b in zip(size * begin, size * (begin + windows[lo:hi] - 1 + width))], pa.binary()),
                    ],
                    names=["anchor", "doc_id", "start", "piece"],
                )

    return located.mapInArrow(cut, "anchor long, doc_id long, start long, piece binary")


def _index_blocks(width: int, passages: bool):
    """Index sorted pieces in blocks that hold all pieces of their anchors."""

    def index(table: pa.Table) -> pa.RecordBatch:
        column = table["piece"].combine_chunks().cast(pa.large_binary())
        texts = next(text_slices(column, 2**62))
        symbols, offsets, docs = texts.data, texts.offsets, table["doc_id"].to_numpy()
        if passages:
            symbols, offsets = np.unique(symbols.view(np.int64), return_inverse=True)[1], offsets // 8
        at, same = repeated_starts(symbols, offsets[1:], width)
        row = np.searchsorted(offsets, at, "right") - 1
        if passages and len(at):
            first_doc = np.full(same.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(first_doc, same, docs[row])
            later = docs[row] > first_doc[same]
            at, row = at[later], row[later]
        first, count = _runs(row, at)
        row, at = row[first], at[first]
        start = table["start"].to_numpy()[row] + at - offsets[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[row]), pa.array(start), pa.array(count, pa.int32())], names=["doc_id", "start", "windows"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        held_bytes = 0
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            size = np.cumsum(np.diff(batch.column(3).offsets.to_numpy() if hasattr(batch.column(3), "offsets") else _offsets(batch.column(3))))
            begin = 0
            for cut in np.flatnonzero(np.r_[not held or held[-1].column(0)[-1].as_py() != anchor[0], anchor[1:] != anchor[:-1]] if len(anchor) else []):
                so_far = held_bytes + (size[cut - 1] if cut else 0) - (size[begin - 1] if begin else 0)
                if so_far >= BLOCK_BYTES:
                    held.append(batch.slice(begin, cut - begin))
                    yield index(pa.Table.from_batches(held))
                    held, held_bytes, begin = [], 0, cut
            if begin < len(anchor):
                held.append(batch.slice(begin))
                held_bytes += size[-1] - (size[begin - 1] if begin else 0)
        if held:
            yield index(pa.Table.from_batches(held))

    return run


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1]


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Take out every byte covered by a string of ``width`` bytes that starts anywhere else too.

    Returns one row per document: doc_id, kept_text (the remaining bytes as
    text, with characters cut in half dropped), n_bytes, n_removed, n_spans
    (runs of removed bytes), kept_sha256 of the remaining bytes, and the other
    columns of ``docs`` in a struct ``others``. A null text counts as empty.
    All copies of a repeated string go, the first too.
    """
    rows = with_spans(docs, repeated_strings(docs, width))
    schema = StructType(
        [StructField("doc_id", LongType()), StructField("kept_text", StringType())]
        + [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
        + [StructField("kept_sha256", StringType()), StructField("others", rows.schema["others"].dataType)]
    )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, windows = list_column(batch.column(2), "start", "windows")
            for texts in text_slices(batch.column(1)):
                lo, hi = np.searchsorted(row, [texts.first_row, texts.first_row + len(texts)])
                removed = covered(texts.offsets, row[lo:hi] - texts.first_row, start[lo:hi], windows[lo:hi], width)
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                edges = texts.offsets[1:-1]
                edges = edges[edges < len(removed)]
                begins[edges] = removed[edges]
                counts, spans = np.r_[0, np.cumsum(removed)][texts.offsets], np.r_[0, np.cumsum(begins)][texts.offsets]
                data, offsets = texts.data[~removed].tobytes(), texts.offsets - counts
                parts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array([x.decode("utf-8", "ignore") for x in parts], pa.string()),
                        *(pa.array(np.diff(x), pa.int64()) for x in (texts.offsets, counts, spans)),
                        pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string()),
                        batch.column(3).slice(texts.first_row, len(texts)),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(take, schema)


PASSAGE_WORDS = 50


def cut_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Take passages of ``width`` words or more out of all documents but the first that has them.

    Returns one row per document: doc_id, kept_text and the other columns of
    ``docs`` in a struct ``others``. Everything from a passage's first word to
    its last goes; all other words, line breaks and white space stay as they
    are. The first document is the one of smallest ``doc_id``; passages that
    repeat only within one document stay. A null text stays null.
    """
    rows = with_spans(docs, repeated_strings(docs, width, passages=True))
    schema = StructType([StructField("doc_id", LongType()), StructField("kept_text", StringType()), StructField("others", rows.schema["others"].dataType)])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, windows = list_column(batch.column(2), "start", "windows")
            missing = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                found = words(texts)
                lo, hi = np.searchsorted(row, [texts.first_row, texts.first_row + len(texts)])
                first, last = found.first[row[lo:hi] - texts.first_row] + start[lo:hi], windows[lo:hi] + width - 2
                depth = np.zeros(len(texts.data) + 1, np.int32)
                np.add.at(depth, found.start[first], 1)
                np.add.at(depth, found.end[first + last], -1)
                removed = np.cumsum(depth[:-1]) > 0
                data, offsets = texts.data[~removed].tobytes(), texts.offsets - np.r_[0, np.cumsum(removed)][texts.offsets]
                parts = [None if none else data[a:b] for a, b, none in zip(offsets[:-1], offsets[1:], missing[texts.first_row :])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array([None if part is None else part.decode("utf-8", "replace") for part in parts], pa.string()),
                        batch.column(3).slice(texts.first_row, len(texts)),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(take, schema)
