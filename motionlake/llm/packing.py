"""Packing of token pieces into sequences of bounded length.

Bounded-space online best-fit: a fixed number of open sequences, kept in a
bitset by free space. Each piece goes where it leaves the least room; when no
sequence may stay open beside a new one, the fullest closes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from motionlake.llm.token_ids import encoded, tokenizer_file, word_encoder

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 1
OPEN_SEQUENCES = 16_384


class BestFit:
    """Places pieces one by one; sequences are numbered in the order in which they open."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.opened = self.n_open = 0
        self.free_sizes = 0
        self.by_free: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        held = self.by_free[free]
        sequence = held.pop()
        if not held:
            self.free_sizes &= ~(1 << free)
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` (1 to the capacity)."""
        fits = self.free_sizes >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open >= self.open_limit:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            free, sequence = self.capacity, self.opened
            self.opened += 1
        if left := free - length:
            self.by_free.setdefault(left, []).append(sequence)
            self.free_sizes |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


def token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Each text's ids and an end id, cut only where they exceed ``capacity``; ids are given by their CRC-32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1), encode)):
                ids += end
                for piece, begin in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[begin : begin + 4 * capacity]
                    rows.append((doc_id, piece, begin // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_texts(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    vocabulary: str = VOCABULARY,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (its text's ids before
    it), length, ids_crc32, sequence_id and offset (its place there). A null
    text counts as empty and has only the end id. Each task packs its share of
    the pieces, longest first, so only its last few sequences stay part full.
    """
    pieces = token_pieces(docs, tokenizer_file(vocabulary, tokenizer_dir), capacity, end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = BestFit(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = np.array([bins.place(length) for length in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + base), pa.array(places[:, 1])], names=[*batch.schema.names, "sequence_id", "offset"]
            )

    in_order = pieces.repartition("doc_id").sortWithinPartitions(pieces["length"].desc(), "doc_id", "piece")
    return in_order.mapInArrow(pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
