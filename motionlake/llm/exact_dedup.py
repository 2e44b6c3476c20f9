"""Exact de-duplication by Grace hashing.

Rows are gathered in an open-addressing table that compares complete texts.
When the table's memory is used up, texts it does not know yet are split by
hash into spill files, and each file is handled the same way by further bits,
until its texts fit. Every input split is reduced first, so that however many
copies a text has, at most one per split is shuffled to the task that settles
its group.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.scratch import written
from motionlake.llm.text_arrays import as_binary

TABLE_BYTES = 64 << 20
FAN_OUT = 16
_WHITE_SPACE = b"\t\n\v\f\r "


class Record(NamedTuple):
    digest: bytes
    text: bytes
    doc_id: int
    n_chars: int
    copies: int


class Group:
    """Records with the same text; the longest original stays, then the smallest id."""

    __slots__ = ("digest", "text", "members", "copies", "best")

    def __init__(self, record: Record):
        self.digest, self.text = record.digest, record.text
        self.members, self.copies, self.best = [record.doc_id], record.copies, (-record.n_chars, record.doc_id)

    def add(self, record: Record) -> None:
        self.members.append(record.doc_id)
        self.copies += record.copies
        self.best = min(self.best, (-record.n_chars, record.doc_id))


class OpenTable:
    """Groups by text, in slots found by linear probing from the text's hash."""

    def __init__(self) -> None:
        self.slots: list[Group | None] = [None] * 1024
        self.groups: list[Group] = []

    def _slot(self, record: Record | Group) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(record.digest[-8:], "little") & mask
        while (group := self.slots[at]) is not None and group.text != record.text:
            at = (at + 1) & mask
        return at

    def find(self, record: Record) -> Group | None:
        return self.slots[self._slot(record)]

    def insert(self, record: Record) -> None:
        if 2 * len(self.groups) >= len(self.slots):
            self.slots = [None] * (2 * len(self.slots))
            for group in self.groups:
                self.slots[self._slot(group)] = group
        group = Group(record)
        self.slots[self._slot(record)] = group
        self.groups.append(group)


def _spilled(path: Path) -> Iterator[Record]:
    with path.open("rb") as file:
        while True:
            try:
                yield Record(*pickle.load(file))
            except EOFError:
                return


def group_equal(records: Iterable[Record], table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[Group]:
    """Group records by their complete text, within ``table_bytes`` of texts in memory.

    A group's member ids stay in memory; callers keep them to one input split
    or to one record per split.
    """
    table, used = OpenTable(), 0
    with tempfile.TemporaryDirectory(prefix="spill-") as folder:
        files: dict[int, object] = {}
        for record in records:
            if group := table.find(record):
                group.add(record)
            elif used < table_bytes or depth >= len(record.digest) - 8:
                table.insert(record)
                used += len(record.text) + 200
            else:
                part = record.digest[depth] % FAN_OUT
                if part not in files:
                    files[part] = open(Path(folder, str(part)), "wb")
                pickle.dump(tuple(record), files[part])
        yield from table.groups
        del table
        for part, file in files.items():
            file.close()
            yield from group_equal(_spilled(Path(folder, str(part))), table_bytes, depth + 1)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Texts without white space, with their original length in code points."""
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0)
        for doc_id, text, n_chars in zip(batch.column(0).to_pylist(), as_binary(batch.column(1)), lengths.to_pylist()):
            text = text.as_py().translate(None, _WHITE_SPACE)
            yield Record(hashlib.sha256(text).digest(), text, doc_id, n_chars, 1)


def _batches(rows: Iterable[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1] or b"")
        if size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


_LOCAL = pa.schema([("doc_id", pa.int64()), ("local_id", pa.int64()), ("n_chars", pa.int64()), ("copies", pa.int64()), ("digest", pa.binary()), ("text", pa.binary())])
_SETTLED = pa.schema([("local_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("digest", pa.binary())])


def exact_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Find documents whose texts are equal once white space is deleted.

    White space is space and the controls 9 to 13; null counts as empty, and
    all empty texts are equal. Of equal texts, the one with the most code
    points stays, then the one with the smallest ``doc_id``. Returns one row
    per document: doc_id, keep_id (the document that stays), group_size, kept
    and text_sha256 of the text without white space. ``docs`` needs a unique
    ``doc_id`` and a ``text``; other columns are ignored.
    """

    def reduce_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for group in group_equal(_records(batches), table_bytes):
                n_chars, best = group.best
                for member in group.members:
                    yield (member, best, -n_chars, group.copies, *((group.digest, group.text) if member == best else (None, None)))

        return _batches(rows(), _LOCAL)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            records = (Record(*row) for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            for group in group_equal(records, table_bytes):
                for member in group.members:
                    yield member, group.best[1], group.copies, group.digest

        return _batches(rows(), _SETTLED)

    local = written(docs.select("doc_id", "text").mapInArrow(reduce_split, "doc_id long, local_id long, n_chars long, copies long, digest binary, text binary"), "local-copies")
    ones = local.where("digest IS NOT NULL").select("digest", "text", F.col("local_id").alias("doc_id"), "n_chars", "copies")
    settled = ones.repartition("digest").mapInArrow(settle, "local_id long, keep_id long, group_size long, digest binary")
    return local.select("doc_id", "local_id").join(settled, "local_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
