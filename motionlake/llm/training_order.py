"""Token sequences written in training order.

Sequences are numbered as they are made, and a keyed Feistel permutation of
those numbers gives each a slot. The permutation works on a power of four that
holds all slots; numbers that fall outside are permuted again until they fall
inside (cycle-walking), so slots have no gaps. Slots are written as shards of
equal numbers of equally long records, so a reader can go on from any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.scratch import written
from motionlake.llm.text_arrays import mix
from motionlake.llm.token_ids import encoded, tokenizer_file, word_encoder
from motionlake.session import new_work_dir
from motionlake.sources.tables import read_number, write_number

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 1
SHARD_SEQUENCES = 4096
TABLE_SCHEMA = "slot long, doc_id long, piece int, n_tokens int, tokens binary, shard long"
ROUNDS = 4
# A file in the table's folder that keeps the number of sequences in a shard.
_SHARD_SEQUENCES = "_shard_sequences"


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Slots for numbers below ``n``: a keyed one-to-one map of 0 to n - 1 onto itself."""
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], np.uint64)))
    slots = numbers.astype(np.uint64)
    open_ = np.arange(len(slots))
    while len(open_):
        left, right = slots[open_] >> half, slots[open_] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        slots[open_] = left << half | right
        open_ = open_[slots[open_] >= n]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, path: str, length: int, end_id: int) -> DataFrame:
    """Each text's ids and an end id in records of ``length`` 16-bit ids, the last filled up with end ids.

    ``task`` and ``position`` number the records: they are written down with
    them, so that a later step sees the same numbers whatever is recomputed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, task, position = word_encoder(path), np.array([end_id], "<u2").tobytes(), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1), encode)):
                ids = np.frombuffer(ids, "<u4")
                if len(ids) and ids.max() > 0xFFFF:
                    raise ValueError("the vocabulary has ids that do not fit 16 bits")
                ids = ids.astype("<u2").tobytes() + end
                for piece, begin in enumerate(range(0, len(ids), 2 * length)):
                    part = ids[begin : begin + 2 * length]
                    rows.append((task, position, doc_id, piece, len(part) // 2, part + end * (length - len(part) // 2)))
                    position += 1
                if len(rows) >= 2000:
                    yield _batch(rows, _SEQUENCES)
                    rows = []
            if rows:
                yield _batch(rows, _SEQUENCES)

    return docs.select("doc_id", "text").mapInArrow(cut, "task int, position long, doc_id long, piece int, n_tokens int, tokens binary")


_SEQUENCES = pa.schema([("task", pa.int32()), ("position", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("n_tokens", pa.int32()), ("tokens", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)


def write_training_order(
    docs: DataFrame,
    path: str,
    seed: int = 0,
    tokenizer_dir: str | None = None,
    vocabulary: str = VOCABULARY,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    shard_sequences: int = SHARD_SEQUENCES,
) -> None:
    """Write all texts to ``path`` as token sequences in a random order fixed by ``seed``.

    The table has one row per sequence: slot, doc_id, piece, n_tokens (without
    filling), tokens (``length`` little-endian unsigned 16-bit ids) and shard,
    its partition. Shard s holds slots s * shard_sequences onwards, in order.
    A null text counts as empty and gives one sequence of end ids. The
    vocabulary must have at most 65,536 ids. Other columns are ignored.
    """
    sequences = written(token_sequences(docs, tokenizer_file(vocabulary, tokenizer_dir), length, end_id), "token-sequences")
    # One row per task that wrote sequences.
    counts = {row["task"]: row["n"] for row in sequences.groupBy("task").agg(F.count("*").alias("n")).collect()}
    total, first = sum(counts.values()), np.zeros(max(counts, default=0) + 2, np.int64)
    for task, n in counts.items():
        first[task + 1] = n
    first = np.cumsum(first)

    def give_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(first[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), total, seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), *batch.columns[2:], pa.array(slots // shard_sequences)], names=["slot", *batch.schema.names[2:], "shard"]
            )

    placed = sequences.mapInArrow(give_slots, TABLE_SCHEMA)
    shards = max(1, -(-total // shard_sequences))
    # Each task writes one shard.
    placed = placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")
    placed.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    write_number(docs.sparkSession, f"{path}/{_SHARD_SEQUENCES}", shard_sequences)


def read_training_order(spark: SparkSession, path: str, from_slot: int = 0) -> DataFrame:
    """Sequences from ``from_slot`` on; earlier shards are not opened.

    Each shard is one file with its sequences in order. Sort by ``slot`` to
    read several as one sequence.
    """
    size = read_number(spark, f"{path}/{_SHARD_SEQUENCES}")
    if size is None:
        raise ValueError(f"{path} holds no complete training order")
    return spark.read.schema(TABLE_SCHEMA).parquet(path).where((F.col("shard") >= from_slot // size) & (F.col("slot") >= from_slot))


def training_order(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all texts in training order to a new table, and list it.

    Returns one row per sequence as read back: slot, shard, doc_id, piece,
    n_tokens and the CRC-32 of its record.
    """
    path = new_work_dir(docs.sparkSession, "training-order")
    write_training_order(docs, path, tokenizer_dir=tokenizer_dir)
    return read_training_order(docs.sparkSession, path).select("slot", "shard", "doc_id", "piece", "n_tokens", F.crc32("tokens").alias("tokens_crc32"))
