"""Short codes for embedding vectors, by one small codebook for each part of the vector.

Components are turned into integers. Within a batch of vectors, each dimension
has few different integers: its dictionary. The squared difference of every
dictionary value to every codebook entry is tabulated once, and the distance of
a vector's part to all entries is then looked up and added, dimension by
dimension, by the positions of its components in the dictionaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.scratch import written

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Integer steps in a unit of a component, and vectors coded at once.
STEPS = 256
BATCH_ROWS = 4096


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and components as integers, without vectors that lack a finite component.

    All codes share one number of dimensions: the most common one, the larger
    of equally common ones. Vectors of another length are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    kept = written(vectors.where(finite).select("vec_id", "label", values.alias("components")), "integer-vectors")
    sizes = kept.groupBy(F.size("components").alias("n")).count()
    common = sizes.where("n > 0").orderBy(F.desc("count"), F.desc("n")).first()
    return kept.where(F.size("components") == (common["n"] if common else -1))


def nearest_entries(components: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equally near ones) and its squared distance.

    ``components`` is vectors by dimensions, ``codebooks`` parts by entries by
    dimensions of a part; both results are vectors by parts.
    """
    parts, entries, width = codebooks.shape
    codes, errors = np.empty((2, len(components), parts), np.int64)
    for part in range(parts):
        distance = np.zeros((len(components), entries), np.int64)
        for i in range(width):
            dictionary, place = np.unique(components[:, part * width + i], return_inverse=True)
            distance += ((dictionary[:, None] - codebooks[part, :, i]) ** 2)[place]
        codes[:, part] = distance.argmin(1)
        errors[:, part] = distance.min(1)
    return codes, errors


def _blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for begin in range(0, batch.num_rows, BATCH_ROWS):
        block = batch.slice(begin, BATCH_ROWS)
        yield block, block.column(column).flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, components in _blocks(batch, 0):
                codes, _ = nearest_entries(components, codebooks)
                for part in range(parts):
                    np.add.at(sums[part, :, 0], codes[:, part], 1)
                    np.add.at(sums[part, :, 1:], codes[:, part], components[:, part * width : (part + 1) * width])
        used = np.flatnonzero(sums[:, :, 0].reshape(-1).repeat(width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.reshape(-1)[used])], names=["place", "total"])

    # One number for each place in the codebooks, whatever the number of vectors.
    totals = vectors.select("components").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in totals.collect():
        sums[row["place"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), codebooks)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for :func:`integer_vectors`, as parts by entries by dimensions of a part.

    They start as the parts of the ``entries`` vectors of smallest ``vec_id``
    and are improved ``rounds`` times over all vectors. With fewer vectors they
    have fewer entries, and none without any. The number of dimensions must be
    a multiple of ``parts``.
    """
    first = [row["components"] for row in vectors.orderBy("vec_id", "components").limit(entries).select("components").collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} dimensions cannot be cut into {parts} equal parts")
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits a part) and error (squared distance to the coded vector)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, components in _blocks(batch, 2):
                codes, errors = nearest_entries(components, codebooks)
                text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), block.column(1), pa.array(text, pa.string()), pa.array(errors.sum(1))], names=["vec_id", "label", "code", "error"]
                )

    types = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "components").mapInArrow(
        encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"
    )


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Learn codebooks from all vectors and code each one.

    ``vectors`` has vec_id, label and embedding; other columns are ignored.
    Returns vec_id, code, error, label_error (the errors of all vectors with
    the same label together; vectors without one count as a group) and
    codebooks_sha256, which tells codes of different codebooks apart. Vectors
    that are null, empty or hold a null or non-finite component are left out.
    Of repeated ids each row is coded. Distances are 64-bit integers, so
    components should stay below two million.
    """
    kept = integer_vectors(vectors)
    codebooks = learn_codebooks(kept)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    coded = written(encode_vectors(kept, codebooks), "vector-codes")
    labels = written(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
