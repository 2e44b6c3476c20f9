"""Near-duplicate documents by order MinHash.

Each sketch of a text takes the few runs of ``SHINGLE`` words with the
smallest hashes, where repeats of a run are labelled by their occurrence, and
keeps them in text order. Texts agree in a sketch if they share those runs in
that order, which follows their edit similarity. Texts that agree are aligned
word by word within a band, and linked if they are similar enough.

In a group of texts that agree in a sketch, all are first compared with the most
central one, which shares its sketches with the most texts. That joins most
similar texts without listing a group's pairs. Where texts of a group are not
joined yet, all such pairs of them are compared too: large groups are cut into
blocks, and each two blocks meet in a task of their own. Most of these pairs
are refused by how often their words occur, before any alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.alignment import within
from motionlake.llm.components import components
from motionlake.llm.scratch import written
from motionlake.llm.text_arrays import RunHash, Words, as_binary, mix, signed, text_slices, words

SHINGLE = 3
SKETCHES = 24
# Runs taken by each sketch.
TAKEN = 3
SIMILARITY = 0.8
# Texts of a sketch group in a block.
BLOCK_TEXTS = 512
# Pairs to collect before they are aligned; those that links join by then are left out.
ALIGNED_TOGETHER = 256

_FACTORS = mix(np.arange(1, 1 + 256, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(found: Words, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words with their occurrence in the text, and where each text's begin.

    A shorter text has one run, all of its words.
    """
    n_words = np.diff(found.first)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    first = np.r_[0, np.cumsum(counts)]
    row = np.repeat(np.arange(len(counts)), counts)
    start = found.first[row] + np.arange(first[-1]) - first[row]
    hashes = RunHash(found.hashes).runs(start, np.minimum(start + width, found.first[row + 1]))
    keys = mix(hashes + mix(row.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(keys) else np.zeros(0, bool)
    occurrence = np.empty(len(keys), np.uint64)
    place = np.arange(len(keys))
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0)) if len(keys) else place
    return mix(hashes + occurrence * np.uint64(0xD1342543DE82EF95)), first


def order_sketches(shingles: np.ndarray, first: np.ndarray, sketches: int = SKETCHES, taken: int = TAKEN) -> np.ndarray:
    """Sketches of every text (texts x sketches); texts without a run have zeros."""
    out = np.zeros((len(first) - 1, sketches), np.uint64)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return out
    bits = np.uint64(len(shingles).bit_length())
    place, none = np.arange(len(shingles), dtype=np.uint64), ~np.uint64(0)
    begins = first[filled]
    for i in range(sketches):
        values = ((shingles * _FACTORS[i]) >> bits << bits) | place
        at = []
        for _ in range(taken):
            least = np.minimum.reduceat(values, begins)
            where = np.where(least == none, len(shingles), least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            values[where[where < len(shingles)]] = none
            at.append(where)
        in_order = np.r_[shingles, np.uint64(0)][np.sort(np.array(at), axis=0)]
        code = np.full(len(filled), i, np.uint64)
        for part in in_order:
            code = mix(code * np.uint64(3) + part)
        out[filled, i] = code
    return out


def sketch_table(docs: DataFrame) -> DataFrame:
    """Per document its number of words, a hash of them all (two numbers), and its sketches."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found = words(texts)
                begin, end = found.first[:-1], found.first[1:]
                sketches = order_sketches(*labelled_shingles(found))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array(end - begin, pa.int64()),
                        pa.array(signed(RunHash(found.hashes).runs(begin, end))),
                        pa.array(signed(RunHash(mix(found.hashes)).runs(begin, end))),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * SKETCHES, pa.int32()), pa.array(signed(sketches.ravel()))),
                    ],
                    names=["doc_id", "n_words", "hash_1", "hash_2", "sketches"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_words long, hash_1 long, hash_2 long, sketches array<long>")


def word_table(docs: DataFrame) -> DataFrame:
    """Each text's words as 32-bit hashes, for alignment."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found = words(texts)
                data, first = (found.hashes >> np.uint64(33)).astype("<i4").tobytes(), (4 * found.first).tolist()
                parts = [data[a:b] for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), pa.array(parts, pa.binary())], names=["doc_id", "words"])

    return docs.select("doc_id", "text").mapInArrow(hashes, "doc_id long, words binary")


def align(pairs: DataFrame, similarity: float) -> DataFrame:
    """Compare ``pairs`` (a, b, words_a, words_b): near if edits touch at most 1 - similarity of the longer text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(x.as_py(), "<i4") for x in as_binary(column)] for column in batch.columns[2:])
            longer = np.array([max(len(x), len(y)) for x, y in zip(a, b)], np.int64)
            limit = np.floor((1 - similarity) * longer + 1e-9).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(within(a, b, limit))], names=["a", "b", "near"])

    return pairs.select("a", "b", "words_a", "words_b").mapInArrow(compare, "a long, b long, near boolean")


def labelled_words(words: np.ndarray) -> np.ndarray:
    """The words in sorted order, each with how many equal ones come before it."""
    words = np.sort(words)
    return (words.astype(np.int64) << 32) | (np.arange(len(words)) - np.searchsorted(words, words))


def link_apart(cells: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join the similar texts of each cell which are in different classes.

    A cell (band, key, low, high) has the texts of one or two blocks of a sketch
    group: doc_id, class_id, block, words and sketches. Pairs that share an
    earlier sketch too are left to the group of that one.
    """

    def link(cell: pa.Table) -> pa.Table:
        ids, side, block = (cell[name].to_numpy().copy() for name in ("doc_id", "class_id", "block"))
        band, one_block = cell["band"][0].as_py(), cell["low"][0].as_py() == cell["high"][0].as_py()
        earlier = np.array(cell["sketches"].to_pylist(), np.int64)[:, :band]
        texts = [np.frombuffer(x.as_py(), "<i4") for x in cell["words"]]
        size = np.array([len(x) for x in texts], np.int64)
        counts = np.array([np.minimum(np.bincount(x & 255, minlength=256), 255) for x in texts], np.uint8)
        counted = counts.sum(axis=1, dtype=np.int64)
        _, codes = np.unique(np.concatenate([labelled_words(x) for x in texts]), return_inverse=True)
        codes = np.split(codes, np.cumsum(size)[:-1])
        has = np.zeros(size.sum(), bool)
        found, waiting = [], []
        for i in range(len(texts)):
            longer = np.maximum(size, size[i])
            limit = np.floor((1 - similarity) * longer + 1e-9).astype(np.int64)
            apart = (side != side[i]) & (np.abs(size - size[i]) <= limit)
            if not one_block:
                apart &= block != block[i]
            at = i + 1 + np.flatnonzero(apart[i + 1 :])
            # Each word of a text that the other one lacks takes an edit. Counts of words by their last bits come first.
            either = np.maximum(counts[at], counts[i]).sum(axis=1, dtype=np.int64)
            at = at[either - np.minimum(counted[at], counted[i]) <= limit[at]]
            at = at[~(earlier[at] == earlier[i]).any(axis=1)]
            has[codes[i]] = True
            waiting += [(i, j, limit[j]) for j in at if longer[j] - np.count_nonzero(has[codes[j]]) <= limit[j]]
            has[codes[i]] = False
            if waiting and (len(waiting) >= ALIGNED_TOGETHER or i == len(texts) - 1):
                near = within([texts[a] for a, _, _ in waiting], [texts[b] for _, b, _ in waiting], np.array([most for _, _, most in waiting]))
                for (a, b, _), is_near in zip(waiting, near):
                    if is_near and side[a] != side[b]:
                        found.append((ids[a], ids[b]))
                        side[side == side[b]] = side[a]
                waiting = []
        links = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return cells.groupBy("band", "key", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicate_links(docs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that join all similar ones of ``texts`` (doc_id, sketches) which share a sketch.

    The texts are all different. Similar texts that other links already join may have no link of their own.
    """
    groups = texts.select("doc_id", F.posexplode("sketches").alias("band", "key"))
    shared = written(groups.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"), "shared-sketches")
    members = written(groups.join(shared, ["band", "key"]), "sketch-members")
    weights = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    central = F.min(F.struct(-F.col("weight"), "doc_id"))["doc_id"].alias("b")
    centres = written(members.join(weights, "doc_id").groupBy("band", "key").agg(central), "sketch-centres")
    others = members.join(centres, ["band", "key"]).where("doc_id <> b")
    word_lists = written(word_table(docs.select("doc_id", "text").join(weights.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")), "compared-words")
    pairs = others.select(F.col("doc_id").alias("a"), "b").distinct()
    for name in ("a", "b"):
        pairs = pairs.join(word_lists.select(F.col("doc_id").alias(name), F.col("words").alias(f"words_{name}")), name)
    classes = components(written(align(pairs, similarity), "aligned-pairs").where("near"))

    others = others.where("n > 2").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    others = written(others.select("doc_id", "band", "key", "n", F.coalesce("class_id", "doc_id").alias("class_id")), "classed-members")
    split = others.groupBy("band", "key").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least <> most")
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    blocked = others.join(split.select("band", "key"), ["band", "key"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
    met = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cells = met.select("doc_id", "class_id", "band", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    further = written(link_apart(cells.join(word_lists, "doc_id").join(texts.select("doc_id", "sketches"), "doc_id"), similarity), "further-links")
    return classes.select(F.col("node").alias("a"), F.col("class_id").alias("b")).unionByName(further)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose words are nearly the same in nearly the same order.

    Returns one row per document: doc_id, class_id (the smallest doc_id that
    links lead to) and n_words. Two texts are linked when changing at most
    ``1 - similarity`` of the longer one's words turns one into the other.
    Texts with the same words are always together, as are all without words.
    ``docs`` needs a unique ``doc_id`` and a ``text``; other columns are ignored.
    """
    sketched = written(sketch_table(docs), "order-sketches")
    same = ["n_words", "hash_1", "hash_2"]
    texts = written(sketched.groupBy(*same).agg(F.min(F.struct("doc_id", "sketches")).alias("first")).select(*same, "first.*"), "different-texts")
    classes = components(near_duplicate_links(docs, texts.where("n_words > 0").select("doc_id", "sketches"), similarity))
    texts = texts.select(*same, F.col("doc_id").alias("node")).join(classes, "node", "left")
    texts = written(texts.select(*same, F.coalesce("class_id", "node").alias("class_id")), "text-classes")
    return sketched.select("doc_id", *same).join(texts, same).select("doc_id", "class_id", "n_words")
