"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns the documents that go on, with the same columns;
the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.exact_dedup import exact_groups
from motionlake.llm.order_minhash import near_duplicates
from motionlake.llm.packing import pack_texts
from motionlake.llm.repetition_rules import judge_repetition
from motionlake.llm.scratch import written
from motionlake.llm.suffix_dedup import cut_repeated_passages
from motionlake.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents that are not in ``dropped``, whose size is known once it is written."""
    return docs.join(written(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*(f"`{name}`" for name in docs.columns))


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are too short or repeat themselves too much."""
    return _without(docs, judge_repetition(docs).where("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return _without(docs, exact_groups(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of nearly equal ones."""
    return _without(docs, near_duplicates(docs).where("doc_id <> class_id"))


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of 50 words or more out of all texts but the first that has them."""
    cleaned = cut_repeated_passages(docs)
    values = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cleaned.select(*(values.get(name, F.col("others")[name]).alias(name) for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 4096 tokens."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``, writing each one's result before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
