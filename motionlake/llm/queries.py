"""Corpus jobs over the landed ``documents``, ``pages`` and ``embeddings`` tables of a folder.

Each function takes (spark, data_dir), works on the whole table and returns
one row per document, page, vector, piece or sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlake.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    link_trust,
    mixing,
    order_minhash,
    packing,
    passage_dedup,
    repetition_rules,
    suffix_dedup,
    training_order,
    vector_codes,
)
from motionlake.sources.tables import read_table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a verdict on how much each document repeats itself."""
    return repetition_rules.judge_repetition(read_table(spark, data_dir, "documents"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes found elsewhere too."""
    cleaned = suffix_dedup.remove_repeated_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    return passage_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False).drop("kept_text")


def shuffled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as token sequences in training order."""
    return training_order.training_order(read_table(spark, data_dir, "documents"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again."""
    return byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), with_ids=False).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_texts(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return order_minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by its URL and its host's links."""
    return link_trust.judge_urls(read_table(spark, data_dir, "pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding vector."""
    return vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a weighted mixture of all sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))
