"""A mixture of sources, cut from randomly ordered documents to an exact number of words.

Every document gets a random key by hashing its id, and the documents of each
source are sorted by it over many tasks: rows are divided into ranges, each
range is summed, and a row's running total is that of all ranges before it and
of the rows before it in its own. A source's share then ends at an exact place
in its order. A share larger than the source takes it whole, as often as it
fits, before the last, partial pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlake.llm.scratch import written

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def with_totals_before(rows: DataFrame, order: Sequence[Column], **amounts: Column) -> DataFrame:
    """Add to each row, for every name in ``amounts``, the sum of that amount over all rows before it in ``order``.

    No task holds more than a range of the rows; only the sums of the ranges,
    one row for each, are added up in one place.
    """
    ranged = rows.select("*", *(amount.cast("long").alias(f"_{name}") for name, amount in amounts.items()))
    ranged = written(ranged.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("_range").agg(*(F.sum(f"_{name}").alias(name) for name in amounts))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = written(sums.select("_range", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in amounts)), "range-totals")
    above = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(sums, "_range").select(
        *(f"`{name}`" for name in rows.columns), *((F.col(name) + F.coalesce(F.sum(f"_{name}").over(above), F.lit(0))).alias(name) for name in amounts)
    )


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """How many words each source gives, for rows of (source, size).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes. None gives more than ``most_passes`` times its
    own size; what it cannot give is shared by the others. Returns source,
    source_size, words_before (sizes of the sources before it) and target.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = [F.col("source").asc_nulls_last()]
    placed = with_totals_before(sources, by_name, place=F.lit(1), words_before=F.col("source_size"))
    # Weights are multiplied by numbers of words, which can pass the range of an int.
    turn = F.array(*map(F.lit, weights))[(F.col("place") % len(weights)).cast("int")].cast("long")
    placed = placed.select("source", "source_size", "words_before", turn.alias("weight"), (F.col("source_size") * most_passes).alias("most"))
    # Sources reach their limit in the order of limit to weight. Each is judged by what the ones before it leave.
    full_at = F.col("most") / F.col("weight")
    filled = with_totals_before(placed, [full_at, *by_name], given=F.col("most"), weight_given=F.col("weight"))
    filled = written(filled, "sources")
    total = filled.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    words_left, weight_left = F.lit(total["words"]) - F.col("given"), F.lit(total["weight"]) - F.col("weight_given")
    level = words_left / weight_left
    free = filled.where(level < full_at).orderBy(full_at, *by_name).select(words_left.alias("words"), weight_left.alias("weight")).first()
    shared = F.col("weight") * F.lit(free["words"]) / F.lit(free["weight"]) if free else F.col("most")
    target = F.when(level < full_at, shared).otherwise(F.col("most")).cast("double")
    return filled.select("source", "source_size", "words_before", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_passes: int = MOST_PASSES, seed: int = 0) -> DataFrame:
    """Choose how many words of each document a mixture of all sources takes.

    ``docs`` has a unique doc_id, text and source; other columns are ignored.
    Returns doc_id, size (words of the text; none when null), source_size,
    target (the source's, see :func:`source_targets`) and taken. The words
    taken from a source add up to its target, rounded to a whole number. A
    document is taken once for each pass over its source; the one at which the
    last pass ends gives only its first words. The same ``seed`` gives the same choice.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = written(docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("key")), "document-sizes")
    targets = written(source_targets(sizes, weights, most_passes), "source-targets")
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size")]
    ordered = with_totals_before(sizes, order, all_before=F.col("size")).withColumnRenamed("source", "_source")
    rows = ordered.join(targets, F.col("_source").eqNullSafe(F.col("source")))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last_pass = budget - passes * F.col("source_size") - (F.col("all_before") - F.col("words_before"))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", last_pass))
    return rows.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
