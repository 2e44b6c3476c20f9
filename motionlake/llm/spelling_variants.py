"""Words grouped with their likely right spelling, one letter away.

Words with one letter more, less or different are found by an index of grams
of variable length. Grams that begin at many places of the vocabulary make up
a dictionary; a word is decomposed into its shortest grams that are not in it,
so common beginnings and endings give longer grams, and no list of the index is
long. Whether a gram is one of a word depends on the gram's letters alone, so
an edit affects just the grams that span it. The number of affected grams is
bounded for each word by keeping its grams to half its length: two of them then
lie side by side, and an edit affects at most one. Each word thus merges the
lists of its two rarest grams that do not overlap, and words that meet there
are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.llm.scratch import written
from motionlake.llm.text_arrays import as_binary

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST_WORD = 5
FEWEST_USES = 3
# How many times as often as a word its right form is used at least.
FORM_RATIO = 2
# Letters of the longest grams, even if they are common.
LONGEST_GRAM = 6
# A gram is common if it begins at this share of all places in the vocabulary, and at this many at least.
# The share bounds the dictionary to as many grams of each length as it has parts.
COMMON_SHARE = 1 / 100_000
COMMON_PLACES = 30
# Different words that a task counts before it passes them on.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, shortest: int = SHORTEST_WORD, fewest: int = FEWEST_USES) -> DataFrame:
    """Runs of Latin letters in whole texts, with A to Z in lower case, and how often each occurs (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in as_binary(batch.column(0)):
                # Bytes are lowered in ASCII only.
                found.update(LETTERS.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(found) >= HELD_WORDS:
                    yield _counts(found, shortest)
                    found.clear()
        yield _counts(found, shortest)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _counts(found: Counter[str], shortest: int) -> pa.RecordBatch:
    words = [word for word in found if len(word) >= shortest]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[word] for word in words], pa.int64())], names=["word", "n"])


def common_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams of 2 to ``longest`` letters that begin at many places of the vocabulary, with how many."""
    framed = F.concat(F.lit("^"), "word", F.lit("$"))
    places = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
    begins = words.select(framed.alias("word")).select("word", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("begin"))
    fitting = [F.when(F.length("word") >= F.col("begin") + n - 1, F.substring("word", F.col("begin"), F.lit(n))) for n in range(2, longest + 1)]
    grams = begins.select(F.explode(F.array(*fitting)).alias("gram")).where("gram IS NOT NULL").groupBy("gram").agg(F.count("*").alias("places"))
    rows = grams.where(F.col("places") >= max(COMMON_PLACES, places * COMMON_SHARE)).collect()
    return {row["gram"]: row["places"] for row in rows}


def variable_grams(word: str, common: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """Where the shortest grams lie that are not common, or have ``longest`` letters (begin and end)."""

    def rare(begin: int, end: int) -> bool:
        return end - begin >= longest or (end - begin > 1 and word[begin:end] not in common)

    found, end = [], 0
    for begin in range(len(word)):
        end = max(end, begin + 1)
        while end <= len(word) and not rare(begin, end):
            end += 1
        if end > len(word):
            break
        if not rare(begin + 1, end):
            found.append((begin, end))
    return found


def gram_limit(length: int) -> int:
    """Letters of the longest grams of a word: half of it, with the marks at both ends."""
    return min(LONGEST_GRAM, (length + 2) // 2)


def merged_grams(word: str, grams: list[tuple[int, int]], common: dict[str, int]) -> list[tuple[int, int]]:
    """The two grams with the shortest lists that do not overlap, so that an edit of one letter leaves one of them."""

    def places(gram: str) -> int:
        return common.get(gram) or min(common.get(gram[:-1], COMMON_PLACES), common.get(gram[1:], COMMON_PLACES))

    sizes = [places(word[begin:end]) for begin, end in grams]
    best, left, before = None, 0, 0
    for i, (begin, _) in enumerate(grams):
        while grams[before][1] <= begin:
            left = min(left, before, key=sizes.__getitem__)
            before += 1
        if before and (best is None or sizes[left] + sizes[i] < best[0]):
            best = sizes[left] + sizes[i], grams[left], grams[i]
    return list(best[1:])


ENTRY_SCHEMA = "merges boolean, longest int, gram string, left int, length int, word string, n long"


def index_entries(words: DataFrame, common: dict[str, int]) -> DataFrame:
    """Where the grams of each word lie, and which lists it merges.

    An entry is found by its gram, the gram's distance from the word's start,
    the word's length and the limit of gram lengths. A word is listed under its
    own limit and that of words one letter shorter. It merges (``merges``) the
    lists of words of its own length and of those one letter longer, where the
    new letter stands behind the gram or before it.
    """

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text, length = f"^{word}$", len(word)
                own = gram_limit(length)
                for longest in {own, gram_limit(length - 1)}:
                    grams = variable_grams(text, common, longest)
                    rows += [(False, longest, text[begin:end], begin, length, word, n) for begin, end in grams]
                    if longest == own:
                        for begin, end in merged_grams(text, grams, common):
                            for moved, longer in ((0, 0), (0, 1), (1, 1)):
                                rows.append((True, longest, text[begin:end], begin + moved, length + longer, word, n))
            columns = zip(*rows) if rows else [[]] * 7
            types = (pa.bool_(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64())
            names = ["merges", "longest", "gram", "left", "length", "word", "n"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return words.select("word", "n").mapInArrow(decompose, ENTRY_SCHEMA)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has different words of five letters or more, and n. Returns each
    pair once: a, a_n, b and b_n.
    """
    entries = written(index_entries(words, common_grams(words, LONGEST_GRAM)), "gram-index")
    key = ["longest", "gram", "left", "length"]
    merging = entries.where("merges").select(*key, F.col("word").alias("a"), F.col("n").alias("a_n"))
    listed = entries.where("NOT merges").select(*key, F.col("word").alias("b"), F.col("n").alias("b_n"))
    # Words of equal length find each other from both sides; one is enough.
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = reduce(Column.__and__, (merging[name] == listed[name] for name in key)) & once & (F.levenshtein("a", "b", 1) == 1)
    return merging.join(listed, met).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to, for rows of (word, form).

    Each step doubles how far a word has followed them. A form is used at least
    twice as often as its word, so a few steps reach the last.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        roots = step.select("word", "root")


def group_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with its likely right form.

    ``docs`` has a text; other columns are ignored, and null texts hold no
    words. Words are runs of Latin letters of at least five, used at least
    three times. Returns word, n (uses), n_near (words one letter away), form
    (the most used of these, the first in code-point order of equally used
    ones, if used at least twice as often as the word; else null), form_n (its
    uses) and root (the last of the forms that follow each other from the word
    on; the word itself if it has none).
    """
    words = written(count_words(docs), "words")
    pairs = written(near_words(words), "near-words")
    both = pairs.select("a", "a_n", "b", "b_n").union(pairs.select("b", "b_n", "a", "a_n"))
    most_used = F.min(F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), most_used.alias("top"))
    has_form = -F.col("top.n") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("top.word")).alias("form"), F.when(has_form, -F.col("top.n")).alias("form_n")
    )
    found = written(found, "word-forms")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
