"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from motionlake.llm import spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _expected(texts):
    uses = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    uses = {word: n for word, n in uses.items() if len(word) >= 5 and n >= 3}
    near = {a: [b for b in uses if _one_edit(a, b)] for a in uses}
    form = {a: min(near[a], key=lambda b: (-uses[b], b), default=None) for a in uses}
    form = {a: b if b and uses[b] >= 2 * uses[a] else None for a, b in form.items()}
    rows = []
    for a in uses:
        root = a
        while form[root]:
            root = form[root]
        rows.append((a, form[a], root, uses[a], len(near[a]), uses.get(form[a])))
    return sorted(rows)


def test_variants_equal_comparison_of_all_words(spark, monkeypatch):
    """Made-up words of few letters, so that grams are common and words have many neighbours."""
    monkeypatch.setattr(spelling_variants, "COMMON_PLACES", 8)
    monkeypatch.setattr(spelling_variants, "HELD_WORDS", 100)
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉé", k=rng.randint(4, 9))) for _ in range(500)] + ["Straße", "Straßen", "aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 2999]
    texts = [" ".join(rng.choices(words, [1 + i % 40 for i in range(len(words))], k=400)) for _ in range(40)]
    texts += [None, "", "12 -- 7", "aaaaa1aaaaa_AAAAA " * 50, "ÀÉÎÕÜ àéîõü " * 3] + [f"{'x' * 3000}\n{'X' * 2999}"] * 3
    docs = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, word int").repartition(3)
    assert sorted(map(tuple, spelling_variants.group_variants(docs).collect()), key=lambda r: r[0]) == _expected(texts)
    assert spelling_variants.group_variants(docs.where("false")).count() == 0


def test_grams_of_a_word_are_its_shortest_rare_ones():
    common = {"^a": 9, "ab": 9, "bc": 9, "abc": 9, "cd": 9}
    grams = spelling_variants.variable_grams("^abcd$", common, 4)
    assert ["^abcd$"[b:e] for b, e in grams] == ["^ab", "bcd", "d$"]
    assert spelling_variants.merged_grams("^abcd$", grams, common) == [(0, 3), (4, 6)]
