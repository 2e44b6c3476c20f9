"""Codes of vectors against a plain statement of the method."""

from __future__ import annotations

import hashlib
import math
import random

from motionlake.llm import vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, code string"


def _expected(rows):
    kept = sorted((i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][2]) // 16
    parts = [[v[p * width : (p + 1) * width] for _, _, v in kept] for p in range(16)]
    books = [list(column[:64]) for column in parts]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            groups = {}
            for part in parts[p]:
                groups.setdefault(nearest(part, book)[1], []).append(part)
            books[p] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = [(i, label, [nearest(parts[p][row], books[p]) for p in range(16)]) for row, (i, label, _) in enumerate(kept)]
    errors = {}
    for _, label, found in coded:
        errors[label] = errors.get(label, 0) + sum(e for e, _ in found)
    return sorted((i, "".join(f"{k:02x}" for _, k in found), sum(e for e, _ in found), errors[label], digest) for i, label, found in coded)


def test_codes_equal_plain_statement(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 2, None]), [rng.gauss(0, 0.2) for _ in range(32)], "own column") for i in range(300)]
    rows += [(300 + i, 1, rows[i][2], None) for i in range(20)]
    rows += [(400, 1, None, None), (401, 2, [], None), (402, 2, [0.5] * 31 + [None], None), (403, 2, [0.5] * 31 + [float("nan")], None), (404, 2, [float("-inf")] * 32, None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    rows = [tuple(row) for row in vectors.collect()]
    assert sorted(map(tuple, vector_codes.compress_vectors(vectors).collect())) == _expected(rows)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(7, None, [0.25] * 16, None), (7, None, [0.25] * 16, None), (8, 1, [1.0] * 3, None)], SCHEMA)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.compress_vectors(few).collect()] == [(7, "00" * 16, 0, 0)] * 2
    assert vector_codes.compress_vectors(few.where("vec_id = 0")).count() == 0
