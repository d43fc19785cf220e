"""Vector codes against codebooks fitted by comparing every part with every entry."""

from __future__ import annotations

import math
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cohortflow.llm import vector_codes


def brute_force(rows):
    """Codes, errors and codebooks of (id, vector, label) rows, by plain loops."""
    rows = [r for r in rows if r[1] and all(v is not None and math.isfinite(v) for v in r[1])]
    whole = [[math.floor(256 * v) for v in r[1]] for r in rows]
    width = len(whole[0]) // 16
    first = [x for (i, _, _), x in sorted(zip(rows, whole), key=lambda p: p[0][0])][:64]
    books = [[x[p * width:(p + 1) * width] for x in first] for p in range(16)]

    def assign():
        out = []
        for x in whole:
            found = []
            for p, book in enumerate(books):
                part = x[p * width:(p + 1) * width]
                found.append(min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book)))
            out.append(found)
        return out

    for _ in range(2):
        members = defaultdict(list)
        for x, found in zip(whole, assign()):
            for p, (_, k) in enumerate(found):
                members[p, k].append(x[p * width:(p + 1) * width])
        for (p, k), parts in members.items():
            books[p][k] = [sum(c) // len(parts) for c in zip(*parts)]
    digest = sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    result = {r[0]: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), r[2]) for r, f in zip(rows, assign())}
    by_label = defaultdict(int)
    for _, error, label in result.values():
        by_label[label] += error
    return {i: (code, error, by_label[label], digest) for i, (code, error, label) in result.items()}


@pytest.mark.parametrize("n, width, hot", [(400, 4, 1000), (300, 2, 3), (20, 1, 1000)])
def test_codes_equal_brute_force(spark, monkeypatch, n, width, hot):
    monkeypatch.setattr(vector_codes, "_HOT", hot)
    rng = np.random.default_rng(n)
    x = rng.standard_normal((n, 16 * width)) * rng.choice([0.02, 0.3, 5], (n, 1))
    x[5], x[7:12] = 0, x[6]                                   # ties and repeated vectors
    rows = [(int(i), v.tolist(), int(i) % 7 if i % 3 else None) for i, v in zip(rng.permutation(n) * 3, x)]
    rows += [(-5, None, 1), (-4, [], 1), (-3, [float("nan")] * 16 * width, 2), (-2, [None] * 16 * width, None),
             (-1, [float("inf")] * 16 * width, 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    found = {r[0]: tuple(r)[1:] for r in vector_codes.compress(table.repartition(5)).collect()}
    assert found == brute_force(rows)


def test_tables_without_whole_vectors_give_no_rows(spark):
    rows = [(1, None, 1), (2, [None], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(table).count() == 0 == vector_codes.compress(table.limit(0)).count()
