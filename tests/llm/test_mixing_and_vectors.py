"""Source mixing against direct resharing, and near vectors against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cohortflow.llm import mixing, near_vectors


def shared_again(sizes, weights=(5, 2, 1), most=3):
    """Targets by repeated resharing of what capped sources leave."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        share = {s: rest * weight[s] / sum(weight[x] for x in names if x not in capped)
                 for s in names if s not in capped}
        over = {s for s, t in share.items() if t > most * sizes[s] + 1e-9}
        if not over:
            return {s: most * sizes[s] if s in capped else share[s] for s in names}
        capped |= over


def test_targets_and_words_taken(spark):
    rnd = random.Random(4)
    counts = {"a": 900, "b": 40, "c": 300, "Z": 5, "é": 200, None: 150}
    rows = [(s, " ".join("w" * rnd.randint(1, 60))) for s, n in counts.items() for _ in range(n)]
    rows += [("a", None), ("a", ""), ("c", " \t")]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)],
                                 "doc_id long, source string, text string, size string")
    found = mixing.mix_sources(docs).collect()
    sizes = {s: sum(r["size"] for r in found if r["source"] == s) for s in counts}
    targets = shared_again(sizes)
    assert len(found) == len(rows) and found == mixing.mix_sources(docs).collect()
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
    for s in counts:
        assert sum(r["taken"] for r in found if r["source"] == s) == pytest.approx(targets[s], abs=130)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_mixed_once(spark):
    rows = [(None if i < 20 else 7 if i < 40 else i, "a" if i % 2 else None, f"text {i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    copies = Counter({(r["doc_id"], r["source"], r["text"]): r["copies"]
                      for r in mixing.mix_sources(docs, carried=("text",)).collect()})
    mixed = Counter(map(tuple, corpus_pipeline.at_target_weights(spark, docs, "").collect()))
    assert len(copies) == 100 and mixed == +copies
    assert sum(mixed.values()) == pytest.approx(100, abs=2)
    assert any(doc_id is None for doc_id, _, _ in mixed)


def test_one_row_of_each_near_copy_group_stays(spark):
    words = [f"w{k}" for k in range(100)]
    rows = [(5, " ".join(words)), (3, " ".join(words[:95])), (3, " ".join(words[:95])), (None, "no id"),
            (None, "none either"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[1], *rows[3:]])


def test_stages_leave_other_columns_as_they_are(spark):
    """Names that the stages use themselves, in tables with and without rows."""
    names = ["score", "accepted", "size", "copies", "copy", "row", "cell", "component_id", "spans", "piece_ids"]
    rows = [(k, " ".join(random.Random(k).choices("ab cd ef gh ij".split(), k=30)), "xx", "s", 5,
             *(f"{n} {k}" for n in names)) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, "")
        if name != "pieces":
            assert kept.columns == docs.columns, name
        assert sorted(map(tuple, kept.select("doc_id").collect())) == [(k,) for k in range(40)], name
        if name not in ("private_data", "pieces"):
            assert sorted(map(tuple, kept.collect())) == rows, name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((300, 16))
    x = np.concatenate([centres, centres[:1] + 0.05 * rng.standard_normal((120, 16)),
                        centres[1:40] + 0.1 * rng.standard_normal((39, 16)), centres[50:60]])
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(len(x) + k, v, None) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in range(5):
        group = np.array([group[row].min() for row in near])
    assert len(found) == len(rows)
    assert [found[i]["n_links"] for i in range(len(x))] == (near.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(x))] == group.tolist()
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i in range(len(x), len(rows)))
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("centres", [0, 50])
def test_planned_passes_find_most_pairs_among_many_vectors(centres):
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    n, pairs, length = 60_000, 500, 32
    x = rng.standard_normal((n, length))
    if centres:
        x = x * 0.9 + rng.standard_normal((centres, length))[rng.integers(0, centres, n)]
    x, cosine = unit(x), np.linspace(0.9, 0.92, pairs)[:, None]
    away = rng.standard_normal((pairs, length))
    away = unit(away - (away * x[:pairs]).sum(1, keepdims=True) * x[:pairs])
    x = np.concatenate([x, cosine * x[:pairs] + np.sqrt(1 - cosine ** 2) * away])
    passes, hashes = near_vectors.plan_passes(len(x), x[:n:n // 2000], 0.9)
    met = np.zeros(pairs, bool)
    for rotations in near_vectors._rotations(length, passes, hashes):
        keys = [near_vectors._hash(x, r) for r in rotations]
        place = np.argsort(np.lexsort([np.arange(len(x)), *reversed(keys)]))
        met |= np.abs(place[:pairs] - place[n:]) <= near_vectors.NEIGHBOURS
    assert met.mean() > 0.95


def test_a_large_group_of_equal_vectors_counts_all_links(spark):
    table = spark.range(5000).selectExpr("id + 10 vec_id", "array(1.0, 2.0, if(id = 7, 2.1, 2.0)) embedding")
    found = near_vectors.near_vectors(table)
    assert [tuple(r) for r in found.select("n_links", "component_id").distinct().collect()] == [(4999, 10)]
    assert found.filter("kept").count() == 1 and found.count() == 5000
