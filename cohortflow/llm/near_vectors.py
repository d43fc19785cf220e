"""Near-duplicate embeddings, found by sorted passes over concatenated random hashes.

A hash of a vector is the axis nearest to it after a random rotation. Each pass concatenates a few
hashes under its own rotations and sorts all vectors by them, so near vectors tend to stand close
together. Each vector is compared with the next few in order. Pairs that pass in any pass are
united; a pair that a border between two sorted ranges separates is left to the other passes.

The more vectors there are, the more hashes two of them must share to stand close together. So the
numbers of hashes and passes follow from the number of vectors and the share of pairs to be found.

Equal vectors are compared as one. Links are then counted within each group that was found, block by
block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.blocks import deal_blocks
from cohortflow.llm.tables import read
from cohortflow.operators.graph import connected_components
from cohortflow.session import cut_lineage

MIN_COSINE = 0.9
RECALL = 0.98       # of the pairs that are just near enough, the share that the passes are planned to find
NEIGHBOURS = 24     # that follow a vector in order and are compared with it
BLOCK_VECTORS = 2000
SAMPLE = 2000       # vectors that the passes are planned on; all are compared


@lru_cache(maxsize=4)
def _rotations(length: int, passes: int, hashes: int) -> np.ndarray:
    return np.random.default_rng(length).standard_normal((passes, hashes, length, length))


def _hash(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The axis nearest to each vector after the rotation, with its sign."""
    y = x @ rotation
    axis = np.abs(y).argmax(1)
    return 2 * axis + (y[np.arange(len(y)), axis] > 0)


def plan_passes(count: int, sample: np.ndarray, least: float) -> tuple[int, int]:
    """Passes, and hashes in a sort key, to find ``RECALL`` of the pairs with a cosine of ``least``.

    Two vectors meet in a pass if they share so many first hashes that only ``NEIGHBOURS`` of the
    ``count`` vectors are expected to share them too. How often any two vectors share hashes is counted
    in ``sample``, unit vectors of one length; how often near ones do, on pairs made for it.
    """
    length = sample.shape[1]
    rng = np.random.default_rng(0)
    x, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 400, length)))
    other = other - (x * other).sum(1, keepdims=True) * x
    size = np.linalg.norm(other, axis=1, keepdims=True)
    near = least * x + np.sqrt(max(0, 1 - least ** 2)) * other / np.where(size > 0, size, 1)
    agree = np.mean([np.mean(_hash(x, r) == _hash(near, r)) for r in rng.standard_normal((20, length, length))])
    alike = []
    for first, second in rng.standard_normal((10, 2, length, length)):
        same = np.unique(_hash(sample, first) * 2 * length + _hash(sample, second), return_counts=True)[1]
        alike.append((same * (same - 1.0)).sum() / max(1, len(sample) * (len(sample) - 1)))
    thinning = -np.log(np.clip(np.mean(alike), (2 * length) ** -2.0, 0.5)) / 2          # by each shared hash
    shared = max(1.0, np.log(max(1, count / NEIGHBOURS)) / thinning)
    found = min(float(agree) ** shared, 0.9)
    hashes = min(int(shared) + 2, int(62 / np.log2(2 * length)))
    return max(4, int(np.ceil(np.log(1 - RECALL) / np.log(1 - found)))), hashes


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column whose rows have one length."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)      # squares of extreme values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _sort_keys(passes: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("length"))
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                x = _matrix(rows.column("embedding"))
                for number, rotations in enumerate(_rotations(int(length), passes, hashes)):
                    key = np.zeros(len(x), np.int64)
                    for rotation in rotations:
                        key = key * (2 * length) + _hash(x, rotation)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), number, np.int32)), pa.array(key), *rows.columns],
                        ["pass", "key", *rows.schema.names])

    return run


def _compare_neighbours(least: float):
    """Over sorted vectors: links from each to the next ones, without those that close a circle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            batch = table.to_batches()[0] if table.num_rows else batch
            held = batch.slice(max(0, batch.num_rows - NEIGHBOURS))
            ids = batch.column("vec_id").to_numpy()
            kind = np.array(batch.column("pass")) * 1_000_000 + np.array(batch.column("length"))
            links = []
            for a, b in _runs(kind):
                x, group = _matrix(batch.column("embedding").slice(a, b - a)), np.arange(b - a)
                for step in range(1, min(NEIGHBOURS, b - a - 1) + 1):
                    near = np.einsum("ij,ij->i", x[:-step], x[step:]) >= least
                    for i in np.flatnonzero(near & (group[:-step] != group[step:])):
                        if group[i] != group[i + step]:
                            links.append((ids[a + i], ids[a + i + step]))
                            group[group == group[i + step]] = group[i]
            yield pa.RecordBatch.from_pydict({"src": pa.array([x for x, _ in links], pa.int64()),
                                              "dst": pa.array([x for _, x in links], pa.int64())})

    return run


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *cuts], [*cuts, len(values)])) if len(values) else []


def _count_links(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x, own, copies = _matrix(table["embedding"].chunk(0)), table["own"].to_numpy(), table["copies"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        near, count = x[a] @ x[b].T >= least, np.zeros(len(x), np.int64)
        if low == high:
            np.fill_diagonal(near, False)
            count[a] = near @ copies[b]
        else:
            count[a], count[b] = near @ copies[b], copies[a] @ near
        return pa.table({"vec_id": table["vec_id"], "n": count})

    return run


def near_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vec_id`` and ``embedding``: ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of at least ``least``; ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks the vector
    with that id. Null, empty and zero vectors and those with null or non-finite components link
    with nothing; neither do vectors of different lengths. Rows that repeat a ``vec_id`` count as
    one vector, of unequal ones the least.
    """
    whole = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
                   "and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    good = vectors.filter("vec_id is not null").filter(whole).select(
        F.col("vec_id").cast("long"), F.size("embedding").alias("length"),
        F.col("embedding").cast("array<double>")).groupBy("vec_id", "length").agg(F.min("embedding").alias("embedding"))
    # One row for all equal vectors, under their smallest id.
    distinct = cut_lineage(good.groupBy("embedding", "length").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    count, length = distinct.agg(F.count("*"), F.max("length")).first()
    some = distinct.filter(F.col("length") == length).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
    sample = _matrix(some.select("embedding").toArrow()["embedding"].combine_chunks()) if count else np.ones((1, 1))
    keyed = distinct.select("vec_id", "length", "embedding").mapInArrow(
        _sort_keys(*plan_passes(count, sample, least)),
        "pass int, key long, vec_id long, length int, embedding array<double>")
    order = ["pass", "length", "key", "vec_id"]
    links = (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_compare_neighbours(least), "src long, dst long"))
    groups = cut_lineage(connected_components(distinct, links, "vec_id"))
    others = (deal_blocks(distinct.join(groups, "vec_id"), "component", "vec_id", BLOCK_VECTORS)
              .select("component", "low", "high", "own", "vec_id", "copies", "embedding")
              .groupBy("component", "low", "high").applyInArrow(_count_links(least), "vec_id long, n long")
              .groupBy("vec_id").agg(F.sum("n").alias("others")))
    found = distinct.join(groups, "vec_id", "left").join(others, "vec_id", "left").select(
        "embedding", F.coalesce("component", "vec_id").alias("component"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    by_id = good.join(found, "embedding").select("vec_id", "component", "n_links")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(by_id, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def near_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among the ``embeddings`` table."""
    return near_vectors(read(spark, base_dir, "embeddings"))
