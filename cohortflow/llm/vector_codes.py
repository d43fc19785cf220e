"""Compression of vectors into short codes: one codebook entry for each part of a vector.

Components become integers, so every distance and mean is exact and a code does not depend on how the
rows were divided among machines. The nearest entry is found by slicing and intersecting: for each
dimension, the entries' coordinates are sorted, and the entries before each place form a 64-bit mask.
A radius selects a range of coordinates in every dimension; two masks give the entries in the range,
and the intersection over all dimensions leaves the few candidates whose distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tables import read
from cohortflow.session import cut_lineage

PARTS = 16
ENTRIES = 64               # in a part's codebook; one bit each in a mask
ROUNDS = 2
STEPS = 256                # integer steps in a component's unit
_MOST = 1 << 26            # integer components below this keep every sum of squares exact
_ROWS = 8192               # vectors that are compared at once
_HOT = 1000                # a label with more than one of so many rows is looked up without a shuffle


class Codebook:
    """The entries of one part, as rows of integers, with their sorted coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, 0).T.copy()
        masks = np.zeros((entries.shape[1], len(entries) + 1), np.uint64)
        masks[:, 1:] = np.bitwise_or.accumulate(np.uint64(1) << order.T.astype(np.uint64), axis=1)
        self.masks = masks
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        gaps = np.where(gaps > 0, gaps, gaps.max()).min(1)
        self.radius = int(np.sqrt(np.median(gaps))) + 1

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask for each row of ``parts``: the entries within its radius in every dimension."""
        found = np.full(len(parts), ~np.uint64(0))
        for x, coordinates, masks in zip(parts.T, self.coordinates, self.masks):
            found &= (masks[np.searchsorted(coordinates, x + radius, side="right")]
                      ^ masks[np.searchsorted(coordinates, x - radius, side="left")])
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, of equally near ones the first, and the squared distance."""
        entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        rows, radius = np.arange(len(parts)), np.full(len(parts), self.radius, np.int64)
        while len(rows):
            masks = self.candidates(parts[rows], radius)
            bits = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, candidate = np.nonzero(bits)
            distance = ((parts[rows[row]] - self.entries[candidate]) ** 2).sum(1)
            full = np.flatnonzero(masks)
            best = (np.minimum.reduceat(distance * ENTRIES + candidate, np.searchsorted(row, full))
                    if len(full) else np.zeros(0, np.int64))
            entry[rows[full]], error[rows[full]] = best % ENTRIES, best // ENTRIES
            # An entry outside the radius may be nearer than one that was found in a corner.
            wider = radius * 4
            wider[full] = np.ceil(np.sqrt(best // ENTRIES)).astype(np.int64) + 1
            again = np.ones(len(rows), bool)
            again[full] = best // ENTRIES > radius[full] ** 2
            rows, radius = rows[again], wider[again]
        return entry, error


def _integers(column: pa.Array) -> np.ndarray:
    """Rows of integer components, from a list column whose rows have one length."""
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if len(x) and np.abs(x).max() >= _MOST:
        raise ValueError(f"components must be smaller than {_MOST // STEPS}")
    return x.astype(np.int64).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for row in range(0, batch.num_rows, _ROWS):
            part = batch.slice(row, _ROWS)
            yield part, _integers(part.column("embedding"))


def _sums(entries: np.ndarray):
    """Per part and entry: how many vectors of a partition it is nearest to, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, width = [Codebook(e) for e in entries], entries.shape[2]
        counts, sums = np.zeros(entries.shape[:2], np.int64), np.zeros(entries.shape, np.int64)
        for _, x in _blocks(batches):
            for k, book in enumerate(books):
                part = x[:, k * width:(k + 1) * width]
                entry, _ = book.nearest(part)
                counts[k] += np.bincount(entry, minlength=len(counts[k]))
                np.add.at(sums[k], entry, part)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return run


def _codes(entries: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, width = [Codebook(e) for e in entries], entries.shape[2]
        for batch, x in _blocks(batches):
            found = [book.nearest(x[:, k * width:(k + 1) * width]) for k, book in enumerate(books)]
            code = np.stack([entry for entry, _ in found], 1).astype(np.uint8).tobytes().hex()
            code = [code[k:k + 2 * PARTS] for k in range(0, len(code), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()),
                 pa.array(sum(error for _, error in found), pa.int64())], ["vec_id", "label", "code", "error"])

    return run


def _first_vectors(kept: DataFrame) -> list[list[float]]:
    """The vectors of the smallest ids, of unequal vectors with one id the least."""
    ids = kept.filter("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(ENTRIES)
    last = ids.agg(F.max("vec_id")).first()[0]
    if last is None:
        return []
    rows = kept.filter(F.col("vec_id") <= F.lit(last)).groupBy("vec_id").agg(F.min("embedding").alias("v"))
    return [r["v"] for r in rows.orderBy("vec_id").collect()]


def fit(kept: DataFrame) -> np.ndarray:
    """Codebooks for vectors of one length, as an array of parts, entries and components.

    They start as the parts of the vectors with the smallest ids. In each round, every entry becomes
    the mean, rounded down, of the parts that it is nearest to.
    """
    first = np.array(_first_vectors(kept), np.float64)
    if not first.size or first.shape[1] % PARTS:
        raise ValueError(f"vectors cannot be cut into {PARTS} parts")
    entries = np.floor(first * STEPS).astype(np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    width = entries.shape[2]
    for _ in range(ROUNDS):
        sums = kept.select("embedding").mapInArrow(_sums(entries), "part long, entry long, n long, total array<long>")
        sums = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(
            F.sum(F.col("total")[k]).alias(f"total{k}") for k in range(width)))
        entries = entries.copy()
        for part, entry, n, *total in sums.collect():          # at most one row for each entry
            entries[part, entry] = [t // n for t in total]
    return entries


def _with_label_error(codes: DataFrame) -> DataFrame:
    """Adds the error summed over each label.

    At most ``_HOT`` labels can hold more than one of ``_HOT`` rows each, so these are broadcast; the
    rows of all others are joined by a shuffle in which no label is large.
    """
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    hot = F.col("n") * _HOT > codes.count()
    sums = sums.withColumnRenamed("label", "of")
    large, small = (F.broadcast(sums.filter(hot)).drop("n"), sums.filter(~hot).drop("n"))
    same = F.col("label").eqNullSafe(F.col("of"))
    rest = codes.join(large, same, "left_anti").join(small, same)
    return codes.join(large, same).unionByName(rest).drop("of")


def compress(vectors: DataFrame) -> DataFrame:
    """Per row of ``vec_id``, ``embedding`` and ``label``: ``code``, ``error`` and ``label_error``.

    ``code`` holds the nearest entry of each part in two hex digits; ``error`` is the squared distance
    to these entries in integer steps and ``label_error`` its sum over equal labels, nulls together.
    ``codebooks_sha256`` identifies the codebooks. Rows whose vector is null or empty, or holds null or
    non-finite components, are left out. Rows that repeat an id are coded each; rows without one are
    coded too but start no entry. All vectors must have one length, a multiple of the parts; an empty
    table gives an empty result.
    """
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").filter(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
        "and abs(x) < double('infinity'))")
    schema = kept.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    if kept.filter("vec_id is not null").isEmpty():
        none = vectors.sparkSession.createDataFrame([], schema.add("label_error", "long"))
        return none.drop("label").withColumn("codebooks_sha256", F.lit(""))
    entries = fit(kept)
    digest = sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    codes = cut_lineage(kept.mapInArrow(_codes(entries), schema))
    return _with_label_error(codes).select("vec_id", "code", "error", "label_error",
                                           F.lit(digest).alias("codebooks_sha256"))


def vector_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all vectors in the ``embeddings`` table."""
    return compress(read(spark, base_dir, "embeddings"))
