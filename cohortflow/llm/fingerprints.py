"""Similarity fingerprints of whole texts from their least probable byte windows.

Every 64-byte window has an entropy. How rare its entropy is among all windows of all documents
ranks the window; of each run of neighbouring windows the rarest one gets a point, and windows with
enough points are the text's features. They are inserted into a chain of Bloom filters of fixed
size, a new one whenever the last is full. Two fingerprints are compared by the bits their filters
share, beyond what chance would give.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.arrays import slices, span_hashes, utf8
from cohortflow.llm.tables import read

WINDOW = 64             # bytes in a window, and windows in a run
_SHORT = 8              # bytes in a window of a text without features
POINTS = 16             # that make a window a feature
FILTER_BYTES = 256
FILTER_FEATURES = 160   # after which the next filter of the chain begins
_HASHES = 5
_LEVELS = 1024          # of entropy, from 0 to 6 bits
_WEAK = 170             # windows below this level repeat a few bytes and tell nothing
_SLICE = 1 << 20

_COUNTS = np.arange(WINDOW + 2)
_PART = np.zeros(WINDOW + 2, np.int64)
_PART[1:] = np.rint(_COUNTS[1:] * np.log2(_COUNTS[1:]) * (1 << 20))
_STEP = np.diff(_PART)  # what one more of n equal bytes adds


def _entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that starts at each byte but the last 63."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for back in range(1, WINDOW):         # equal bytes among the 63 before and the 63 after
        same = data[back:] == data[:-back]
        before[back:] += same
        after[:-back] += same
    first = _PART[np.bincount(data[:WINDOW], minlength=256)].sum()
    change = _STEP[before[WINDOW:]] - _STEP[after[:n - 1]]
    total = np.concatenate([[first], first + np.cumsum(change)])
    top = 6 * WINDOW << 20
    return (top - total) * (_LEVELS - 1) // top


def _pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for a in range(0, max(len(data) - WINDOW + 1, 0), _SLICE):
        yield a, _entropy_levels(data[a:a + _SLICE + WINDOW - 1])


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = np.zeros(_LEVELS, np.int64)
    for batch in slices(batches, size=2 << 20):
        data, offsets = utf8(batch.column("text"))
        inside = _inside(offsets, WINDOW)
        for a, level in _pieces(data):
            count += np.bincount(level[inside[a:a + len(level)]], minlength=_LEVELS)
    yield pa.RecordBatch.from_pydict({"level": np.arange(_LEVELS), "n": count})


def _inside(offsets: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` bytes from each byte on belong to one text."""
    inside = np.ones(offsets[-1], bool)
    for border in offsets[1:]:
        inside[max(0, border - size + 1):border] = False
    return inside


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level, rarest first, counted over all windows of all texts."""
    counts = (docs.select("text").mapInArrow(_count_levels, "level long, n long")
              .groupBy("level").agg(F.sum("n").alias("n")).collect())
    n = np.zeros(_LEVELS, np.int64)
    for row in counts:
        n[row["level"]] = row["n"]
    rank = np.empty(_LEVELS, np.int64)
    rank[np.lexsort((np.arange(_LEVELS), n))] = np.arange(_LEVELS)
    rank[:_WEAK] = _LEVELS
    return rank


def fingerprints(texts: list[str | None], rank: np.ndarray) -> list[np.ndarray]:
    """A chain of filters (a row each) per text; a null or empty text has none.

    A text without any feature, such as one too short for a run of windows or one of few distinct
    bytes, has all its windows of 8 bytes inserted instead.
    """
    data, offsets = utf8(pa.array(texts, pa.string()))
    chosen = []
    if len(data) >= 2 * WINDOW:
        key = np.concatenate([rank[level] for _, level in _pieces(data)])
        key = (key << 40) + np.arange(len(key))
        least = key
        for step in (1, 2, 4, 8, 16, 32):            # the rarest of 64 neighbours, the first of equals
            least = np.minimum(least[:-step], least[step:])
        least = least[_inside(offsets, 2 * WINDOW - 1)[:len(least)]]
        points = np.bincount(least & ((1 << 40) - 1), minlength=len(key))
        chosen = np.flatnonzero((points >= POINTS) & (key < _LEVELS << 40))
    chosen = np.asarray(chosen, np.int64)
    size = np.diff(offsets)
    cuts = np.searchsorted(chosen, offsets)
    chains = [_chain(x) for x in np.split(span_hashes(data, chosen, chosen + WINDOW), cuts[1:-1])]
    for k in np.flatnonzero((size > 0) & (np.diff(cuts) == 0)):
        short = min(_SHORT, int(size[k]))
        start = np.arange(offsets[k], offsets[k + 1] - short + 1)
        chains[k] = _chain(span_hashes(data, start, start + short))
    return chains


def _chain(features: np.ndarray) -> np.ndarray:
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    filters = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BYTES * 8), np.uint8)
    which = np.arange(len(features)) // FILTER_FEATURES
    for k in range(_HASHES):
        filters[which, ((features >> np.uint64(11 * k)) & np.uint64(2047)).astype(np.int64)] = 1
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (no more shared bits than by chance) to 1 (the shorter chain is found in the other).

    Each filter of the shorter chain counts with its best match, weighted by its bits. Two empty
    chains are alike, an empty one and another are not.
    """
    if len(a) == 0 or len(b) == 0:
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    bits_a, bits_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for row, bits in zip(a, bits_a, strict=True):
        shared = np.bitwise_count(row & b).sum(1, dtype=np.int64)
        chance = bits * bits_b / (FILTER_BYTES * 8)
        most = np.minimum(bits, bits_b)
        total += bits * np.max(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1))
    return float(total / bits_a.sum())


def _next_in_order(docs: DataFrame) -> DataFrame:
    """Rows in order of falling ``doc_id`` within each ``part``, and after them the next part's first.

    That guest has ``guest`` set. The last part's guest is the first row of all.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size >> 23)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5],
                                        100 * parts)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda c: c < F.col("doc_id")))
    docs = docs.withColumn("part", part)
    first = {r["part"]: r["id"] for r in docs.groupBy("part").agg(F.max("doc_id").alias("id")).collect()}
    order = sorted(first, reverse=True)
    host = dict(zip([first[p] for p in order[1:] + order[:1]], order))
    rows = docs.withColumn("guest", F.lit(False))
    if host:
        place = F.create_map(*[F.lit(x) for pair in host.items() for x in pair])
        rows = rows.unionByName(docs.filter(F.col("doc_id").isin(list(host))).dropDuplicates(["doc_id"])
                                .withColumn("part", place[F.col("doc_id")])
                                .withColumn("guest", F.lit(True)))
    return rows.repartitionByRange(len(order) or 1, "part").sortWithinPartitions(
        "part", "guest", F.desc("doc_id"))


def _describe(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, last = ranks.value, None
        for batch in slices(batches, size=1 << 20):
            rows = batch.to_pylist()
            chains = fingerprints([r["text"] for r in rows], rank)
            rows = [r | {"chain": c} for r, c in zip(rows, chains, strict=True)]
            rows = rows if last is None else [last, *rows]
            last = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a["part"] == b["part"]]
            edited = []
            for a, b in pairs:
                text, more = a["text"] or "", b["text"] or ""
                half = len(text) // 2
                edited.append(text[:len(text) - half] + more[:half])
            out = {name: [] for name in _RESULT}
            for (a, b), text, chain in zip(pairs, edited, fingerprints(edited, rank), strict=True):
                for name, value in zip(_RESULT, (
                        a["doc_id"], len(a["text"] or ""), hashlib.sha256(text.encode()).hexdigest(),
                        _text(a["chain"]), _text(chain), likeness(a["chain"], chain),
                        likeness(a["chain"], b["chain"])), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema(_RESULT))

    return run


_RESULT = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(),
           "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(),
           "near_next": pa.float64()}


def _text(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def fingerprint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and how they hold up when half of a text is replaced.

    The edited text takes its second half from the beginning of the next document, in order of
    falling ``doc_id``; the last document is followed by the first.
    """
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    ranks = spark.sparkContext.broadcast(rarity_ranks(docs))
    return _next_in_order(docs).mapInArrow(
        _describe(ranks), "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
