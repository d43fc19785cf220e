"""Text quality from trusted good texts and unlabelled ones (positive-unlabelled learning).

Nobody marks bad text. The classifier sees texts known to be good and texts from the web, of which
an estimated share (the class prior) is good too. It minimises the non-negative risk estimate of
Kiryo et al. (2017): the loss on unlabelled texts as negatives, less what the good ones among them
cause, but never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.arrays import slices, span_hashes, utf8, word_spans
from cohortflow.llm.language import fold
from cohortflow.llm.tables import read

SAMPLE = 20_000         # bound on good and on unlabelled texts that the classifier is fitted on
THRESHOLD = 0.3

_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = 1                                             # small letters
_CLASS[65:91] = 2                                              # capitals
_CLASS[48:58] = 3                                              # digits
_CLASS[[ord(c) for c in ".,;:'\"?()-"]] = 4                    # usual punctuation
_CLASS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 5        # other signs
_CLASS[10] = 6


def features(column: pa.Array) -> np.ndarray:
    """A row of shares per text, each from 0 to 1; all 0 for a null or empty text."""
    data, offsets = utf8(column)
    size = np.maximum(np.diff(offsets), 1)
    kind = _CLASS[data]
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    out = [np.bincount(text[kind == k], minlength=len(column)) / size for k in range(2, 7)]
    start, end, at = word_spans(data, offsets)
    words, count = span_hashes(data, start, end), np.maximum(np.diff(at), 1)
    owner = np.repeat(np.arange(len(column)), np.diff(at))
    share = lambda mark: np.bincount(owner, mark, len(column)) / count
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    letter = lambda where: kind[where] if len(where) else np.zeros(0, np.int64)
    loud = (letter(start) == 2) & (letter(np.minimum(start + 1, end - 1)) == 2)
    out += [share(same), share(loud), share(letter(end - 1) == 5), share(end - start == 1),
            share(end - start > 20)]
    order = np.lexsort((words, owner))
    repeated = np.zeros(len(words), bool)
    repeated[1:] = (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out += [np.bincount(owner[order], repeated, len(column)) / count,
            np.minimum(np.log1p(np.diff(at)) / 12, 1)]
    return np.stack(out, 1)


def _expand(x: np.ndarray) -> np.ndarray:
    """Square roots too, since a small share of junk already matters."""
    return np.column_stack([x, np.sqrt(x)])


class QualityModel:
    """A logistic classifier over standardised features; it scores 0.5 if there was nothing to learn."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray):
        if not len(good) or not len(unlabelled):
            width = 2 * good.shape[1]
            self.mean, self.scale, self.weights = np.zeros(width), np.ones(width), np.zeros(width + 1)
            return
        good, unlabelled = _expand(good), _expand(unlabelled)
        both = np.concatenate([good, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 1e-6
        good, unlabelled = self._inputs(good), self._inputs(unlabelled)
        self.weights = self._fit(good, unlabelled, None)
        self.prior = self._share_of_good(good @ self.weights, unlabelled @ self.weights)
        self.weights = self._fit(good, unlabelled, self.prior)

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])

    @staticmethod
    def _share_of_good(good: np.ndarray, unlabelled: np.ndarray) -> float:
        """The largest share at which good texts nowhere outnumber all unlabelled ones.

        Above each score there must be at least that share times the good texts; the upper tails
        that hold a tenth of the good texts or more are compared.
        """
        cuts = np.quantile(good, np.linspace(0, 0.9, 91))
        above = [(unlabelled >= c).mean() / (good >= c).mean() for c in cuts]
        return float(np.clip(min(above), 0.05, 0.98))

    @staticmethod
    def _fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> np.ndarray:
        """Without a prior, unlabelled texts simply count as bad."""
        w, first, second = np.zeros(good.shape[1]), 0.0, 0.0
        for step in range(1, 1501):
            p, u = (1 / (1 + np.exp(-x @ w)) for x in (good, unlabelled))
            as_good, as_bad = good.T @ (p - 1) / len(good), good.T @ p / len(good)
            rest = unlabelled.T @ u / len(unlabelled)
            if prior is None:
                slope = as_good + rest
            else:
                loss = lambda q: -np.log(np.maximum(1 - q, 1e-12)).mean()
                bad = loss(u) - prior * loss(p)
                slope = prior * as_good + rest - prior * as_bad if bad >= 0 else prior * as_bad - rest
            slope = slope + 1e-3 * w
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            w = w - 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return w

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._inputs(_expand(x)) @ self.weights))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=2 << 20):
        x = features(batch.column("text"))
        yield pa.RecordBatch.from_pydict({"x": pa.array(list(x), pa.list_(pa.float64()))})


def _sample(docs: DataFrame, most: int) -> np.ndarray:
    """Features of about ``most`` texts at most, drawn by a hash of their id."""
    n = docs.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    rows = docs.filter(draw < most / n if n else F.lit(False)).select("text")
    column = rows.mapInArrow(_describe, "x array<double>").toArrow()["x"]
    width = features(pa.array([None], pa.string())).shape[1]
    return np.array(column.combine_chunks().flatten(), float).reshape(len(column), width)


def fit(good: DataFrame, unlabelled: DataFrame, most: int = SAMPLE) -> QualityModel:
    """A model from the ``text`` of good and of unlabelled documents, ``most`` of each at most.

    With no text of one sort there is nothing to learn, and every text scores 0.5.
    """
    return QualityModel(_sample(good, most), _sample(unlabelled, most))


def score(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=2 << 20):
            found = sent.value.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out of learning."""
    docs, labels = (read(spark, base_dir, name) for name in ("documents", "labels"))
    learn = docs.select("doc_id", "text").filter(fold("doc_id", 5) != 0)
    good = labels.filter("quality = 1").select("doc_id").distinct()
    model = fit(learn.join(good, "doc_id", "left_semi"), learn)
    return score(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                                     "predicted")
