"""Language identification with interpolated Kneser-Ney character models.

One model per language gives each character of a text a probability from the three characters
before it. The language with the lowest cross-entropy per character wins; a text that even the
winner finds far more surprising than held-back texts of that language is rejected.

All languages share one sorted array of n-gram keys per order, with a column of log-probabilities
each, so a text is looked up once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.arrays import slices
from cohortflow.llm.tables import read

ORDER = 4                 # characters in the longest n-gram
TEXTS_PER_LANGUAGE = 3000  # bound of the sample that a model is fitted on
UNKNOWN = "und"
_BITS = 12                # of a character's code within an n-gram key
_MASK = (1 << _BITS) - 1
_FEW = 40                 # texts of a language below which all are counted
_SLACK = 1.5              # nats a character beyond the calibrated limit before a text is rejected
_WIDE = _BITS * np.log(2) / 2   # limit without calibration: half of what random characters have
_SLICE = 1 << 18          # bytes of text looked up at once, which takes about 70 times as much memory


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """A 12-bit code for every lower-cased letter; 0 for all other characters."""
    code = np.zeros(0x110000, np.int64)
    for c in range(0x110000):
        letter = chr(c)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            code[c] = low if low <= _MASK else 1 + low * 40503 % _MASK
    return code


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all texts with single gaps (0), the n + 1 text offsets, letters per text."""
    joined = " ".join(t or "" for t in texts) + " "
    point = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    code = _codes()[point]
    keep = code > 0
    letters = np.concatenate([[0], np.cumsum(keep)])[np.append(0, ends)]
    keep[1:] |= code[:-1] > 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[np.append(0, ends)]
    return code[keep], offsets, np.diff(letters)


def _grams(code: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each character, the key of the ``ORDER`` characters that end with it."""
    key = code.copy()
    for back in range(1, ORDER):
        before = np.zeros_like(code)
        before[back:] = code[:-back]
        for k in range(back):                     # nothing stands before a text
            first = offsets[:-1] + k
            before[first[first < offsets[1:]]] = 0
        key |= before << (_BITS * back)
    return key


@dataclass
class LanguageModel:
    languages: list[str]
    keys: list[np.ndarray]          # by order, from 1: sorted n-gram keys
    log_p: list[np.ndarray]         # their log-probabilities, a column a language
    contexts: list[np.ndarray]      # sorted keys of what stands before the last character
    back_off: list[np.ndarray]      # log-weights of the next shorter order after them
    limit: np.ndarray | None = None  # highest usual cross-entropy, by language

    def _log_probabilities(self, key: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full((len(key), len(self.languages)), -np.log(_MASK + 1))
        at = np.minimum(np.searchsorted(self.keys[order - 1], key), len(self.keys[order - 1]) - 1)
        out = self.log_p[order - 1][at]
        missing = np.flatnonzero(self.keys[order - 1][at] != key)
        if len(missing):
            rest = key[missing]
            lower = self._log_probabilities(rest & ((1 << _BITS * (order - 1)) - 1), order - 1)
            context, known = rest >> _BITS, self.contexts[order - 1]
            at = np.minimum(np.searchsorted(known, context), len(known) - 1)
            out[missing] = lower + np.where((known[at] == context)[:, None],
                                            self.back_off[order - 1][at], 0)
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character by text and language; letters by text."""
        code, offsets, letters = _letters(texts)
        total = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets) > 0)
        if len(filled):
            log_p = self._log_probabilities(_grams(code, offsets), ORDER)
            total[filled] = np.add.reduceat(log_p, offsets[filled], axis=0, dtype=np.float64)
        return -total / np.maximum(np.diff(offsets), 1)[:, None], letters


def _estimate(gram: np.ndarray, count: np.ndarray, languages: list[str]) -> LanguageModel:
    """Interpolated Kneser-Ney estimates from counts (a column a language) of distinct keys."""
    tables = [(gram, count)]
    for order in range(ORDER - 1, 0, -1):         # lower orders count distinct left neighbours
        longer, seen = tables[0]
        short, which = np.unique(longer & ((1 << _BITS * order) - 1), return_inverse=True)
        kinds = np.stack([np.bincount(which, seen[:, k] > 0) for k in range(len(languages))], 1)
        tables.insert(0, (short, kinds))
    model = LanguageModel(languages, [], [], [], [])
    lower = None
    for order, (key, n) in enumerate(tables, 1):
        once, twice = (n == 1).sum(0), (n == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
        context, which = np.unique(key >> _BITS, return_inverse=True)
        add = lambda x: np.stack([np.bincount(which, x[:, k]) for k in range(len(languages))], 1)
        total, kinds = add(n), add(n > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if lower is None:
            below = np.full(n.shape, 1 / (_MASK + 1))
        else:
            below = lower[np.searchsorted(model.keys[-1], key & ((1 << _BITS * (order - 1)) - 1))]
        lower = np.maximum(n - discount, 0) / np.maximum(total, 1)[which] + weight[which] * below
        model.keys.append(key)
        model.log_p.append(np.log(lower).astype(np.float32))
        model.contexts.append(context)
        model.back_off.append(np.log(weight).astype(np.float32))
    return model


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=_SLICE):
        language = np.array(batch.column("lang").to_pylist(), object)
        for name in sorted(set(language)):
            texts = [t for t, x in zip(batch.column("text").to_pylist(), language, strict=True)
                     if x == name]
            code, offsets, _ = _letters(texts)
            gram, count = np.unique(_grams(code, offsets), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(gram), pa.string()),
                                              "gram": gram, "n": count})


def _judge(m: LanguageModel, texts: list[str | None]) -> dict[str, np.ndarray]:
    """The columns that ``identify`` adds, for some texts."""
    if not m.languages:
        n = len(texts)
        return {"lang_pred": np.full(n, UNKNOWN, object), "score": np.zeros(n), "cross_entropy": np.zeros(n),
                "accepted": np.zeros(n, bool)}
    entropy, letters = m.cross_entropy(texts)
    best = entropy.argmin(1)
    least = entropy[np.arange(len(best)), best]
    # Neighbouring characters are no independent evidence: it grows with their square root.
    odds = np.exp(-(entropy - least[:, None]) * np.sqrt(letters)[:, None])
    found = letters > 0
    limit = np.inf if m.limit is None else m.limit[best] + _SLACK + 4 / np.sqrt(np.maximum(letters, 1))
    return {"lang_pred": np.where(found, np.array(m.languages, object)[best], UNKNOWN),
            "score": np.where(found, 1 / odds.sum(1), 0.0), "cross_entropy": least,
            "accepted": found & (least <= limit)}


def _identify(model, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE):
            new = _judge(model.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *map(pa.array, new.values())], [*names, *new])

    return run


def fit(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from ``text`` and non-null ``lang`` of about ``texts`` rows a language.

    The sample is drawn by a hash of the text, so it is the same in every run, and repeated texts
    count once. Half of it is counted; the cross-entropies of the other half calibrate the rejection
    limit. Of a language with few texts all are counted, and only texts that read almost like random
    characters are rejected. Without any labelled text the model knows no language, and every text is
    ``und``.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("text", "lang").filter("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], [], [], [], [])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts / max(n, 1)))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.filter(draw < share[F.col("lang")]).dropDuplicates(["lang", "text"])
    few = [k for k, n in sizes.items() if n < _FEW]
    half = F.when(F.col("lang").isin(few), 0).otherwise(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)))
    counts = (sample.filter(half == 0).mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    column = np.searchsorted(languages, counts["lang"].to_numpy())
    gram, which = np.unique(counts["gram"].to_numpy(), return_inverse=True)
    table = np.zeros((len(gram), len(languages)))
    table[which, column] = counts["n"].to_numpy()
    model = _estimate(gram, table, languages)
    usual = {r["lang_pred"]: r["limit"] for r in identify(
        sample.filter(half == 1).select("text"), model, []).groupBy("lang_pred").agg(
            F.percentile_approx("cross_entropy", 0.995).alias("limit")).collect()}
    model.limit = np.array([_WIDE if x in few else usual.get(x, _WIDE) for x in languages])
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted`` to the columns ``keep``.

    ``keep`` names the columns to carry (all by default; names of the new columns may not be among
    them). A null text or one without letters gets ``und``, score 0 and is not accepted. Ties go
    to the language first in code-point order.
    """
    keep = docs.columns if keep is None else keep
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        _identify(docs.sparkSession.sparkContext.broadcast(model), keep),
        schema + "lang_pred string, score double, cross_entropy double, accepted boolean")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` that ``identify`` accepts, with their columns as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE):
            yield batch.filter(pa.array(_judge(sent.value, batch.column("text").to_pylist())["accepted"]))

    return docs.mapInArrow(run, docs.schema)


def fold(column: str, folds: int) -> Column:
    """A fixed fold for each value, from 0."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from two of three folds of ``documents``."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.filter(fold("doc_id", 3) != 1))
    return identify(docs, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "cross_entropy",
        "accepted")
