"""Personal data in whole texts, found by labelers whose reliability is estimated without labels.

Exact patterns give the base spans, which always stay. Looser patterns propose further ones:
phone numbers without a country code, and addresses with "(at)" for "@". For every span, labelers
of three sorts vote for or against, or abstain: patterns, gazetteers and the words before it.

How often each combination of votes occurs in all documents is all that learning needs.
Expectation-maximisation estimates from it how far each labeler can be trusted, and a logistic
classifier of votes and span features is fitted to the resulting probabilities. It decides about
the proposed spans.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.arrays import slices
from cohortflow.llm.tables import read

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_HIDDEN_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[](?:at|AT)[)\]] ?(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}")
_LOCAL_PHONE = re.compile(r"(?<![0-9.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")

# Gazetteers: common top-level domains, first digits of payment cards, country calling codes.
_TOP_LEVEL = frozenset("com org net edu gov io info de fr es uk eu in br it nl ch at".split())
_CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "36", "38")
_CALLING_CODES = ("1", "33", "34", "39", "44", "49", "55", "61", "81", "86", "91")
# Words that announce a span of each kind.
_CONTEXT = {
    "email": re.compile(r"mail|contact|write|reach|correo|courriel|kontakt", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|login|from", re.I),
    "card": re.compile(r"card|visa|master|pay|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|ring|appel|anruf|llam", re.I),
}
_REACH = 30    # characters before a span that the context labeler reads


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for chain in _DOTTED.finditer(text):
        parts, start = chain.group().split("."), chain.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in four):
                yield start, end
            start = end + 1


def _numbers(text: str, pattern: re.Pattern, least: int, most: int, luhn: bool) -> Iterator[tuple[int, int]]:
    for found in pattern.finditer(text):
        digits = "".join(_DIGITS.findall(found.group()))
        if least <= len(digits) <= most and (not luhn or _luhn(digits)):
            yield found.span()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points of all exact matches; ``kind`` counts from 0 in KINDS."""
    if not _DIGITS.search(text) and "@" not in text:
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(s, 1, e) for s, e in _addresses(text)]
    found += [(s, 2, e) for s, e in _numbers(text, _CARD, 14, 19, True)]
    found += [(s, 3, e) for s, e in _numbers(text, _PHONE, 10, 15, False)]
    return sorted(found)


def _proposed(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    found = [(*m.span(), 3) for m in _LOCAL_PHONE.finditer(text)]
    if "at)" in text or "at]" in text or "AT)" in text or "AT]" in text:
        found += [(*m.span(), 0) for m in _HIDDEN_EMAIL.finditer(text)]
    taken = np.array([(s, e) for s, _, e in base]).reshape(-1, 2)
    return [(s, k, e) for s, e, k in sorted(found) if not ((taken[:, 0] < e) & (taken[:, 1] > s)).any()]


def _votes(text: str, start: int, kind: int, end: int, exact: bool) -> tuple[int, ...]:
    """The kind, the pattern, gazetteer and context labelers' votes (1, 0 or -1), and two features."""
    span, before = text[start:end], text[max(0, start - _REACH):start]
    digits = "".join(_DIGITS.findall(span))
    if kind == 0:
        known = 1 if span.rsplit(".", 1)[-1].lower() in _TOP_LEVEL else -1
    elif kind == 1:
        known = -1 if digits[0] == "0" else 1
    elif kind == 2:
        known = 1 if digits.startswith(_CARD_STARTS) else -1
    else:
        known = (1 if digits.startswith(_CALLING_CODES) else -1) if span[0] == "+" else 0
    context = 1 if _CONTEXT[KINDS[kind]].search(before) else 0
    apart = int(start == 0 or not text[start - 1].isalnum()) + int(
        end == len(text) or not text[end].isalnum())
    return kind, 1 if exact else -1, known, context, apart, min(len(span) // 8, 4)


def _features(votes: np.ndarray) -> np.ndarray:
    kind = np.eye(len(KINDS))[votes[:, 0]]
    return np.column_stack([np.ones(len(votes)), votes[:, 1:4], votes[:, 3:4] * kind, kind,
                            votes[:, 4] - 1, votes[:, 5] / 4])


def learn(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of the span classifier, from distinct vote rows and how often each occurs."""
    if len(votes) == 0:
        return np.zeros(_features(np.zeros((1, 6), int)).shape[1])
    cast = votes[:, 1:4] + 1
    # How likely each labeler votes against, abstains or votes for: on false spans, on true ones.
    trust = np.array([[[0.5, 0.3, 0.2]] * 3, [[0.2, 0.3, 0.5]] * 3])
    prior = 0.5
    for _ in range(rounds):
        like = np.array([np.prod([trust[y, j, cast[:, j]] for j in range(3)], axis=0) for y in (0, 1)])
        true = prior * like[1] / (prior * like[1] + (1 - prior) * like[0])
        weight = np.array([(1 - true) * count, true * count])
        prior = np.clip(weight[1].sum() / count.sum(), 0.05, 0.95)
        for y in (0, 1):
            for j in range(3):
                seen = np.bincount(cast[:, j], weight[y], 3) + 1
                trust[y, j] = seen / seen.sum()
    x, share = _features(votes), count / count.sum()
    w = np.zeros(x.shape[1])
    for _ in range(500):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 2.0 * (x.T @ (share * (p - true)) + 1e-3 * w)
    return w


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            if text:
                base = base_spans(text)
                counts.update(_votes(text, *s, True) for s in base)
                counts.update(_votes(text, *s, False) for s in _proposed(text, base))
    yield pa.RecordBatch.from_pydict({"votes": pa.array([list(v) for v in counts], pa.list_(pa.int32())),
                                      "n": pa.array(counts.values(), pa.int64())})


def fit(docs: DataFrame) -> np.ndarray:
    """The span classifier's weights, from the votes on all spans of all documents."""
    counts = (docs.select("text").mapInArrow(_count_votes, "votes array<int>, n long")
              .groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect())
    return learn(np.array([r["votes"] for r in counts]).reshape(-1, 6), np.array([r["n"] for r in counts]))


def all_spans(text: str | None, weights: np.ndarray) -> tuple[list, list]:
    """The base spans, and all spans that stay, each sorted."""
    if not text:
        return [], []
    base = base_spans(text)
    more = _proposed(text, base)
    if more:
        score = _features(np.array([_votes(text, *s, False) for s in more])) @ weights
        more = [s for s, x in zip(more, score, strict=True) if x > 0]
    return base, sorted(base + more)


def _digest(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document: counts of base spans by kind, a digest of them, and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive. Null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [all_spans(t, weights) for t in batch.column("text").to_pylist()]
            counts = np.array([np.bincount([k for _, k, _ in base], minlength=4) for base, _ in found])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **{f"n_{k}": counts[:, i] for i, k in enumerate(KINDS)},
                "base_sha256": [hashlib.sha256(_digest(base).encode()).hexdigest() for base, _ in found],
                "spans": [_digest(spans) for _, spans in found]})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact_text(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t and redact_text(t, all_spans(t, weights)[1]) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names], names)

    return docs.mapInArrow(run, docs.schema)


def private_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    docs = read(spark, base_dir, "documents")
    return find(docs, fit(docs))
