"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both token sequences of a text are cut where a token of each ends at the same byte. The cuts are found
by divide and conquer: a common end near the middle splits a stretch of tokens in two, and each half is
split again until no common end lies inside; what is left are the groups. Neither tokenizer joins a
word with the white space after it, so words are aligned once and remembered, and the groups of a text
are those of its words.

How often a pair of tokens is linked is counted over all texts. The pairs that make up more than a set
share of all links are few, so their counts go to every executor; the others are joined by a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm.arrays import lists, slices
from cohortflow.llm.byte_pairs import SPACE, TOKENIZER, byte_texts
from cohortflow.llm.pieces import MARK, MODEL, tokenizer_path
from cohortflow.llm.tables import read, send_file
from cohortflow.session import cut_lineage

MOST_WORDS = 600_000       # aligned words that a worker remembers
FREQUENT = 1 << 18         # a pair with more than one of so many links has its count sent to all executors
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def common_cuts(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the ends that are also in ``b``; both ascend, and ``last`` holds such places.

    The stretches between ``last`` are halved at the common end nearest to their middle, all at once.
    """
    low, high, found = np.concatenate([[0], last[:-1] + 1]), last, [last]
    while len(low):
        low, high = low[high > low], high[high > low]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        left, step = np.arange(len(low)), 0
        while len(left):
            for at in (middle[left] + step, middle[left] - step):
                at = np.where((at >= low[left]) & (at < high[left]), at, high[left])
                place = np.searchsorted(b, a[at])
                hit = (b[place] == a[at]) & (at < high[left])
                cut[left[hit]] = at[hit]
            step += 1
            left = left[(cut[left] < 0) & (step <= high[left] - low[left])]
        split = cut >= 0
        low, high, cut = low[split], high[split], cut[split]
        found.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
    return np.sort(np.concatenate(found))


class Aligner:
    """Aligns the tokens of a byte-level BPE file and a SentencePiece model; keeps the words it has seen."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")         # Spark runs a worker for each core
        self.bytes_of = [byte_texts(byte_file), []]
        self.byte_level = Tokenizer.from_file(byte_file)
        self.byte_level.encode_special_tokens = True
        self.pieces = model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            self.bytes_of[1].append(bytes([int(piece[3:5], 16)]) if model.is_byte(i)
                                    else piece.replace(MARK, " ").encode())
            if MARK in piece.lstrip(MARK) or "\n" in piece:
                raise ValueError(f"{piece_file}: pieces go over word borders")
        self.length = [np.array(list(map(len, texts))) for texts in self.bytes_of]
        # A word begins with a space or line end that follows other characters.
        self.words = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:(?![ \n])[{SPACE}]+[^{SPACE}]*)*|[{SPACE}]+").findall
        self.signed = [f"{i}{sign}" for i in range(max(map(len, self.length))) for sign in ",|;\n"]
        self.alone = [model.piece_to_id(MARK)]          # a space that ends a text
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str | None] = []                  # written out; None if the word has no tokens
        self.counts = np.zeros((0, len(_COUNTS)), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def _tokens(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [e.ids for e in self.byte_level.encode_batch_fast(words, add_special_tokens=False)]
        # The model puts a space before each text: the word's own, or one to take away again.
        b = self.pieces.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return a, [self.alone if w == " " else ids if w[0] == " " else ids[1:] for w, ids in zip(words, b)]

    def _changed(self, words: list[str], tokens: tuple[list[list[int]], ...]) -> set[int]:
        """Places of the words that either tokenizer does not give back."""
        text = "".join(words).encode()
        if all(b"".join(map(texts.__getitem__, chain.from_iterable(ids))) == text
               for texts, ids in zip(self.bytes_of, tokens)):
            return set()
        return {k for k, word in enumerate(words) for texts, ids in zip(self.bytes_of, tokens)
                if b"".join(map(texts.__getitem__, ids[k])) != word.encode()}

    def _learn(self, words: list[str]) -> None:
        tokens = self._tokens(words)
        changed = self._changed(words, tokens)
        kept = np.array([k for k in range(len(words)) if k not in changed], np.int64)
        counts, groups = np.zeros((len(words), len(_COUNTS)), np.int64), [None] * len(words)
        if len(kept):
            if changed:
                tokens = [[side[k] for k in kept] for side in tokens]
            ids = [np.array(list(chain.from_iterable(side)), np.int64) for side in tokens]
            last = [np.cumsum(list(map(len, side))) - 1 for side in tokens]       # of each word
            a, b = (np.cumsum(length[i]) for i, length in zip(ids, self.length))
            cuts = common_cuts(a, b, last[0])
            b_cuts = np.searchsorted(b, a[cuts])
            all_ends = np.union1d(a, b)               # two tokens overlap up to each end of either
            self.pairs = np.concatenate([self.pairs, ids[0][np.searchsorted(a, all_ends)] * len(self.length[1])
                                         + ids[1][np.searchsorted(b, all_ends)]])
            places = (*last, np.searchsorted(cuts, last[0]), np.searchsorted(all_ends, a[last[0]]))
            counts[kept] = np.stack([np.diff(x, prepend=-1) for x in places], 1)
            for k, text in zip(kept.tolist(), self._written(*ids, cuts, b_cuts, last[1])):
                groups[k] = text
        self.counts = np.concatenate([self.counts, counts])
        self.place.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups

    def _written(self, a: np.ndarray, b: np.ndarray, cuts: np.ndarray, b_cuts: np.ndarray,
                 last: np.ndarray) -> list[str]:
        """The groups of each word as ``a1,a2|b1;a3|b2``: every id is written with the sign after it."""
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[cuts], sign_b[b_cuts], sign_b[last] = 1, 2, 3
        order = np.empty(len(a) + len(b), np.int64)
        at_a, at_b = np.arange(len(a)), np.arange(len(b))
        order[at_a + np.append(0, b_cuts + 1)[np.searchsorted(cuts, at_a)]] = a * 4 + sign_a
        order[at_b + cuts[np.searchsorted(b_cuts, at_b)] + 1] = b * 4 + sign_b
        return "".join(map(self.signed.__getitem__, order.tolist())).split("\n")[:-1]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and written groups of each text; its distinct linked pairs with how often each is linked.

        The pairs of all texts come one after the other, and the last array says how many each text has.
        """
        if len(self.place) > MOST_WORDS:
            self._forget()
        words = [self.words(" " + text) if text else [] for text in texts]
        new = {w for row in words for w in row} - self.place.keys()
        if new:
            self._learn(list(new))
        at = [list(map(self.place.__getitem__, row)) for row in words]
        written = [list(map(self.groups.__getitem__, row)) for row in at]
        at = [row if None not in groups else [] for row, groups in zip(at, written)]
        written = [";".join(groups) if row else "" for row, groups in zip(at, written)]
        size = np.array(list(map(len, at)), np.int64)
        text, place = np.repeat(np.arange(len(texts)), size), np.array([k for row in at for k in row], np.int64)
        counts = np.zeros((len(texts), len(_COUNTS)), np.int64)
        full = np.flatnonzero(size)
        if len(full):
            counts[full] = np.add.reduceat(self.counts[place], (np.cumsum(size) - size)[full])
        links, end = self.counts[place, 3], np.cumsum(self.counts[:, 3])
        which = np.repeat(end[place] - np.cumsum(links), links) + np.arange(links.sum())
        linked = np.repeat(text, links) << 40 | self.pairs[which]
        linked, times = np.unique(linked, return_counts=True)
        return (counts, written, linked & ((1 << 40) - 1), times,
                np.bincount(linked >> 40, minlength=len(texts)))


@lru_cache(maxsize=1)
def _aligner(byte_name: str, piece_name: str) -> Aligner:
    return Aligner(SparkFiles.get(byte_name), SparkFiles.get(piece_name))


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per row of ``doc_id`` and ``text``, how the tokens of the whole text align.

    ``n_a``, ``n_b``: its tokens of either kind; ``n_groups``, ``n_links``: groups and overlapping token
    pairs; ``groups_sha256``: of the groups in order; ``pairs`` and ``times``: the distinct linked pairs,
    as first id * size of the second vocabulary + second id, and how often each is linked. Null and
    empty texts have no tokens, nor have texts that either tokenizer changes: counts are 0, the digest
    is empty. Repeated rows are aligned each, other columns left out.
    """
    names = [send_file(docs.sparkSession, path) for path in (byte_file, piece_file)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            counts, written, pairs, times, size = _aligner(*names).align(batch.column("text").to_pylist())
            digests = [sha256(text.encode()).hexdigest() if text else "" for text in written]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts.T), pa.array(digests, pa.string()),
                 lists(pairs, size), lists(times.astype(np.int32), size)],
                ["doc_id", *_COUNTS, "groups_sha256", "pairs", "times"])

    schema = ", ".join(f"{c} long" for c in ["doc_id", *_COUNTS])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"{schema}, groups_sha256 string, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """Per linked ``pair``: in how many texts it is, and whether no pair of its first id is in more."""
    counts = cut_lineage(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    first = F.floor(F.col("pair") / second_size).alias("first")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))         # one row for each id of a vocabulary
    return (counts.withColumn("first", first).join(F.broadcast(most), "first")
            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def _add_frequent(frequent):
    """Sums over the links of frequent pairs; each other pair comes as a row of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = frequent.value
        for batch in batches:
            size = batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False)
            pair, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            text, at = np.repeat(np.arange(len(size)), size), np.minimum(np.searchsorted(known, pair), len(known) - 1)
            hit = known[at] == pair
            sums = [np.bincount(text[hit], (times * x[at])[hit], len(size)).astype(np.int64) for x in (best, n)]
            row, rest = batch.column("row").to_numpy(), ~hit
            # The texts' own rows get pairs that do not exist, each another one.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([row, row[text[rest]]])), pa.array(np.concatenate([-1 - row, pair[rest]])),
                 pa.array(np.concatenate([np.zeros(len(row), np.int64), times[rest]])),
                 *(pa.array(np.concatenate([x, np.zeros(rest.sum(), np.int64)])) for x in sums)],
                ["row", "pair", "times", "n_best", "count_sum"])

    return run


def link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row`` of ``aligned``: ``n_best``, its links by pairs that are best, and ``count_sum`` over all."""
    spark, total = aligned.sparkSession, counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * FREQUENT > total              # so at most FREQUENT pairs
    table = counts.filter(often).toArrow()
    known = [np.array(table[c]).astype(np.int64) for c in ("pair", "n", "best")]
    order = np.argsort(known[0])
    known = [np.append(x[order], [last]) for x, last in zip(known, (1 << 62, 0, 0))]
    rows = aligned.select("row", "pairs", "times").mapInArrow(
        _add_frequent(spark.sparkContext.broadcast((known[0], known[1], known[2]))),
        "row long, pair long, times long, n_best long, count_sum long")
    rare = F.col("times") * F.coalesce("n", F.lit(0))
    return rows.join(counts.filter(~often), "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + rare).alias("count_sum"))


def token_links(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``align`` with ``n_best`` and ``count_sum``, from counts of linked pairs over all rows of ``docs``.

    A pair's count is the number of texts that link it. ``n_best`` is the number of links whose pair has
    the highest count of all pairs with the same first id; ``count_sum`` adds the counts of all links.
    """
    aligned = cut_lineage(align(docs, byte_file, piece_file).withColumn("row", F.monotonically_increasing_id()))
    size = sentencepiece.SentencePieceProcessor(model_file=piece_file).vocab_size()
    counted = link_counts(aligned, cut_lineage(pair_counts(aligned, size)))
    return aligned.join(counted, "row").select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")


def token_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How byte-level tokens and pieces align in every text of ``documents``."""
    return token_links(read(spark, base_dir, "documents"), tokenizer_path(TOKENIZER), tokenizer_path(MODEL))
