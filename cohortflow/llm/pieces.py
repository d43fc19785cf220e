"""SentencePiece encoding and decoding for BPE piece models, with work shared between words.

The encoding of a word's first characters ends with one certain piece, whatever follows. So the
distinct marked words of a batch are sorted, which puts words with a common beginning next to each
other as in a trie walked depth-first, and each word starts from the last piece found for the
characters it shares with the word before it. The next piece is the one that leads back to such a
state and that merging keeps apart from the piece before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.arrays import lists, slices
from cohortflow.llm.tables import read

MODEL = "piece_bpe_32k.model"
MARK = "▁"                # stands for a space in pieces
_MOST_WORDS = 350_000          # encoded words that a worker remembers


class PieceCoder:
    """Encodes words and decodes ids of the model in ``path``; keeps the words it has seen."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)]
        self.ids = {model.id_to_piece(i): i for i in ids if i not in set(special)}
        self.score = {model.id_to_piece(i): model.get_score(i) for i in self.ids.values()}
        self.byte = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) for i in special if model.is_byte(i)}
        self.byte_id = {b[0]: i for i, b in self.byte.items()}
        self.unknown = model.unk_id()
        self.text = [self.byte.get(i, b"" if i in special else model.id_to_piece(i)
                                   .replace(MARK, " ").encode()) for i in ids]
        # No piece goes on after a space that follows other characters, nor over a line end.
        self.split = re.compile(" *[^ \n]+| +|\n")
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids):
            raise ValueError(f"{path}: pieces go over word borders")
        # A piece that merging its own characters does not give never ends an encoding.
        self.usable = {p: i for p, i in self.ids.items() if self._merged(p) == [p]}
        self.length = [len(model.id_to_piece(i)) for i in ids] + [1]     # -1: one character
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.apart: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.found = array("i")
        self.ends = array("q", [0])

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored piece first, until none is left to merge."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives these two again; remembered by the caller."""
        if len(self.apart) > _MOST_WORDS:
            self.apart.clear()
        pair = [self.pieces[left], self.pieces[right]]
        return self._merged("".join(pair)) == pair

    def learn(self, words: set[str]) -> None:
        """Encode the marked words that are not known yet, in sorted order."""
        piece_of, is_apart, many, length = self.usable.get, self.apart.get, len(self.pieces), self.length
        last = [-1]                  # the last piece of each beginning of the word
        before = ""
        for word in sorted(words):
            same = len(os.path.commonprefix((word, before)))
            del last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                start = end - 1
                while start >= 0:
                    piece = piece_of(word[start:end])
                    if piece is not None:
                        left = last[start]
                        if left < 0:
                            break
                        fits = is_apart(left * many + piece)
                        if fits is None:
                            fits = self.apart[left * many + piece] = self._stay_apart(left, piece)
                        if fits:
                            break
                    elif start == end - 1:
                        piece = -1   # a character without a piece merges with nothing
                        break
                    start -= 1
                last.append(piece)
            end, parts = len(word), []
            while end:
                piece = last[end]
                parts.append(piece if piece >= 0 else word[end - 1])
                end -= length[piece]
            self.place[word] = len(self.ends) - 1
            for part in reversed(parts):
                if isinstance(part, int):
                    self.found.append(part)
                elif self.byte_id:
                    self.found.extend(self.byte_id[b] for b in part.encode("utf-8", "replace"))
                else:
                    self.found.append(self.unknown)
            self.ends.append(len(self.found))
            before = word

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if len(self.place) > _MOST_WORDS:
            self._forget()
        words = [self.split.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        new = {w for row in words for w in row} - self.place.keys()
        if new:
            marked = {w.replace(" ", MARK): w for w in new}
            self.learn(set(marked))
            for word, plain in marked.items():
                self.place[plain] = self.place.pop(word)
        at = np.fromiter((self.place[w] for row in words for w in row), np.int64)
        ends = np.array(self.ends, np.int64)
        start, size = ends[at], ends[at + 1] - ends[at]
        total = np.cumsum(size)
        ids = np.array(self.found, np.int32)[
            np.repeat(start - (total - size), size) + np.arange(total[-1] if len(at) else 0)] \
            if len(at) else np.zeros(0, np.int32)
        borders = np.cumsum([0, *map(len, words)])
        return ids, np.diff(np.concatenate([[0], total])[borders])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        whole = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return whole[1:] if whole[:1] == " " else whole


@lru_cache(maxsize=2)
def _coder(name: str) -> PieceCoder:
    return PieceCoder(SparkFiles.get(name))


def _send(spark: SparkSession, model_file: str) -> str:
    """Give every executor the model file; returns its name there."""
    spark.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rsplit("/", 1)[-1]


def _kept(docs: DataFrame, new: str) -> tuple[list[str], str]:
    fields = [f for f in docs.schema if f.name != new]
    return [f.name for f in fields], "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Adds ``piece_ids``: the ids of the whole ``text`` (none for an empty text, null for a null one).

    A column of that name is replaced. Decoding gives the text back exactly, except that U+2581,
    which pieces use for the space, comes back as a space.
    """
    names, schema = _kept(docs, "piece_ids")
    model = _send(docs.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            ids, size = _coder(model).encode(batch.column("text").to_pylist())
            column = lists(ids, size)
            if batch.column("text").null_count:
                column = pa.ListArray.from_arrays(column.offsets, column.values,
                                                  mask=batch.column("text").is_null())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), column],
                                             [*names, "piece_ids"])

    return docs.mapInArrow(run, schema + "piece_ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text of the ids in ``piece_ids`` (null where they are null)."""
    names, schema = _kept(encoded, "decoded")
    model = _send(encoded.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coder, column = _coder(model), batch.column("piece_ids")
            texts = (None if ids is None else coder.decode(ids.tolist())
                     for ids in column.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(texts, pa.string())], [*names, "decoded"])

    return encoded.mapInArrow(run, schema + "decoded string")


def tokenizer_path(name: str = MODEL) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every text in ``documents``, and whether they decode to the same text."""
    docs, model = read(spark, base_dir, "documents").select("doc_id", "text"), tokenizer_path()
    return decode(encode(docs, model), model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))
