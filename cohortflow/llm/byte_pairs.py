"""Byte-level BPE encoding and decoding, with texts cut where no token can lie.

Merging only ever makes tokens of the vocabulary. So where two neighbouring bytes occur side by side
inside no token, the text can be cut before anything is merged: the fragments are encoded on their
own and their ids put one after the other. Texts are first cut into words, before white space that
follows other characters. Words that the vocabulary splits further, such as long runs of digits,
symbols or foreign letters, fall into short fragments, so no merge runs over a long text.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from cohortflow.llm.arrays import lists, slices
from cohortflow.llm.pieces import tokenizer_path
from cohortflow.llm.tables import read, send_file

TOKENIZER = "byte_bpe_50k.json"
MOST_WORDS = 1_000_000           # encoded words that a worker remembers
# The characters with the Unicode property White_Space.
SPACE = "\t-\r \x85\xa0  -     　"
# How texts are divided before merging, which no token goes over.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SHORT = 40                     # bytes up to which a fragment is scanned for each merge
_NEW, _NO_MERGE = (1 << 32) - 1, 1 << 62     # a merge is its rank, then the id that it makes
_ID = np.dtype("<u4")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_texts(path: str) -> list[bytes]:
    """The bytes of each token of a tokenizer file, by id."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    letters, ids = _byte_letters(), settings["model"]["vocab"]
    special = {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
    texts = [b""] * (1 + max([*ids.values(), *special]))
    for token, i in ids.items():
        texts[i] = bytes(map(letters.__getitem__, token))
    for i, text in special.items():
        texts[i] = text
    return texts


class ByteCoder:
    """Encodes texts into the ids of a byte-level BPE tokenizer file, and decodes ids.

    With ``specials``, the strings of special tokens in a text become their ids; without, they are
    ordinary text.
    """

    def __init__(self, path: str, specials: bool = True):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, added = settings["model"], settings["added_tokens"]
        if (settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["normalizer"]
                or settings["pre_tokenizer"]["add_prefix_space"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added)):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        letters, ids = _byte_letters(), model["vocab"]
        self.text = byte_texts(path)
        self.one_byte = [ids.get(letter) for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merge = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        together = {pair for token in map(self.text.__getitem__, ids.values()) for pair in zip(token, token[1:])}
        self.apart = {(a, b) for a in range(256) for b in range(256)} - together
        self.divide = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.pre_tokens = regex.compile(PRE_TOKENS).findall
        self.unassigned = regex.compile(r"\p{Cn}").search
        self.words = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.special = {t["content"]: np.array([t["id"]], _ID).tobytes() for t in added} if specials else {}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.at_special = re.compile(f"({'|'.join(names)})").split if names else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def fragments(self, text: bytes) -> list[bytes]:
        """``text`` cut between all bytes that no token has side by side."""
        if self.apart.isdisjoint(zip(text, text[1:])):
            return [text]
        cuts = [k for k, pair in enumerate(zip(text, text[1:]), 1) if pair in self.apart]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def merged(self, fragment: bytes) -> list[int]:
        """Merge neighbours, the pair learnt first before others and the leftmost of equal pairs first."""
        ids = [self.one_byte[b] for b in fragment]
        if len(ids) > _SHORT:
            return self._merged_long(ids)
        merge = self.merge.get
        found = list(map(merge, zip(ids, ids[1:]), repeat(_NO_MERGE)))
        while found and (best := min(found)) != _NO_MERGE:
            k = found.index(best)
            ids[k:k + 2] = [best & _NEW]
            del found[k]
            if k:
                found[k - 1] = merge((ids[k - 1], ids[k]), _NO_MERGE)
            if k < len(found):
                found[k] = merge((ids[k], ids[k + 1]), _NO_MERGE)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of the pairs that wait, as scanning for each merge would take too long."""
        merge, after, before = self.merge, list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(merge[pair], k, *pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in merge]
        heapq.heapify(waiting)
        while waiting:
            best, k, left, right = heapq.heappop(waiting)
            new, other = best & _NEW, after[k]
            if ids[k] != left or other >= len(ids) or ids[other] != right:
                continue             # one of the two was merged before
            ids[k], ids[other], after[k] = new, -1, after[other]
            if after[k] < len(ids):
                before[after[k]] = k
                if (pair := (new, ids[after[k]])) in merge:
                    heapq.heappush(waiting, (merge[pair], k, *pair))
            if before[k] >= 0 and (pair := (ids[before[k]], new)) in merge:
                heapq.heappush(waiting, (merge[pair], before[k], *pair))
        return [i for i in ids if i >= 0]

    def _learn(self, word: str) -> bytes:
        # Characters that are new in Unicode may be letters to one library and not to the other.
        odd = not word.isascii() and self.unassigned(word)
        parts = [word[a:b] for _, (a, b) in self.divide(word)] if odd else self.pre_tokens(word)
        ids = array("I")
        for part in parts:
            for fragment in self.fragments(part.encode()):
                ids.extend(self.merged(fragment))
        return ids.tobytes()

    def _found(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = self.older.get(word) or self._learn(word)
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of the text as little-endian unsigned 32-bit integers."""
        if self.at_special is None or not text or not any(map(text.__contains__, self.special)):
            return self._ordinary(text or "")
        return b"".join(self.special.get(part) or self._ordinary(part) for part in self.at_special(text))

    def _ordinary(self, text: str) -> bytes:
        if len(self.known) > MOST_WORDS // 2:         # words that go on being used are kept
            self.known, self.older = {}, self.known
        return b"".join(map(self._found, self.words(text)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_coder(name: str, specials: bool = True) -> ByteCoder:
    """The coder of a file that ``send_file`` sent, kept by each worker."""
    return ByteCoder(SparkFiles.get(name), specials)


def encode(docs: DataFrame, tokenizer_file: str, specials: bool = True) -> DataFrame:
    """Adds ``token_ids``: the ids of the whole ``text`` (none for an empty text, null for a null one).

    A column of that name is replaced; all others and repeated rows stay. The strings of special
    tokens become their ids unless ``specials`` is false.
    """
    names = [c for c in docs.columns if c != "token_ids"]
    sent = send_file(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            coder, texts = byte_coder(sent, specials), batch.column("text")
            found = [coder.encode(text) for text in texts.to_pylist()]
            column = lists(np.frombuffer(b"".join(found), _ID).astype(np.int32),
                           np.array([len(x) // 4 for x in found], np.int64))
            if texts.null_count:
                column = pa.ListArray.from_arrays(column.offsets, column.values, mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), column],
                                             [*names, "token_ids"])

    return docs.mapInArrow(run, docs.select(*names).schema.add("token_ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, tokenizer_file: str, digests: bool = False) -> DataFrame:
    """Adds ``decoded``, the text of the ids in ``token_ids`` (null where they are null).

    With ``digests``, adds ``ids_sha256`` and ``decoded_sha256`` instead: SHA-256 of the ids as
    little-endian unsigned 32-bit integers and of the decoded text in UTF-8. They tell whether two
    encodings agree without keeping either.
    """
    added = ["ids_sha256", "decoded_sha256"] if digests else ["decoded"]
    names = [c for c in encoded.columns if c not in added]
    schema = encoded.select(*names).schema
    for name in added:
        schema = schema.add(name, "string")
    sent = send_file(encoded.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coder = byte_coder(sent)
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = part.column("token_ids").to_numpy(zero_copy_only=False)
                new = [[None if i is None else coder.decode(i.tolist()) for i in ids]]
                if digests:
                    new = [[None if i is None else sha256(i.astype(_ID).tobytes()).hexdigest() for i in ids],
                           [None if t is None else sha256(t.encode()).hexdigest() for t in new[0]]]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), *(pa.array(x, pa.string()) for x in new)],
                    [*names, *added])

    return encoded.mapInArrow(run, schema)


def byte_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every text in ``documents``, and digests of its ids and of their decoded text."""
    docs = read(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    path = tokenizer_path(TOKENIZER)
    return decode(encode(docs, path).drop("text"), path, digests=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")
