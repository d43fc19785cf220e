"""Groups of near-copies: an exact Jaccard self-join over the word shingles of whole texts.

A text that shares at least a given part of its shingles with another must share one of its
first few shingles under *every* order of all shingles (the prefix filter). All orders used here
put rare shingles first and break ties differently, so a line or passage that many documents
quote never makes them candidates. Candidate pairs must pass the filter under each order before
their shared shingles are counted.

The steps, all dealt out by Spark:

1. Documents are read in batches. Each batch sends its distinct shingle hashes, with their counts,
   to buckets by hash range, which return how many texts hold each shingle that is not unique.
   A shingle costs a bucket one entry per batch at most, however many texts hold it.
2. Each batch then knows its texts' prefixes. Most texts have only unique shingles there and are
   done.
3. Texts that share a prefix shingle form families (a star per shingle, then connected
   components). Families are compared in blocks of bounded size, so no task gets a whole one.
4. Components of the verified links, joined with exact copies, are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.llm.arrays import lists, mix, return_memory, shingle_sets, slices
from cohortflow.llm.blocks import deal_blocks
from cohortflow.llm.tables import read
from cohortflow.operators.graph import connected_components
from cohortflow.session import cut_lineage

SHINGLE_WORDS = 5
MIN_PERCENT = 75
ORDERS = 3                      # shingle orders under which a pair must pass the prefix filter
BUCKET_SHINGLES = 2_000_000     # distinct shingles that one task counts, about
BLOCK_TEXTS = 1500              # texts of one family in a block

_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())
_COUNTS = pa.schema({
    "bucket": pa.int32(), "batch": pa.int64(), "first": pa.int32(), "token": _INTS,
    "number": _INTS, "df": _INTS, "doc_id": _LONGS, "size": _INTS, "copy_key": _LONGS,
    "row": pa.list_(pa.int16())})
_TEXTS = pa.schema({
    "doc_id": pa.int64(), "n_shingles": pa.int64(), "key_a": pa.int64(), "key_b": pa.int64(),
    "prefix": pa.int32(), "token": _LONGS, "df": _INTS})
_LINKS = pa.schema({"src": pa.int64(), "dst": pa.int64()})


def _least_shared(n, percent: int):
    """The fewest shingles that a text with n of them shares with a near-copy."""
    return (percent * n + 99) // 100


def _send_shingles(words: int, bits: int):
    """Per batch: its distinct shingles by bucket, and one row that describes its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, rows=512, size=1 << 20)):
            sets = shingle_sets(batch.column("text"), words)
            size = np.array([len(s) for s in sets], np.int32)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            key = np.array([(s.sum(), mix(s).sum()) if len(s) else (i, 0) for s, i in
                            zip(sets, ids.astype(np.uint64), strict=True)], np.uint64)
            _, once = np.unique(np.column_stack([key, size]), axis=0, return_index=True)
            once = np.sort(once[size[once] > 0])
            tokens = np.concatenate([sets[i] for i in once]) if len(once) else np.zeros(0, np.uint64)
            rows = np.repeat(once, size[once]).astype(np.int16)
            by_token = np.argsort(tokens, kind="stable")
            tokens, rows = tokens[by_token], rows[by_token]
            start = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) \
                if len(tokens) else np.zeros(0, np.int64)
            count = np.diff(np.append(start, len(tokens))).astype(np.int32)
            tokens = tokens[start]
            bucket = (tokens >> np.uint64(64 - bits)).astype(np.int64)
            cuts = np.searchsorted(bucket, np.arange((1 << bits) + 1))
            low = (tokens >> np.uint64(32 - bits)).astype(np.uint32).view(np.int32)
            name = (task << 32) + number
            out = [{"bucket": b, "batch": name, "first": int(a), "token": low[a:z],
                    "number": count[a:z]}
                   for b, (a, z) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if z > a]
            out.append({"bucket": name % (1 << bits), "batch": name, "number": count,
                        "doc_id": ids, "size": size, "copy_key": key.ravel().view(np.int64),
                        "row": rows})
            yield from pa.Table.from_pylist(out, _COUNTS).combine_chunks().to_batches()

    return run


def _array(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a number or list column, one after the other."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.flatten() if pa.types.is_list(column.type) else column
    return column.to_numpy(zero_copy_only=False)


def _count_texts(table: pa.Table) -> pa.Table:
    """One bucket: tell each batch which of its shingles others hold too, and how many texts do."""
    described = pc.is_valid(table["doc_id"])
    pieces = table.filter(pc.invert(described))
    tokens = _array(pieces["token"]).view(np.uint32)
    _, which = np.unique(tokens, return_inverse=True)
    df = np.bincount(which, _array(pieces["number"])).astype(np.int32)[which] \
        if len(which) else np.zeros(0, np.int32)
    size = pc.list_value_length(pieces["token"]).to_numpy() if len(pieces) else np.zeros(0, np.int32)
    end = np.cumsum(size)
    out = []
    for k, (a, b) in enumerate(zip(end - size, end, strict=True)):
        at = np.flatnonzero(df[a:b] > 1)
        if len(at):
            out.append({"bucket": pieces["bucket"][k].as_py(), "batch": pieces["batch"][k].as_py(),
                        "token": tokens[a:b][at].view(np.int32), "df": df[a:b][at],
                        "number": (at + pieces["first"][k].as_py()).astype(np.int32)})
    del tokens, which, df
    return_memory()
    return pa.concat_tables([table.filter(described),
                             pa.Table.from_pylist(out, _COUNTS)])


def _find_prefixes(percent: int):
    """One batch: a row per text, with its shared shingles, rarest first, if it can have a partner."""

    def run(table: pa.Table) -> pa.Table:
        described = pc.is_valid(table["doc_id"])
        texts, shared = table.filter(described), table.filter(pc.invert(described))
        ids, size = _array(texts["doc_id"]), _array(texts["size"]).astype(np.int64)
        key = _array(texts["copy_key"]).reshape(-1, 2)
        number, row = _array(texts["number"]), _array(texts["row"]).astype(np.int64)
        start = np.cumsum(number) - number
        at, df = _array(shared["number"]), _array(shared["df"])
        bucket = np.repeat(_array(shared["bucket"]).astype(np.int64),
                           pc.list_value_length(shared["token"]).to_numpy() if len(shared) else [])
        token = (bucket << 32) | _array(shared["token"]).view(np.uint32).astype(np.int64)
        times = number[at]
        where = np.repeat(start[at] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        row, token, df = row[where], np.repeat(token, times), np.repeat(df, times)
        order = np.lexsort((_tie(token, 0), df, row))
        row, token, df = row[order], token[order], df[order]
        held = np.bincount(row, minlength=len(ids))
        # Unique shingles come first in every order; the prefix has what is left of its length.
        prefix = np.minimum(held, size - _least_shared(size, percent) + 1 - (size - held))
        prefix[held == 0] = 0
        keep = prefix[row] > 0
        count = np.where(prefix > 0, held, 0)
        return pa.table({
            "doc_id": ids, "n_shingles": size, "key_a": key[:, 0], "key_b": key[:, 1],
            "prefix": np.maximum(prefix, 0).astype(np.int32), "token": lists(token[keep], count),
            "df": lists(df[keep], count)}, schema=_TEXTS)

    return run


def _tie(token: np.ndarray, order: int) -> np.ndarray:
    return mix(token.astype(np.uint64) + np.uint64(order << 56))


class _Postings:
    """The texts that hold each shingle, for a block of texts given as (text, shingle) pairs."""

    def __init__(self, text: np.ndarray, code: np.ndarray, texts: int, codes: int):
        self.codes = code[np.argsort(text, kind="stable")].astype(np.int32)
        self.text_ends = np.cumsum(np.bincount(text, minlength=texts))
        self.texts = text[np.argsort(code, kind="stable")].astype(np.int32)
        self.number = np.bincount(code, minlength=codes).astype(np.int32)
        self.code_ends = np.cumsum(self.number)
        self.n = texts

    def shared_with(self, text: int) -> np.ndarray:
        """How many shingles of ``text`` each text of the block holds."""
        codes = self.codes[self.text_ends[text - 1] if text else 0:self.text_ends[text]]
        number = self.number[codes]
        total = np.cumsum(number)
        at = np.repeat(self.code_ends[codes] - total, number) + np.arange(total[-1] if len(total) else 0)
        return np.bincount(self.texts[at], minlength=self.n)


def _compare_block(percent: int):
    """One block: links that join all texts of it that any chain of its near-copies joins.

    A text is compared with all others at once. Texts of the largest group so far need no turn of
    their own: any link between two groups has an end outside it.
    """

    def run(table: pa.Table) -> pa.Table:
        ids, size = _array(table["doc_id"]), _array(table["n_shingles"])
        held = pc.list_value_length(table["token"]).to_numpy()
        text = np.repeat(np.arange(len(ids)), held)
        token, df, prefix = _array(table["token"]), _array(table["df"]), _array(table["prefix"])
        values, code = np.unique(token, return_inverse=True)
        everything = _Postings(text, code, len(ids), len(values))
        rank = np.arange(len(text)) - np.repeat(np.cumsum(held) - held, held)
        orders = []
        for k in range(ORDERS):
            by = np.lexsort((_tie(token, k), df, text))
            by = by[rank < prefix[text]]
            orders.append(_Postings(text[by], code[by], len(ids), len(values)))
        group, turn, links = np.arange(len(ids)), np.zeros(len(ids), bool), []
        while True:
            largest = np.bincount(group).argmax()
            waiting = np.flatnonzero(~turn & (group != largest))
            if len(waiting) == 0:
                break
            x = waiting[0]
            turn[x] = True
            candidates = group != group[x]
            for order in orders:
                candidates &= order.shared_with(x) > 0
            if not candidates.any():
                continue
            shared = everything.shared_with(x)
            near = np.flatnonzero(candidates & (100 * shared >= percent * (size + size[x] - shared)))
            joined, first = np.unique(group[near], return_index=True)
            links += [(ids[x], ids[y]) for y in near[first]]
            if len(joined):
                group[np.isin(group, joined)] = group[x]
        return pa.table({"src": [a for a, _ in links], "dst": [b for _, b in links]},
                        schema=_LINKS)

    return run


def near_copy_groups(docs: DataFrame, percent: int = MIN_PERCENT,
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``words``-word shingles (words split at ASCII white
    space, A-Z lower-cased) have a Jaccard similarity of at least ``percent`` / 100; a shorter text
    is one shingle. ``component_id`` is the smallest ``doc_id`` that links lead to. Null, empty and
    blank texts link with nothing. Rows without ``doc_id`` are left out; repeated ids count as
    one document. Other columns are not read.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(size / 6 / BUCKET_SHINGLES).bit_length())
    sent = docs.mapInArrow(_send_shingles(words, bits), from_arrow_schema(_COUNTS))
    counted = sent.groupBy("bucket").applyInArrow(_count_texts, from_arrow_schema(_COUNTS))
    texts = cut_lineage(counted.groupBy("batch").applyInArrow(
        _find_prefixes(percent), from_arrow_schema(_TEXTS)))

    # One text stands for all that have the same shingles, under their smallest id. Only some of them
    # carry the shingles, not always the one with that id.
    copies = texts.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id"))
    able = cut_lineage(texts.groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("doc_id"),
        F.max_by(F.struct("n_shingles", "prefix", "token", "df"), "prefix").alias("t"))
        .filter("t.prefix > 0").select("doc_id", "t.*"))
    prefixes = able.select("doc_id", F.explode(F.slice("token", 1, F.col("prefix"))).alias("token"))
    heads = prefixes.groupBy("token").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"))
    stars = prefixes.join(heads.filter("n > 1"), "token").select("doc_id", "head").distinct()
    family = connected_components(able, stars, "doc_id", "doc_id", "head")

    members = deal_blocks(able.join(family, "doc_id"), "component", "doc_id", BLOCK_TEXTS)
    links = (members.groupBy("component", "low", "high")
             .applyInArrow(_compare_block(percent), from_arrow_schema(_LINKS)))
    groups = connected_components(able, links, "doc_id")
    return (texts.join(copies, ["key_a", "key_b"])
            .join(groups.select(F.col("doc_id").alias("first_id"), "component"), "first_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "first_id").alias("component_id")))


def near_copy_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of the ``documents`` table."""
    return near_copy_groups(read(spark, base_dir, "documents"))
