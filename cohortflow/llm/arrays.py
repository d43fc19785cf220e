"""Whole texts of an Arrow batch as numpy arrays: bytes, words and word shingles.

Spark hands ``mapInArrow`` functions a batch of rows; these helpers look at the batch's UTF-8
buffer directly, so a batch costs a few vector operations instead of a Python object per word.
Temporary arrays stay small because the buffer is hashed in slices.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separators: space and the control characters from tab to carriage return.
_SEPARATORS = np.array([9, 10, 11, 12, 13, 32])
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[_SEPARATORS] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)            # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SLICE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a sort key."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]          # A-Z count as a-z


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


@lru_cache(maxsize=4)
def _powers_to(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _powers_to(base, 1 << (n - 1).bit_length())[:n]


@lru_cache(maxsize=1)
def _trim():
    return getattr(ctypes.CDLL(None), "malloc_trim", None)


def return_memory() -> None:
    """Give the system back what this process has freed; Spark keeps its workers for later tasks."""
    pa.default_memory_pool().release_unused()
    if trim := _trim():            # only some C libraries keep freed memory and have the call
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", rows: int = 2048,
           size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows and about ``size`` bytes of text.

    A single longer text still comes whole, in a batch of its own. After the last batch, memory that the
    task has freed goes back to the system.
    """
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, a = np.concatenate([[0], np.cumsum(length, dtype=np.int64)]), 0
        while a < batch.num_rows:
            b = int(np.searchsorted(total, total[a] + size, side="right")) - 1
            b = min(max(b, a + 1), a + rows, batch.num_rows)
            yield batch.slice(a, b - a)
            a = b
    return_memory()


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                    pa.array(values))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                code: np.ndarray = _BYTE_CODE) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``, sorted by start and equal for equal bytes."""
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + _SLICE, side="right")))
        lo, hi = int(start[a]), int(end[b - 1])
        power, inverse = _powers(_BASE, hi - lo), _powers(_INVERSE, hi - lo)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(code[data[lo:hi]] * power, out=total[1:])
        s, e = start[a:b] - lo, end[a:b] - lo
        out[a:b] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
        a = b
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the n + 1 word offsets of the texts."""
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    first[borders] = inside[borders]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    borders = borders[borders > 0]
    last[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the n + 1 word offsets of the texts."""
    data, offsets = utf8(column)
    start, end, at = word_spans(data, offsets)
    return span_hashes(data, start, end, _LOWER_CODE), at


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words (over text borders too; the caller cuts those)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = (total ^ words[k:k + n]) * _BASE
        total ^= total >> np.uint64(32)
    return mix(total)


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as its only shingle; a text without
    words, or a null, has none.
    """
    words, at = word_hashes(column)
    runs = windows(words, size)
    sets = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            sets.append(windows(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets
