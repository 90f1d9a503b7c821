"""Vectorised word splitting over Arrow batches of texts.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased.  These bytes never occur
inside a multi-byte UTF-8 character, so splitting bytes splits characters right.
A batch is handled a few megabytes at a time, which bounds a task's memory by
its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = [9, 10, 11, 12, 13, 32]
_IN_WORD = np.ones(256, bool)
_IN_WORD[_SEPARATORS] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1


class Words(NamedTuple):
    """Words of consecutive texts: text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and the offsets that part them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `limit` bytes of text each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def split_words(texts: pa.Array) -> Words:
    """Split texts into lower-cased words and hash each word to 64 bits."""
    raw, offsets = text_bytes(texts)
    data = _LOWER[raw]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = _IN_WORD[data]
    edges = offsets[:-1][offsets[:-1] < n]
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    before[edges] = False
    begins = inside & ~before
    start = np.flatnonzero(begins)
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    after[edges[edges > 0] - 1] = False
    length = np.flatnonzero(inside & ~after) + 1 - start
    if len(start):
        place = np.arange(n) - np.maximum.accumulate(np.where(begins, np.arange(n), 0))
        place[~inside] = 0
        terms = powers(int(length.max()))[place] * (data.astype(np.uint64) + np.uint64(1))
        terms[~inside] = 0
        sums = np.add.reduceat(terms, start)
        hashes = mix(sums + length.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, start, length, hashes, np.searchsorted(start, offsets))


def fold(doc_id: str | Column, n: int) -> Column:
    """The remainder of crc32(doc_id as text) by n, which deals documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str)
                   else doc_id.cast("string").cast("binary")) % n
