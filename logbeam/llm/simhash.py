"""SimHash fingerprints and a search for all fingerprints within a Hamming radius.

A text's terms are its distinct words.  Each votes with its hash on the signs of 128
bits, weighted by its length, since long words say more about a text than short
ones, and by the square root of its frequency.  Near copies (Jaccard similarity of
5-word shingles from 0.75 on) mostly differ in up to 14 bits, unrelated texts in
more than 40.

The search uses block tables.  A fingerprint is cut into blocks, and two within the
radius differ in only a few bits in one block at least, because they could not
differ in more bits in every block.  So each fingerprint stands in one table per
block under the block's value, and one asked for is looked up under all values
close to its own.  Every pair in range is found, and found once.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.text import mix, split_words

BITS = 128
RADIUS = 16
LONG_WORD = 10  # longer words weigh no more than this
WIDE_FROM = 1 << 22  # fingerprints from which blocks are wider, so that fewer share a value
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 16 bytes per text; texts without words get zeros."""
    w, n = split_words(texts), len(texts)
    owner = np.repeat(np.arange(n), np.diff(w.first))
    _, first, times = np.unique(mix(w.hash ^ mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
    owner, term = owner[first], mix(w.hash[first])
    weight = np.minimum(w.length[first], LONG_WORD) * np.sqrt(times)
    votes = np.zeros((n, BITS // 8, 8), np.float32)
    for half, value in enumerate((term, mix(term + np.uint64(1)))):
        for j, byte in enumerate(np.frombuffer(value.tobytes(), np.uint8).reshape(-1, 8).T):
            seen = np.bincount(owner * 256 + byte, weights=weight, minlength=n * 256).reshape(n, 256)
            votes[:, half * 8 + j] = seen.astype(np.float32) @ _SIGNS
    return np.packbits(votes > 0, axis=2).reshape(n, BITS // 8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of two texts' terms as estimated from their fingerprints, 0 at least."""
    apart = np.unpackbits(a ^ b, axis=1).sum(1)
    return np.maximum(0.0, np.cos(np.pi * apart / BITS))


def blocks(parts: int, radius: int) -> list[tuple[int, int, int, int]]:
    """(half, first bit, width, reach) of each block; `parts` blocks per 64-bit half.

    The reaches add up so that two fingerprints within `radius` are within reach in
    one block at least.
    """
    edges = [64 * i // parts for i in range(parts + 1)]
    count = 2 * parts
    low, more = divmod(radius + 1 - count, count)  # sum of (reach + 1) is radius + 1
    return [(i // parts, edges[i % parts], edges[i % parts + 1] - edges[i % parts], low + (i < more)) for i in range(count)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _halves(df: DataFrame) -> DataFrame:
    """Distinct fingerprints as two 64-bit numbers each."""
    half = [F.conv(F.substring("fingerprint", at, 16), 16, -10).cast("long") for at in (1, 17)]
    return df.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("rows")).select(
        F.array(*half).alias("halves"), "rows")


def _matches(index: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """(query, found, rows): each pair of distinct fingerprints within `radius` once."""
    index, queries = _halves(index), _halves(queries)
    layout = blocks(4 if index.count() < WIDE_FROM else 3, radius)

    def value(halves: Column, half: int, first: int, width: int) -> Column:
        return F.shiftrightunsigned(halves[half], first).bitwiseAND(F.lit((1 << width) - 1))

    tables, probes = [], []
    for i, (half, first, width, reach) in enumerate(layout):
        close = [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(width), n)]
        tables.append(F.struct(F.lit(i).alias("block"), value(F.col("halves"), half, first, width).alias("value")))
        own = value(F.col("halves"), half, first, width)
        near = F.transform(F.array(*map(F.lit, close)), lambda change: own.bitwiseXOR(change.cast("long")))
        probes.append(F.transform(near, lambda v: F.struct(F.lit(i).alias("block"), v.alias("value"))))
    a = index.select("halves", "rows", F.explode(F.array(*tables)).alias("at")).select("halves", "rows", "at.*").alias("a")
    b = queries.select("halves", F.explode(F.concat(*probes)).alias("at")).select("halves", "at.*").alias("b")
    apart = [F.col("a.halves")[i].bitwiseXOR(F.col("b.halves")[i]) for i in (0, 1)]
    # a pair that an earlier block finds too is that block's
    earlier = [(F.col("a.block") <= i) | (F.bit_count(apart[half].bitwiseAND(F.lit(_signed(((1 << width) - 1) << first)))) > reach)
               for i, (half, first, width, reach) in enumerate(layout[:-1])]
    same = (F.col("a.block") == F.col("b.block")) & (F.col("a.value") == F.col("b.value"))
    near = F.bit_count(apart[0]) + F.bit_count(apart[1]) <= radius
    # the probes are hundreds of times as many as the fingerprints asked for, which size estimates do not
    # see: broadcasting them would take more memory than Spark's driver has
    return a.join(b.hint("merge"), same & near & reduce(Column.__and__, earlier)).select(
        F.col("b.halves").alias("query"), F.col("a.halves").alias("found"), "rows")


def _digits(halves: str) -> Column:
    return F.concat(*[F.lower(F.lpad(F.hex(F.col(halves)[i]), 16, "0")) for i in (0, 1)]).alias(halves)


def search(index: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, found): all fingerprints of `index` within `radius` bits of each of `queries`.

    Both have a column `fingerprint` of 32 hexadecimal digits; equal ones count
    once, and null ones are not searched.
    """
    known = F.col("fingerprint").isNotNull()
    return _matches(index.where(known), queries.where(known), radius).select(_digits("query"), _digits("found"))


def count_near(index: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, near): how many rows of `index` are within `radius` bits of each distinct fingerprint of `queries`."""
    known = F.col("fingerprint").isNotNull()
    found = _matches(index.where(known), queries.where(known), radius)
    return found.groupBy("query").agg(F.sum("rows").alias("near")).select(_digits("query"), "near")
