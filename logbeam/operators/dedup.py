"""Keeping one row per key.

`best_per_key` is an aggregate, not a window: Spark combines map-side before
the shuffle, so a hot key (one device holding a large share of all lines) is
reduced to one row per input partition before it moves.  It works unchanged on
streaming DataFrames, where the aggregate lives in the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 carry: Sequence[str], largest: bool = False) -> DataFrame:
    """One row per `keys`: the row with the smallest (or largest) `order` tuple.

    `order` columns compare left to right, so ties on the first are broken by
    the next; the carried columns come from that same row.
    """
    payload = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(c) for c in carry if c not in keys])
    pick = F.max(payload) if largest else F.min(payload)
    out = df.groupBy(*keys).agg(pick.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry if c not in keys],
                      *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order) if c not in carry])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str]) -> DataFrame:
    """The earliest row per key by `order` (for example ts, then line_id)."""
    return best_per_key(df, keys, order, carry, largest=False)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """SELECT DISTINCT over `cols` (all columns when omitted); nulls equal nulls."""
    return (df.select(*cols) if cols else df).distinct()


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
