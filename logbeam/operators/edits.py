"""Row selection and bulk edits over stored tables, written as new snapshots.

Predicates are plain Column expressions.  `where` keeps a row only when its
condition is true, so a predicate over a null is not a match (only IS NULL
matches null).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Operators of the criteria language, mapped to Column builders.
_OPS = {
    "is null": lambda c, v: c.isNull(),
    "is not null": lambda c, v: c.isNotNull(),
    "=": lambda c, v: c == v,
    "<>": lambda c, v: c != v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "in": lambda c, v: c.isin(list(v)),
    "not in": lambda c, v: ~c.isin(list(v)),
    "between": lambda c, v: c.between(v[0], v[1]),
    "not between": lambda c, v: ~c.between(v[0], v[1]),
}

Criterion = tuple[str, str] | tuple[str, str, Any]


def predicate(column: str, op: str, value: Any = None) -> Column:
    """One criterion, e.g. predicate('sku_num', 'not in', (1, 2, 3))."""
    return _OPS[op.lower()](F.col(column), value)


def criteria(groups: Sequence[Sequence[Criterion]]) -> Column:
    """OR of AND-groups; empty groups are skipped and no groups select everything."""
    ors = [g for g in groups if g]
    if not ors:
        return F.lit(True)
    out = None
    for group in ors:
        conj = None
        for crit in group:
            p = predicate(*crit)
            conj = p if conj is None else conj & p
        out = conj if out is None else out | conj
    return out


def is_true(cond: Column) -> Column:
    """True only where `cond` is true; false and null both give false."""
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, values: Mapping[str, Any],
                 skip_nulls: bool = False) -> DataFrame:
    """Set `values` on rows where `cond` is true; all other rows unchanged.

    With `skip_nulls`, a null in `values` leaves that column as it was (the
    selective form of an update).
    """
    hit = is_true(cond)
    changes = {}
    for name, value in values.items():
        if value is None and skip_nulls:
            continue
        new = F.lit(value).cast(df.schema[name].dataType)
        changes[name] = F.when(hit, new).otherwise(F.col(name))
    return df.withColumns(changes) if changes else df


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where `cond` is not true: false and null conditions keep the row."""
    return df.where(~is_true(cond))


def count_where(df: DataFrame, cond: Column, name: str = "n") -> DataFrame:
    """One row with the number of rows where `cond` is true."""
    return df.agg(F.count_if(is_true(cond)).alias(name))
