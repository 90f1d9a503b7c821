"""Comparison of a Spark result with DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["app_log_raw", "activity_rows", "seen_sets", "call_records", "contacts",
          "people_lines", "exam_scores", "access_lines", "word_lines", "sale_detail", "area_names"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


class Approx(float):
    """A float that equals any float within a relative 1e-9 or absolute 1e-6."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-6)

    def __ne__(self, other):
        return not self.__eq__(other)

    def __hash__(self):
        return 0


def _approx(v):
    if isinstance(v, float):
        return Approx(v)
    if isinstance(v, tuple):
        return tuple(_approx(x) for x in v)
    return v


def normalise(rows, digits: int = 4) -> list[tuple]:
    """Rows in a canonical order; floats compare within a tolerance.

    Rows are ordered by their values with floats rounded to `digits`, then the
    exact floats are kept for the comparison itself.
    """
    keyed = []
    for r in rows:
        exact = tuple(_norm(v, 12) for v in r)
        keyed.append((repr(tuple(_norm(v, digits) for v in r)), _approx(exact)))
    return [row for _, row in sorted(keyed, key=lambda kv: kv[0])]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only duckdb: {only_b}"
