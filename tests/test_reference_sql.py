"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from oracle import data_dir, diff, duckdb_rows, normalise, spark_rows
from registry import BATCH, STREAMING

CASES = BATCH + STREAMING


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    base = data_dir(scale)
    got = normalise(spark_rows(job(spark, base)))
    _, want = duckdb_rows(base, sql)
    want = normalise(want)
    assert got == want, diff(got, want)
