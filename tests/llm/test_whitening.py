"""Whitening against a plain eigendecomposition."""

import numpy as np
import pytest

from logbeam.llm import whitening


@pytest.mark.parametrize("values", [
    np.geomspace(1e-9, 1, 20), [1, 1, 1, 0.5, 0.5, 1e-3], [0, 0, 0, 2], [3], [5, 5, 5], np.r_[np.ones(30), 1 + 1e-7 * np.arange(10)]])
def test_components_match_a_plain_solver(values):
    values = np.sort(np.asarray(values, float))[::-1]
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    a = q * values @ q.T
    found, vectors = whitening.strongest_components((a + a.T) / 2, 5)
    most = len(found)
    assert most == min(5, len(values))
    assert np.allclose(found, values[:most], atol=1e-13 * values[0] * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(most), atol=1e-12)
    assert np.linalg.norm(a @ vectors - vectors * found) < 1e-6 * values[0]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 24)) * np.geomspace(3, 0.2, 24)).astype(np.float32).tolist()
    odd = [None, [], [None] * 24, [float("nan")] * 24, [1.0] * 23 + [float("inf")], [1.0] * 5, [3e38] * 24]
    return [(i, v, 1.0) for i, v in enumerate([*vectors, vectors[0], vectors[0], *odd])]


def test_whitened_vectors_match_plain_ones(spark, table):
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, whitened double").repartition(3)
    rows = whitening.whiten(df).collect()
    x = np.floor(np.array([v for _, v, _ in table[:302]], float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(rows) == 302 * 16
    got = np.zeros((302, 16))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n == 300 and r.identity_error < 1e-9
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
    want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(np.abs((got * want).sum(0)), (want * want).sum(0))  # one sign per component


def test_vectors_without_variance_have_no_components(spark, table):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    two = whitening.whiten(spark.createDataFrame([(1, [0.0, 2.0]), (2, [1e9, 2.0])], schema)).collect()
    assert [(r.component, round(abs(r.whitened), 9)) for r in two] == [(1, 1.0), (1, 1.0)]
    assert [r.deviation for r in two] == [(64 * 10**9) ** 2 if (64 * 10**9) ** 2 < 1 << 63 else None] * 2
