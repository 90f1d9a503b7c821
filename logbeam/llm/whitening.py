"""Whitening of embeddings: uncorrelated components of unit variance.

Spark turns vectors into whole numbers, finds the distinct ones and adds up their
sums and covariance, so only a matrix with a row and a column per dimension
reaches the driver.  There its strongest components are found by spectral
division: the polar factor of the covariance less a shift (by QDWH, dynamically
weighted Halley steps) has eigenvalues 1 and -1, which gives projectors on the
components above and below the shift.  Each side is divided again until
components stand alone.  The whitening matrix is then shared with all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from logbeam.llm.store import store
from logbeam.sources.tables import read_table

STEPS = 64  # whole numbers per unit of an entry
OFFSET = 1_000_000
_LARGEST = 1 << 40  # whole numbers beyond this are no embedding's
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix; raises LinAlgError if it is singular."""
    x = a / np.linalg.norm(a)
    low = min(max(1 / np.linalg.norm(np.linalg.inv(x)), _EPS), 1.0)  # no singular value is smaller
    eye = np.eye(len(a))
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * max(1 - square, 0) / square ** 2)
        weight = np.sqrt(1 + d) + np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)), 0)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:len(a)] @ q[len(a):].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, low = new, min(low * (weight + b * square) / (1 + c * square), 1.0)
        if moved < 1e-13 * len(a):
            break
    return x


def _divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the components of `a` above and below a shift; None if all are equal."""
    n, diagonal = len(a), np.diag(a)
    spread = np.linalg.norm(a - np.eye(n) * diagonal.mean())
    if spread <= 4 * _EPS * n * np.linalg.norm(a):
        return None
    # a shift that meets an eigenvalue does not divide; the next one lies a little beside it
    for step in (0, 0.01, -0.01, 0.037, -0.037, 0.11, -0.11, 0.29, -0.29):
        shift = np.median(diagonal) + step * spread / np.sqrt(n)
        try:
            projector = (polar_factor(a - np.eye(n) * shift) + np.eye(n)) / 2
        except np.linalg.LinAlgError:
            continue
        above = int(round(np.trace(projector)))
        if not 0 < above < n:
            continue
        basis = np.random.default_rng(n).standard_normal((n, above))
        for _ in range(3):
            basis, _ = np.linalg.qr(projector @ basis)
        whole, _ = np.linalg.qr(basis, mode="complete")
        upper, lower = whole[:, :above], whole[:, above:]
        if np.linalg.norm(upper.T @ a @ lower) <= 1e-13 * n * np.linalg.norm(a):
            return upper, lower
    return None


def strongest_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues of a symmetric matrix, falling, and their eigenvectors as columns."""
    parts = _divide(a) if len(a) > 1 else None
    if parts is None:
        return np.diag(a)[:most].copy(), np.eye(len(a))[:, :most]
    values, vectors, missing = [], [], most
    for basis in parts:  # the upper side first: the lower one only matters if components are still missing
        if missing > 0:
            inner = basis.T @ a @ basis
            found, columns = strongest_components((inner + inner.T) / 2, missing)
            values.append(found)
            vectors.append(basis @ columns)
            missing -= len(found)
    return np.concatenate(values), np.hstack(vectors)


def whole_numbers(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """`key` and `x`, the vector in whole steps, without the vectors that cannot be used.

    These are null ones, empty ones, those with null, non-finite or absurdly large
    entries, and those that are not as long as most.
    """
    c = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(c, lambda v: v.isNotNull() & (F.abs(v) < _LARGEST / STEPS))  # NaN is larger than any number
    rows = vectors.select(F.col(key), F.when(usable & (F.size(c) > 0), c).alias("c")).where("c IS NOT NULL")
    length = rows.groupBy(F.size("c").alias("length")).count().orderBy(F.desc("count"), "length").first()
    x = F.transform("c", lambda v: F.floor(v * STEPS) + OFFSET)
    return rows.where(F.size("c") == (length[0] if length else 0)).select(F.col(key), x.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _added(rows: DataFrame, kind: str) -> np.ndarray:
    """The sums, place by place, of arrays that each task has built."""
    found = rows.select(F.posexplode("part").alias("at", "v")).groupBy("at").agg(F.sum(F.col("v").cast(kind)).alias("v"))
    return np.array([r[1] for r in found.orderBy("at").collect()])


def covariance(fit: DataFrame, n: int, sums: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Covariance of the distinct vectors, centred and then projected; tasks add up products."""
    def multiply(batches):
        total = 0
        for batch in batches:
            centred = (_matrix(batch) - sums / n) @ project
            total = total + centred.T @ centred
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    return _added(fit.mapInArrow(multiply, "part array<double>"), "double").reshape(project.shape[1], -1) / n


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row per usable vector and component, from the strongest component on.

    Columns: `key`; component, from 1; n, the distinct vectors of the fit;
    deviation, the sum of (n x - S)^2 over the dimensions with S their sums, exact,
    and null where it passes 64 bits; whitened; explained, the component's share of
    the variance; identity_error, by how much the whitened distinct vectors'
    covariance differs from the identity at most.

    Vectors that `whole_numbers` leaves out have no rows.  Repeated ones weigh once
    in the fit, and each has its rows.  Components without variance are left out,
    so equal vectors, a single one or none give an empty result.
    """
    spark = vectors.sparkSession
    rows = store(whole_numbers(vectors, key, vector), "whole-vectors")
    fit = store(rows.select("x").distinct(), "distinct-vectors")

    def add(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch).sum(0)], pa.list_(pa.int64()))], ["part"])

    n = fit.count()
    kinds = StructType([rows.schema[key], StructField("component", IntegerType()), StructField("n", LongType()),
                        StructField("deviation", LongType()), StructField("whitened", DoubleType()),
                        StructField("explained", DoubleType()), StructField("identity_error", DoubleType())])
    if not n:
        return spark.createDataFrame([], kinds)
    exact = [int(s) for s in _added(fit.mapInArrow(add, "part array<long>"), "decimal(38, 0)")]
    sums = np.array(exact, float)
    spread = covariance(fit, n, sums, np.eye(len(sums)))
    values, axes = strongest_components((spread + spread.T) / 2, components)
    real = values > 1e-12 * max(np.trace(spread), 0)
    if not real.any():
        return spark.createDataFrame([], kinds)
    values, axes = values[real], axes[:, real]
    matrix, shares = axes / np.sqrt(values), values / np.trace(spread)
    error = float(np.abs(covariance(fit, n, sums, matrix) - np.eye(len(values))).max())
    shared = spark.sparkContext.broadcast((matrix, sums / n, exact))

    def apply(batches):
        matrix, mean, exact = shared.value
        k = len(shares)
        for batch in batches:
            x = _matrix(batch)
            most = max((abs(n * int(v) - s) for v, s in zip([*x.max(0), *x.min(0)], exact * 2)), default=0)
            small = len(exact) * most ** 2 < 1 << 63  # else Python's whole numbers, which have no limit
            off = n * x.astype(np.int64 if small else object) - np.array(exact, np.int64 if small else object)
            deviation = [int(d) if d < 1 << 63 else None for d in (off * off).sum(1)]
            repeat = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(repeat)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(repeat), n)), pa.array(deviation, pa.int64()).take(pa.array(repeat)),
                 pa.array(((x - mean) @ matrix).ravel()), pa.array(np.tile(shares, len(x))), pa.array(np.full(len(repeat), error))],
                kinds.names)

    return rows.mapInArrow(apply, kinds)


def embedding_components(spark: SparkSession, base: str) -> DataFrame:
    """The stored embeddings' 16 strongest components, whitened."""
    return whiten(read_table(spark, base, "embeddings"))
