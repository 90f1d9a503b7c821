"""Quality classifier: a linear support vector machine over naive Bayes features.

A text's features are the indicators of its byte n-grams (one to four bytes,
hashed into a fixed number of slots).  Each indicator is scaled by the log ratio
of its smoothed frequencies in the two classes, each text's vector is brought to
unit length, and a hinge-loss linear model is fitted by dual coordinate descent.
A logistic curve fitted on rows kept aside turns margins into probabilities.

The model is fitted on a bounded sample of labelled rows; every text is scored
whole, inside Spark tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.sampling import sample_by_class
from logbeam.llm.store import bound_batches, release_results
from logbeam.llm.text import fold, runs, text_bytes
from logbeam.sources.tables import read_table

SLOT_BITS = 17
PER_CLASS = 4000
MAX_N = 4


class QualityModel(NamedTuple):
    weights: np.ndarray
    scales: np.ndarray
    bias: float
    slope: float
    offset: float


def ngram_slots(data: np.ndarray) -> np.ndarray:
    """The distinct slots of one text's byte n-grams, in order."""
    seen = np.zeros(1 << SLOT_BITS, bool)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, MAX_N + 1):
        if len(data) < n:
            break
        gram = (gram[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
        seen[((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


def _slot_lists(batches):
    for run in runs(batches):
        data, at = text_bytes(run.column("text"))
        slots = [ngram_slots(data[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([run.column("label").cast(pa.int32()), pa.array([s.tobytes() for s in slots], pa.binary())],
                                         ["label", "slots"])


def _descend(rows: list[np.ndarray], y: np.ndarray, scales: np.ndarray, cost: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; returns weights and bias."""
    w, bias, alpha = np.zeros(len(scales)), 0.0, np.zeros(len(rows))
    lengths = [np.linalg.norm(scales[r]) or 1.0 for r in rows]
    order = np.random.default_rng(5)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            r = rows[i]
            x = scales[r] / lengths[i]
            slope = y[i] * (w[r] @ x + bias) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), cost[i])  # |x|^2 is 1, and 1 more for the bias
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[r] += step * x
                bias += step
                alpha[i] = new
    return w, bias


def _margins(rows, scales, w, bias):
    return np.array([scales[r] @ w[r] / (np.linalg.norm(scales[r]) or 1.0) + bias for r in rows])


def fit_logistic(m: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y = 1) over margins, by Newton steps."""
    x, beta = np.stack([m, np.ones_like(m)], 1), np.zeros(2)
    y = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))  # never quite certain
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (weight * (p - y)) + 1e-3 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta -= np.clip(np.linalg.solve(curve, grad), -5, 5)
    return max(float(beta[0]), 1e-3), float(beta[1])


def fit_quality(texts: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, cost: float = 1.0,
                rounds: int = 12) -> QualityModel | None:
    """Fit on `texts` (doc_id, text) and `labels` (doc_id, label of 0 or 1).

    About `per_class` labelled rows of each class are used.  None if a class has
    no rows, in which case nothing can be told apart.
    """
    bound_batches(texts.sparkSession)
    chosen, counts = sample_by_class(labels.select("doc_id", "label"), "label", "doc_id", per_class)
    if not counts.get(0) or not counts.get(1):
        return None
    # the sample is bounded, so it may be broadcast; the texts stay where they are
    rows = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    try:
        return _fit(rows.mapInArrow(_slot_lists, "label int, slots binary").toArrow(), counts, cost, rounds)
    finally:
        release_results()


def _fit(found: pa.Table, counts: dict, cost: float, rounds: int) -> QualityModel | None:
    """The model of a sample of `label` and `slots`; `counts` has the true number of rows by label."""
    order = pc.sort_indices(found, [("label", "ascending"), ("slots", "ascending")])  # the order of rows in a task result may vary
    y = found["label"].take(order).to_numpy()
    if len(set(y)) < 2:
        return None
    slots = [np.frombuffer(found["slots"][i].as_buffer(), np.int32) for i in order.to_pylist()]  # views, no copies
    aside = np.arange(len(y)) % 5 == 0
    size = 1 << SLOT_BITS
    seen = {k: np.ones(size) for k in (0, 1)}
    for s, v, a in zip(slots, y, aside):
        if not a:
            seen[v][s] += 1  # a text's slots are distinct
    scales = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    fit = np.flatnonzero(~aside)
    share = np.bincount(y[fit], minlength=2) / len(fit)
    w, bias = _descend([slots[i] for i in fit], 2.0 * y[fit] - 1, scales, cost / (2 * np.maximum(share[y[fit]], 1e-9)), rounds)
    held = np.flatnonzero(aside)
    # the sample is balanced; weights bring the classes back to their true shares
    true = np.array([counts[0], counts[1]]) / (counts[0] + counts[1])
    drawn = np.maximum(np.bincount(y[held], minlength=2), 1) / len(held)
    slope, offset = fit_logistic(_margins([slots[i] for i in held], scales, w, bias), y[held], (true / drawn)[y[held]])
    return QualityModel((w * scales).astype(np.float32), scales.astype(np.float32), bias, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", out: str = "score") -> DataFrame:
    """Add `out`, the probability that a text is of high quality, to each row.

    Null and empty texts have no n-grams and get the score of a zero vector;
    without a model every score is 0.5.  An existing column `out` is replaced.
    """
    if model is None:
        return docs.withColumn(out, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(parts):
        m = shared.value

        def one(value):
            s = ngram_slots(np.frombuffer((value or "").encode("utf-8", "replace"), np.uint8))
            norm = float(np.linalg.norm(m.scales[s])) or 1.0
            return 1 / (1 + np.exp(-np.clip(m.slope * (m.weights[s].sum(dtype=float) / norm + m.bias) + m.offset, -30, 30)))

        return parts.map(one, na_action=None).astype(float)

    return docs.withColumn(out, probability(F.col(text)))


def stored_quality_model(spark: SparkSession, base: str) -> QualityModel | None:
    """The model of a corpus folder, from its labelled rows outside the held-out fold."""
    labels = read_table(spark, base, "labels").where(fold("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(read_table(spark, base, "documents"), labels)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; a quarter of them, the fold `held_out`, takes no part in the fit."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_quality(docs, stored_quality_model(spark, base))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
