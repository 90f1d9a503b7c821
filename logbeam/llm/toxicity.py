"""Toxicity scores from weak supervision.

Many weak voters look for signs of toxicity: lists of insults, patterns, and word
lists mined from labelled rows.  A generative label model, which sees votes only,
estimates how each voter behaves on toxic and on clean texts and how voters
depend on each other, and gives every text of a sample a posterior label.  A
linear classifier is trained on these posteriors, and on the labels of the rows that
voters were mined from; it scores whole texts in Spark.

Its features are distinct words and word beginnings, so that a known stem with a
new ending still counts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.quality import fit_logistic
from logbeam.llm.sampling import sample_by_class
from logbeam.llm.store import bound_batches
from logbeam.llm.text import fold, mix, runs, split_words
from logbeam.sources.tables import read_table

SLOT_BITS = 20
BEGINNINGS = (4, 5, 6, 7)
PER_CLASS = 3000
TEXTS = 10000
MINED_VOTERS = 12
FEATURES = 1500
CUT = 0.7  # texts with this score or more are taken for toxic

# common insults by language
INSULTS = {
    "en": "idiot moron imbecile stupid dumb fool loser bastard scum vermin asshole bitch worthless disgusting",
    "fr": "idiot imbécile stupide crétin abruti débile connard salaud salope ordure bouffon minable dégoûtant",
    "de": "idiot dumm dummkopf trottel blödmann depp arschloch schwein mistkerl abschaum versager wertlos ekelhaft",
    "es": "idiota imbécil estúpido tonto bobo cabrón gilipollas basura escoria inútil miserable asqueroso",
}
PATTERNS = [
    r"\b(?:you|you're|you are) (?:an? |such an? |all )?(?:%s)\b" % INSULTS["en"].replace(" ", "|"),
    r"\b(?:shut up|hate you|kill you|go to hell|get lost)\b",
    r"!{3,}",
]


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def word_slots(texts: pa.Array) -> list[np.ndarray]:
    """The distinct slots of each text's words and word beginnings."""
    w = split_words(texts)
    shift = np.uint64(64 - SLOT_BITS)
    owner = np.repeat(np.arange(len(texts)), np.diff(w.first))
    keys = [(owner << SLOT_BITS) | (w.hash >> shift).astype(np.int64)]
    packed = np.zeros(len(w.start), np.uint64)
    for k in range(max(BEGINNINGS)):
        long = w.length > k
        packed[long] = (packed[long] << np.uint64(8)) | w.data[w.start[long] + k]
        if k + 1 in BEGINNINGS:
            keys.append((owner[long] << SLOT_BITS) | (mix(packed[long] + np.uint64(k)) >> shift).astype(np.int64))
    found = np.unique(np.concatenate(keys))
    ends = np.searchsorted(found, np.arange(len(texts) + 1) << SLOT_BITS)
    return [(found[a:b] & ((1 << SLOT_BITS) - 1)).astype(np.int32) for a, b in zip(ends[:-1], ends[1:])]


def pattern_votes(text: str) -> list[bool]:
    """Votes of the hand-written voters: one per language's insults and one per pattern."""
    text = text.lower()
    words = set(re.findall(r"\w+", text))
    return [not words.isdisjoint(own.split()) for own in INSULTS.values()] + [bool(re.search(p, text)) for p in PATTERNS]


def _observe(batches):
    for run in runs(batches):
        votes = [bytes(pattern_votes(t or "")) for t in run.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [run.column("doc_id"), run.column("label").cast(pa.int32()), pa.array(votes, pa.binary()),
             pa.array([s.tobytes() for s in word_slots(run.column("text"))], pa.binary())], ["doc_id", "label", "votes", "slots"])


def _seen(rows: list[np.ndarray], weights: np.ndarray | None = None) -> np.ndarray:
    """In how many rows each slot occurs, or their summed weights; row by row, so that no copy of all slots is made."""
    out = np.zeros(1 << SLOT_BITS)
    for i, row in enumerate(rows):
        out[row] += 1 if weights is None else weights[i]  # a row's slots are distinct
    return out


def mine_voters(slots: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """A voter number for each slot that speaks for toxicity, -1 for the others."""
    n1, n0 = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    in1, in0 = _seen([s for s, t in zip(slots, toxic) if t]), _seen([s for s, t in zip(slots, toxic) if not t])
    p1, p0, p = in1 / n1, in0 / n0, (in1 + in0) / (n1 + n0)
    certain = (p1 - p0) / np.sqrt(np.maximum(p * (1 - p), 1e-9) * (1 / n1 + 1 / n0))
    chosen = np.flatnonzero((certain > 4) & (in1 >= 4) & (p1 > 12 * (in0 + 0.5) / n0))
    voters = np.full(1 << SLOT_BITS, -1, np.int32)
    voters[chosen[np.argsort(-certain[chosen], kind="stable")]] = np.arange(len(chosen)) % MINED_VOTERS
    return voters


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probabilities of the positive class from votes alone.

    Voters' rates in each class and their correlations within classes are found
    by expectation maximisation; correlated voters share their weight.
    """
    votes = votes[:, votes.any(0)].astype(float)
    fired = votes.sum(1)
    if not votes.shape[1]:
        return np.zeros(len(votes))
    p = np.clip(fired / 3, 0.01, 0.99)
    for _ in range(rounds):
        share = float(np.clip(p.mean(), 1e-3, 0.5))
        high, low = (p @ votes) / p.sum(), ((1 - p) @ votes) / (1 - p).sum()
        from1, from0 = votes - high, votes - low
        spread = ((from1 * p[:, None]).T @ from1 + (from0 * (1 - p)[:, None]).T @ from0) / len(votes)
        weights = np.linalg.solve(spread + 0.02 * np.eye(len(high)), high - low)
        logit = np.log(share / (1 - share)) + (votes - (high + low) / 2) @ weights
        p = 1 / (1 + np.exp(-np.clip(logit, -12, 12)))
    return p


def _fit_linear(slots: list[np.ndarray], p: np.ndarray, steps: int = 300) -> ToxicityModel:
    """Logistic regression on soft labels over the slots that tell most about them."""
    size = 1 << SLOT_BITS
    seen, mass = _seen(slots), _seen(slots, p)
    share = p.mean()
    tells = np.abs(mass - seen * share) / np.sqrt(np.maximum(seen, 1) * max(share * (1 - share), 1e-9))
    tells[seen < 3] = 0
    chosen = np.sort(np.argsort(-tells, kind="stable")[:FEATURES])
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(slots), len(chosen)), np.float32)
    for row, s in zip(x, slots):
        column = place[s]
        row[column[column >= 0]] = 1
    w, speed = np.zeros(len(chosen), np.float32), np.zeros(len(chosen), np.float32)
    share = float(np.clip(share, 1e-4, 1 - 1e-4))
    bias, bias_speed, p = float(np.log(share / (1 - share))), 0.0, p.astype(np.float32)
    steep = np.ones(len(chosen), np.float32)
    for _ in range(20):  # the largest curvature sets the step
        steep = x.T @ (x @ steep)
        size_now = float(np.linalg.norm(steep)) or 1.0
        steep /= size_now
    rate = np.float32(2.0 / max(1.0, 1 + size_now / len(x)))
    for _ in range(steps):
        off = 1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - p
        speed = 0.9 * speed - rate * (x.T @ off / len(x) + np.float32(2e-4) * w)
        bias_speed = 0.9 * bias_speed - float(rate * off.mean())
        w, bias = w + speed, bias + bias_speed
    weights = np.zeros(size, np.float32)
    weights[chosen] = w
    return ToxicityModel(weights, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, texts: int = TEXTS) -> ToxicityModel | None:
    """Fit on `docs` (doc_id, text) and `labels` (doc_id, label of 0 or 1).

    Voters are mined from about `per_class` labelled rows of each class; the label
    model and the classifier use about `texts` rows of `docs`, labelled or not.
    None if there is no text to learn from.
    """
    bound_batches(docs.sparkSession)
    chosen, counts = sample_by_class(labels.select("doc_id", "label"), "label", "doc_id", per_class)
    sample, _ = sample_by_class(docs.select("doc_id", "text", F.lit(-1).alias("label")), "label", "doc_id", texts)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    rows = labelled.unionByName(sample).mapInArrow(_observe, "doc_id long, label int, votes binary, slots binary").toArrow()
    order = pc.sort_indices(rows, [(c, "ascending") for c in ("label", "doc_id", "slots")])
    slots = [np.frombuffer(rows["slots"][i].as_buffer(), np.int32) for i in order.to_pylist()]  # views, no copies
    label, written = rows["label"].take(order).to_numpy(), rows["votes"].take(order).to_pylist()
    if not (label == -1).any():
        return None
    known, toxic = [s for s, v in zip(slots, label) if v >= 0], label[label >= 0]
    voters = mine_voters(known, toxic == 1)
    slots = [s for s, v in zip(slots, label) if v == -1]
    votes = np.zeros((len(slots), MINED_VOTERS + 1), bool)
    for row, s in zip(votes, slots):
        row[voters[s]] = True  # the last column gathers slots without a voter
    written = np.array([list(v) for v, own in zip(written, label == -1) if own], bool)
    # where a label is known, it is the posterior
    posterior = np.concatenate([label_model(np.hstack([votes[:, :-1], written])), toxic])
    return _scale(_fit_linear(slots + known, posterior), known, toxic, counts)


def _scale(model: ToxicityModel, slots: list[np.ndarray], toxic: np.ndarray, counts: dict) -> ToxicityModel:
    """Bring scores to the scale of labelled rows: `CUT` is where they part the classes best.

    The best cut has the highest F1 at the classes' true sizes, `counts`.
    """
    if len(set(toxic)) < 2:
        return model
    margins = np.array([model.weights[s].sum(dtype=float) + model.bias for s in slots])
    weight = (np.array([counts[0], counts[1]]) / np.bincount(toxic))[toxic]
    slope, _ = fit_logistic(margins, toxic, weight / weight.sum() * len(weight))
    order = np.argsort(-margins, kind="stable")
    caught, taken = np.cumsum((weight * toxic)[order]), np.cumsum(weight[order])
    best = int(np.argmax(2 * caught / (taken + counts[1])))
    last, after = margins[order[best]], margins[order[min(best + 1, len(order) - 1)]]
    offset = np.log(CUT / (1 - CUT)) - slope * (last + after) / 2
    return ToxicityModel(model.weights * np.float32(slope), model.bias * slope + offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) for each row of `docs`: the probability that its text is toxic.

    Null and empty texts have no words and get the lowest evidence there is;
    without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        weights, bias = shared.value
        for run in runs(batches):
            total = np.array([weights[s].sum(dtype=float) for s in word_slots(run.column("text"))]) + bias
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; the fold `held_out` takes no part in the fit."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs.where(fold("doc_id", 3) != 1), labels.where(fold("doc_id", 3) != 1))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                                              (F.col("score") >= CUT).cast("int").alias("predicted"))
