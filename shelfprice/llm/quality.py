"""Score text quality with a classifier learned from trusted positives and unlabelled text.

No negative examples are needed. The share of good text among the unlabelled
rows (the class prior) is estimated first. Then the classifier minimises the
non-negative unbiased risk: the loss of the positives as good text, plus the
loss of the unlabelled rows as bad text less the part that the good text among
them accounts for, which is never let below zero.

A text is described by how its kinds of characters follow each other, by its
repetition and by its length, so one model serves all languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.llm.perplexity import text_measures
from shelfprice.llm.text_arrays import text_slices

# Lower-case letters 0, upper case 1, digits 2, UTF-8 bytes beyond ASCII 3, control characters 4,
# and one kind for each other ASCII character.
KIND = np.full(256, 4, dtype=np.int64)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 0, 1, 2, 3
OTHERS = [b for b in (9, 10, *range(32, 127)) if not chr(b).isalnum()]
KIND[OTHERS] = np.arange(5, 5 + len(OTHERS))
KINDS = 5 + len(OTHERS)
N_FEATURES = KINDS * KINDS + 6


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: square roots of the shares of character-kind pairs, then measures of its words and lines."""
    n = len(offsets) - 1
    out = np.zeros((n, N_FEATURES), dtype=np.float32)
    kinds = KIND[data]
    pairs = kinds[:-1] * KINDS + kinds[1:]
    for i in range(n):
        own = pairs[offsets[i] : offsets[i + 1] - 1]
        if len(own):
            out[i, : KINDS * KINDS] = np.sqrt(np.bincount(own, minlength=KINDS * KINDS) / len(own))
    m = text_measures(data, offsets)
    words = np.maximum(m["n_words"], 1)
    out[:, -6] = np.log1p(m["n_words"]) / 10
    out[:, -5] = m["word_chars"] / words / 10
    out[:, -4] = m["n_symbols"] / words
    out[:, -3] = np.minimum(m["n_dup_lines"] / np.maximum(1, words / 10), 1)
    out[:, -2] = m["n_repeat_words"] / words
    out[:, -1] = 1
    return np.clip(out, 0, 3)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_weights(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 300, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model.

    With a ``prior`` they minimise the non-negative risk. Without one they tell
    positives from unlabelled rows, which the estimate of the prior builds on.
    """
    used = np.flatnonzero(positive.any(axis=0) | unlabelled.any(axis=0))
    positive, unlabelled = np.ascontiguousarray(positive[:, used]), np.ascontiguousarray(unlabelled[:, used])
    w = np.zeros(len(used), dtype=np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = _sigmoid(positive @ w), _sigmoid(unlabelled @ w)
        as_bad_u = u @ unlabelled / len(u)  # gradient of the unlabelled rows' loss as bad text
        as_good_p, as_bad_p = (p - 1) @ positive / len(p), p @ positive / len(p)
        if prior is None:
            gradient = as_good_p + as_bad_u
        else:
            bad_risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
            rest = as_bad_u - prior * as_bad_p
            gradient = prior * as_good_p + rest if bad_risk >= 0 else -rest
        gradient = (gradient + decay * w).astype(np.float32)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    out = np.zeros(N_FEATURES)
    out[used] = w
    return out


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among the unlabelled rows.

    Positives score high. Above any threshold the unlabelled rows are at least the
    prior times as frequent as the positives, and about that where hardly any bad
    text scores as high. So the estimate is the least ratio of the two shares, each
    widened by its sampling error. Half of the rows fit the score, the other half
    are compared.
    """
    w = fit_weights(positive[::2], unlabelled[::2], None, steps=200)
    p, u = np.sort(positive[1::2] @ w), np.sort(unlabelled[1::2] @ w)
    if not len(p) or not len(u):
        return 0.5
    above_p = 1 - np.searchsorted(p, p) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    error = np.sqrt(np.log(20) / 2) * (len(p) ** -0.5 + len(u) ** -0.5)
    best = np.argmin((above_u + error) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.95))


def _learn(prior: float | None):
    """Weights from rows of (trusted, text); all rows arrive in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[np.ndarray]] = {True: [], False: []}
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                x, trusted = text_features(data, offsets), rows.column(0).to_numpy(zero_copy_only=False)
                for kind in held:
                    held[kind].append(x[trusted == kind])
        if sum(map(len, held[True])) and sum(map(len, held[False])):
            x = {kind: np.concatenate(held.pop(kind)) for kind in (True, False)}
            w = fit_weights(x[True], x[False], estimate_prior(x[True], x[False]) if prior is None else prior)
            yield pa.RecordBatch.from_arrays([pa.array([w.tolist()], pa.list_(pa.float64()))], names=["weights"])

    return run


def fit_quality(positives: DataFrame, unlabelled: DataFrame, sample_rows: int = 5000, prior: float | None = None) -> np.ndarray:
    """Weights from the texts of ``positives`` and ``unlabelled`` (column ``text``), at most ``sample_rows`` of each.

    The sample is bounded because a model of this size gains nothing from more
    rows. It takes the rows with the lowest text hash, so reruns give the same
    model. One task fits the model, and only the weights reach the driver. Without
    positives, or without unlabelled rows, every text scores 0.5.
    """
    def sample(df: DataFrame, trusted: bool) -> DataFrame:
        return df.select(F.lit(trusted).alias("trusted"), "text").orderBy(F.xxhash64("text"), "text").limit(sample_rows)

    rows = sample(positives, True).unionByName(sample(unlabelled, False)).coalesce(1)
    learned = rows.mapInArrow(_learn(prior), "weights array<double>").collect()
    return np.array(learned[0].weights) if learned else np.zeros(N_FEATURES)


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` up) to every document.

    Null and empty texts are scored like any other, as texts of no words. Input
    columns named ``score`` or ``predicted`` are replaced; all others stay.
    """
    held = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                score = _sigmoid(text_features(data, offsets) @ held.value)
                added = [pa.array(score, pa.float64()), pa.array((score >= threshold).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "score", "predicted"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(run, schema)
