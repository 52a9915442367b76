"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The model is trained by FTRL-proximal: every coordinate has its own learning
rate, and L1 regularisation leaves weights only for the few n-grams that tell
toxic from clean texts, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.words import mix, owners, slices, word_hashes

BUCKETS = 1 << 22


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by ascending feature number, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs that skip one word, with the text each comes from."""
    words, bounds = word_hashes(texts)
    text = owners(bounds)
    parts, of = [words], [text]
    for gap, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
        same = text[:-gap] == text[gap:]
        parts.append(mix(words[:-gap][same] * np.uint64(3) + words[gap:][same] + np.uint64(salt)))
        of.append(text[gap:][same])
    return (np.concatenate(parts) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(of)


def _train(
    examples: list[tuple[np.ndarray, int]], epochs: int, alpha: float, beta: float, l1: float, l2: float, toxic_weight: float
) -> tuple[np.ndarray, np.ndarray, float]:
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for _ in range(epochs):
        for features, label in examples:
            zi, ni = z[features], n[features]
            shrunk = np.sign(zi) * l1 - zi
            shrunk[-1] = -zi[-1]  # the intercept is not regularised
            wi = np.where((np.abs(zi) > l1) | (features == BUCKETS), shrunk / ((beta + np.sqrt(ni)) / alpha + l2), 0.0)
            g = 1 / (1 + np.exp(-np.clip(wi.sum(), -35, 35))) - label
            g *= toxic_weight if label else 1.0
            z[features] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * wi
            n[features] = ni + g * g
    keep = np.abs(z) > l1
    keep[-1] = True
    at = np.flatnonzero(keep)
    w = (np.sign(z[at]) * l1 * (at < BUCKETS) - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2)
    return at[:-1], w[:-1], float(w[-1])


def fit_toxicity(
    labelled: DataFrame,
    sample_rows: int = 20_000,
    epochs: int = 5,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 12.0,
    l2: float = 0.0,
    toxic_weight: float = 2.0,
) -> ToxicityModel:
    """Train on ``labelled`` (columns ``text`` and ``toxic``, 0 or 1).

    At most ``sample_rows`` rows are used, which the caller picks; they are
    read by one task.  ``toxic_weight`` makes up for toxic rows being few.  Rows without a label are left out, a null text counts
    as empty, and a repeated row counts each time.  Without any labelled row
    the model scores every text 0.5.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples: list[tuple[int, np.ndarray, int]] = []
        for batch in batches:
            labels = batch.column("toxic").to_pylist()
            done = 0
            for texts in slices(batch.column("text")):
                features, text = text_features(texts)
                keys = np.unique(text * (BUCKETS + 1) + features)
                cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * (BUCKETS + 1))
                for i in range(len(texts)):
                    own = np.append(keys[cuts[i] : cuts[i + 1]] - i * (BUCKETS + 1), BUCKETS).astype(np.int32)
                    order = int(mix(np.array([own.sum() + len(own)], np.uint64))[0])
                    examples.append((order, own, int(labels[done + i])))
                done += len(texts)
        examples.sort(key=lambda x: (x[0], x[2]))  # the same order in every run
        at, w, intercept = _train([x[1:] for x in examples], epochs, alpha, beta, l1, l2, toxic_weight)
        yield pa.record_batch({"feature": np.append(at, BUCKETS).astype(np.int64), "weight": np.append(w, intercept)})

    rows = labelled.where(F.col("toxic").isNotNull()).select("text", "toxic").limit(sample_rows)
    model = rows.coalesce(1).mapInArrow(train, "feature long, weight double").toPandas().sort_values("feature")
    if model.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(model["feature"].to_numpy()[:-1], model["weight"].to_numpy()[:-1], float(model["weight"].iloc[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Likelihood from 0 to 1 that each whole text is toxic.

    Every n-gram counts once per text, however often it occurs.  Null and
    empty texts score what the intercept gives.
    """
    at, w, intercept = model.features, model.weights, model.intercept

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        known = np.zeros(BUCKETS, bool)
        known[at] = True
        for part in slices(texts):
            features, owner = text_features(part)
            hit = known[features]
            keys = np.unique(owner[hit] * BUCKETS + features[hit])
            sums = np.bincount(keys // BUCKETS, w[np.searchsorted(at, keys % BUCKETS)], minlength=len(part))
            out.append(1 / (1 + np.exp(-np.clip(sums + intercept, -35, 35))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)
