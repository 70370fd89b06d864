"""Toxicity of a text from its character n-grams.

A linear classifier over the n-grams that a text contains, and over those that it repeats: a stem that turns up by
chance in a clean text recurs in a toxic one. Each feature is scaled by its naive Bayes log-count ratio: how much more
often toxic training texts have it than others. Features that both have alike have a scale near zero and can't add up
to a verdict, however long the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import add_columns, text_bytes

#: Bytes in an n-gram: part of a word, and a whole short word or stem with the space before it.
LENGTHS = (5, 8)
#: An n-gram gives one feature for each of these numbers of occurrences that a text reaches.
REPEATS = (1, 2, 3, 4)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: At most so many labelled texts are used to fit the classifier.
MAX_TRAINING_TEXTS = 4000
SMOOTHING = 0.5
#: Features that toxic and other texts have about alike (by this log ratio), or that few texts have, have scale 0.
MIN_RATIO = 2.0
MIN_TEXTS = 4
PENALTY = 0.1
STEPS = 100
RATE = 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


def text_features(text: np.ndarray) -> np.ndarray:
    """The hashed features (by UTF-8 bytes, A-Z in lower case) that one text has, each once, in order."""
    codes = np.concatenate([[32], _LOWER[text], [32]]).astype(np.uint32)
    rolling, hashes = np.zeros(len(codes), np.uint32), [np.zeros(0, np.uint32)]
    for length in range(1, min(max(LENGTHS), len(codes)) + 1):
        rolling = rolling[:len(codes) - length + 1] * np.uint32(0x01000193) + codes[length - 1:] + np.uint32(1)
        if length in LENGTHS:
            hashes.append((rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * length))
    ngrams, times = np.unique(np.concatenate(hashes), return_counts=True)
    reached = [ngrams[times >= least] * np.uint32(0x9E3779B1 + 2 * least) >> np.uint32(32 - BUCKET_BITS) for least in REPEATS]
    return np.unique(np.concatenate(reached)).astype(np.int32)


def features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    return [text_features(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def train(found: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """One weight per feature, and the offset, from the texts' features and labels.

    Without labels of both kinds nothing tells texts apart, and none is called toxic.
    """
    toxic = np.asarray(toxic, np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return np.zeros(BUCKETS), -30.0
    counts = np.zeros((2, BUCKETS))
    for columns, label in zip(found, toxic):
        counts[int(label), columns] += 1
    totals = np.array([[(1 - toxic).sum()], [toxic.sum()]]) + 2 * SMOOTHING
    other, bad = np.log((counts + SMOOTHING) / totals)
    ratio = bad - other
    ratio[(counts.sum(0) < MIN_TEXTS) | (np.abs(ratio) < MIN_RATIO)] = 0
    telling = [columns[ratio[columns] != 0] for columns in found]
    columns = np.concatenate([np.zeros(0, np.int32), *telling])
    owner = np.repeat(np.arange(len(found)), [len(t) for t in telling])
    used, columns = np.unique(columns, return_inverse=True)
    values = ratio[used][columns]
    # Logistic regression on the scaled features, by gradient steps with momentum.
    n, weights, offset = max(len(found), 1), np.zeros(len(used)), 0.0
    squares = np.bincount(owner, values * values, len(found))
    rate = RATE / (np.mean(squares) + 1) if len(squares) else 0.0
    moving, drift = np.zeros(len(used)), 0.0
    for _ in range(STEPS):
        logits = np.bincount(owner, values * weights[columns], len(found)) + offset
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic
        slope = np.bincount(columns, values * error[owner], len(used)) / n + PENALTY / n * weights
        moving, drift = 0.9 * moving - rate * slope, 0.9 * drift - rate * error.mean()
        weights, offset = weights + moving, offset + drift
    ratio[used] *= weights
    return ratio, float(offset)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[np.ndarray, float]:
    """Fit the classifier to a table of labelled texts that :func:`affinity.llm.labels.labelled_sample` has bounded."""
    rows = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("double").alias("label")).collect()
    return train(features(pa.array([r["text"] for r in rows], pa.string())), np.array([r["label"] for r in rows]))


def score_toxicity(df: DataFrame, model: tuple[np.ndarray, float], text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic.

    Null and empty texts hold no n-gram and get the classifier's base probability; a model fitted without labels of both
    kinds gives every text a score next to 0; repeated rows repeat their
    result; an input column named like the output is replaced; an empty table gives an empty table.
    """
    weights, offset = model
    shared = df.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def compute(texts: pa.Array) -> list[pa.Array]:
        logits = np.array([shared.value[f].sum(dtype=np.float64) for f in features(texts)]) + offset
        return [pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())]

    return add_columns(df, text, {score: T.DoubleType()}, compute)
