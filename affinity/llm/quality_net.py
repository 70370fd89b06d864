"""Text quality from raw bytes: a small convolutional network in NumPy.

A text is cut into overlapping chunks that cover all of it. Learnt filters slide over the bytes of a chunk and
the strongest response of each filter is kept; averaged over the chunks, these responses give one
probability. There is no tokenisation, so any language and any kind of junk is handled alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import add_columns, text_bytes

CHUNK = 512
STEP = 448  # chunks overlap by the rest
WIDTH = 4
FILTERS = 24
#: At most so many labelled texts, and chunks of each text in each pass, are used to fit the network.
MAX_TRAINING_TEXTS = 3000
CHUNKS_PER_PASS = 3
PASSES = 12


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of every chunk and the text that it belongs to; each text has at least one.

    A chunk that would run past its text's end is moved back to end with it, if the text is long enough.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - CHUNK) // STEP) + 1)
    owner = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.minimum(within * STEP, np.maximum(sizes[owner] - CHUNK, 0))
    return offsets[:-1][owner] + starts, owner


class ByteNet:
    """``filters`` has one row of responses for each position in the window and byte value."""

    def __init__(self, filters: np.ndarray, bias: np.ndarray, weights: np.ndarray, offset: float):
        self.filters, self.bias, self.weights, self.offset = filters, bias, weights, offset

    def pooled(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, at least 0, and where in the chunk it is."""
        length = int((ends - starts).max(initial=1))
        at = starts[:, None] + np.arange(length + WIDTH - 1)
        codes = np.where(at < ends[:, None], data[np.minimum(at, max(len(data) - 1, 0))], 0) if len(data) else np.zeros(at.shape, np.uint8)
        found = self.filters[0][codes[:, :length]]
        for k in range(1, WIDTH):
            found += self.filters[k][codes[:, k:k + length]]
        best = found.argmax(1)
        top = np.take_along_axis(found, best[:, None], 1)[:, 0] + self.bias
        return np.maximum(top, 0), best

    def score(self, texts: pa.Array) -> np.ndarray:
        """One probability per text; a null or empty text has the probability of an empty chunk."""
        data, offsets = text_bytes(texts)
        starts, owner = cut_chunks(data, offsets)
        ends = np.minimum(starts + CHUNK, offsets[1:][owner])
        logits = np.concatenate([self.pooled(data, starts[i:i + 64], ends[i:i + 64])[0] @ self.weights
                                 for i in range(0, len(starts), 64)]) if len(starts) else np.zeros(0)
        means = np.bincount(owner, logits, len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-np.clip(means + self.offset, -30, 30)))


def train(texts: list[str | None], good: np.ndarray, seed: int = 0, passes: int = PASSES) -> ByteNet:
    """Fit the network by Adam on random chunks of the texts; both classes weigh the same.

    Without labels of both kinds nothing tells texts apart, and all are called good.
    """
    rng = np.random.default_rng(seed)
    good = np.asarray(good, np.float64)
    if not 0 < good.sum() < len(good):
        return ByteNet(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS), np.zeros(FILTERS), 30.0)
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, owner = cut_chunks(data, offsets)
    ends = np.minimum(starts + CHUNK, offsets[1:][owner])
    balance = np.where(good > 0.5, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    shapes = {"filters": (WIDTH, 256, FILTERS), "bias": (FILTERS,), "weights": (FILTERS,), "offset": (1,)}
    values = {n: np.zeros(s, np.float32) for n, s in shapes.items()}
    values["filters"] = rng.normal(0, 0.3, shapes["filters"]).astype(np.float32)
    values["weights"] = rng.normal(0, 0.3, FILTERS).astype(np.float32)
    first, second = ({n: np.zeros(s, np.float32) for n, s in shapes.items()} for _ in range(2))
    step = 0
    for number in range(passes):
        # The same number of chunks from every text, long or short.
        order = rng.permutation(len(starts))
        order = order[np.argsort(owner[order], kind="stable")]
        ranks = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = rng.permutation(order[ranks < CHUNKS_PER_PASS])
        # A quarter of the chunks are cut short, so that short texts can be told apart too.
        stops = np.where(rng.random(len(starts)) < 0.25, np.minimum(ends, starts + rng.integers(20, 200, len(starts))), ends)
        rate = 0.02 * (1 - number / passes) + 0.001
        for i in range(0, len(chosen), 64):
            batch = chosen[i:i + 64]
            net = ByteNet(values["filters"], values["bias"], values["weights"], 0.0)
            pooled, best = net.pooled(data, starts[batch], stops[batch])
            chance = 1 / (1 + np.exp(-np.clip(pooled @ values["weights"] + values["offset"], -30, 30)))
            error = ((chance - good[owner[batch]]) * balance[owner[batch]] / len(batch)).astype(np.float32)
            back = error[:, None] * values["weights"] * (pooled > 0)
            slopes = {"weights": pooled.T @ error + 1e-4 * values["weights"], "offset": error.sum(keepdims=True),
                      "bias": back.sum(0), "filters": 1e-5 * values["filters"]}
            for k in range(WIDTH):
                at = starts[batch][:, None] + best + k
                code = np.where(at < stops[batch][:, None], data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else 0, 0)
                np.add.at(slopes["filters"][k], (code, np.arange(FILTERS)[None, :]), back)
            step += 1
            for n, slope in slopes.items():
                first[n] += 0.1 * (slope - first[n])
                second[n] += 0.01 * (slope * slope - second[n])
                values[n] = values[n] - rate * (first[n] / (1 - 0.9 ** step)) / (np.sqrt(second[n] / (1 - 0.99 ** step)) + 1e-6)
    return ByteNet(values["filters"], values["bias"], values["weights"], float(values["offset"][0]))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> ByteNet:
    """Fit the network to a table of labelled texts that :func:`affinity.llm.labels.labelled_sample` has bounded."""
    rows = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("double").alias("label")).collect()
    return train([r["text"] for r in rows], np.array([r["label"] for r in rows]))


def score_quality(df: DataFrame, net: ByteNet, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is good.

    Null and empty texts get the probability of an empty chunk; a network fitted without labels of both kinds gives every
    text a score next to 1; repeated rows repeat their result; an input column
    named like the output is replaced; an empty table gives an empty table.
    """
    shared = df.sparkSession.sparkContext.broadcast(net)
    return add_columns(df, text, {score: T.DoubleType()}, lambda texts: [pa.array(shared.value.score(texts), pa.float64())])
