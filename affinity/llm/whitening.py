"""Whitening of embeddings: uncorrelated components of unit variance, by an incremental eigendecomposition.

Every task keeps the eigenvectors and eigenvalues of its rows' scatter about their mean, and changes them by rank-one
updates: adding a vector times itself to a matrix moves each eigenvalue to the next root of the secular equation.
The tasks' spectra are combined by the same updates, one for each of the other's eigenvectors. The resulting basis is
then refined once: all rows are projected on it, and the small matrix of their products is diagonalised.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import drop_clashing, map_arrow

COMPONENTS = 32
#: Components whose share of the variance is no more than rounding can't be scaled to unit variance.
MIN_SHARE = 1e-13
#: So many groups of tasks combine what they have found before the driver does; each sends one matrix.
MERGE_GROUPS = 32
BISECTIONS = 140
BATCH_ROWS = 4096


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of a matrix after ``change`` times itself is added to it."""
    z = change @ vectors
    size = float(z @ z)
    if size == 0:
        return values, vectors
    vectors, z = vectors.copy(), z.copy()
    small = 8 * np.finfo(float).eps * max(float(np.abs(values).max()), size)
    # Deflation: of two equal eigenvalues one can be turned out of the way, and what the change hardly touches stays.
    last = -1
    for i in np.flatnonzero(np.abs(z) * np.sqrt(size) > small):
        if last >= 0 and values[i] - values[last] <= small:
            length = np.hypot(z[last], z[i])
            c, s = z[i] / length, z[last] / length
            z[i], z[last] = length, 0.0
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
        last = i
    moving = np.flatnonzero(np.abs(z) * np.sqrt(size) > small)
    if not len(moving):
        return values, vectors
    d, z = values[moving], z[moving]
    weights = z * z
    # One root lies above each eigenvalue and below the next; it is sought as a distance from the nearer of the two.
    gaps = np.append(np.diff(d), weights.sum() * (1 + 1e-12))
    middle = 1 + (weights / (d[:, None] - (d + gaps / 2)[None, :]).T).sum(1)
    upper = (middle < 0) & (np.arange(len(d)) < len(d) - 1)
    origin = np.arange(len(d)) + upper
    low = np.where(upper, -gaps / 2, 0.0)
    high = np.where(upper, 0.0, np.where(np.arange(len(d)) < len(d) - 1, gaps / 2, gaps))
    from_origin = d[None, :] - d[origin][:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(BISECTIONS):
            at = (low + high) / 2
            above = 1 + (weights / (from_origin - at[:, None])).sum(1) > 0
            low, high = np.where(above, low, at), np.where(above, at, high)
    at = np.where(upper, low, high)
    away = from_origin - at[:, None]  # old eigenvalue minus new one: a row for each new one
    # The change that has exactly these roots; it keeps the eigenvectors at right angles.
    between = np.abs(d[None, :] - d[:, None]) + np.eye(len(d))
    z = np.copysign(np.exp((np.log(np.abs(away)).sum(0) - np.log(between).sum(0)) / 2), z)
    turn = z / away
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    vectors[:, moving] = vectors[:, moving] @ turn.T
    values = values.copy()
    values[moving] = d[origin] + at
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number of rows, exact sums of their whole-number coordinates, and the eigendecomposition of their scatter."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, changes: np.ndarray, n: int, sums: np.ndarray) -> None:
        """Take in ``n`` rows with these sums, whose scatter is the sum of each of the ``changes`` times itself."""
        if self.n:
            apart = self.sums / self.n - sums / n
            changes = np.vstack([changes, apart * np.sqrt(self.n * n / (self.n + n))])
        for change in changes:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        """Rows enter as the few rows of their triangular factor, which has the same scatter."""
        for at in range(0, len(rows), BATCH_ROWS):
            part = rows[at:at + BATCH_ROWS]
            sums = part.sum(0)
            self.add(np.linalg.qr(part - sums / len(part), mode="r"), len(part), sums)

    def merge(self, other: Spectrum) -> None:
        if other.n:
            self.add((other.vectors * np.sqrt(np.maximum(other.values, 0))).T, other.n, other.sums)


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """Whole-number vectors of one length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy()
    sizes = np.diff(vectors.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vectors differ in length")
    return flat.reshape(len(sizes), -1)


def _summed(df: DataFrame, column: str, start: Callable[[int], object], add: Callable, merge: Callable):
    """One state over all rows: each task ``add``s its own rows to one, then groups of tasks ``merge`` theirs."""
    def state_batch(group: int, state: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([pickle.dumps(state)], pa.binary())], names=["group", "state"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            rows = matrix_of(batch.column(column))
            if len(rows):
                state = add(start(rows.shape[1]) if state is None else state, rows)
        if state is not None:
            yield state_batch(TaskContext.get().partitionId() % MERGE_GROUPS, state)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, group = None, 0
        for batch in batches:
            for group, packed in zip(batch.column("group").to_pylist(), batch.column("state").to_pylist()):
                total = pickle.loads(packed) if total is None else merge(total, pickle.loads(packed))
        yield state_batch(group, total)

    schema = "group int, state binary"
    groups = map_arrow(df.select(column), partial, schema).groupBy("group").applyInArrow(combine, schema).orderBy("group").collect()
    total = None
    for row in groups:
        total = pickle.loads(row["state"]) if total is None else merge(total, pickle.loads(row["state"]))
    return total


@dataclass
class Whitener:
    """``vectors`` has a column for each component, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Squared distance of each row from the mean, times the squared number of rows: a whole number, exact."""
        away = rows * self.n - self.sums
        if len(away) and float(np.abs(away).max()) ** 2 * away.shape[1] >= 2.0 ** 62:
            away = away.astype(object)
        return (away * away).sum(1).tolist()


def fit_whitening(df: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitener:
    """Fit to all rows of a table of whole-number vectors (``array<long>``) of one length.

    An empty table, or rows that are all equal, give a whitener without components.

    Only square matrices of the vectors' length reach the driver, one for each of ``MERGE_GROUPS`` groups of tasks.
    """
    def added(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
        spectrum.add_rows(rows)
        return spectrum

    def merged(spectrum: Spectrum, other: Spectrum) -> Spectrum:
        spectrum.merge(other)
        return spectrum

    found = _summed(df, vector, Spectrum.empty, added, merged)
    if found is None:
        return Whitener(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    basis, mean = found.vectors, found.sums / found.n

    def products(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
        projected = (rows - mean) @ basis
        return total + projected.T @ projected

    small = _summed(df, vector, lambda size: np.zeros((size, size)), products, np.add) / found.n
    values, turn = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(-values, kind="stable")
    share = values[order] / max(values.sum(), np.finfo(float).tiny)
    kept = order[:components][share[:components] > MIN_SHARE]
    return Whitener(found.n, found.sums, values[kept], (basis @ turn)[:, kept], values[kept] / max(values.sum(), np.finfo(float).tiny))


def identity_error(df: DataFrame, whitener: Whitener, vector: str = "vector") -> float:
    """Largest difference between the covariance of the whitened rows and the identity matrix."""
    def products(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
        white = whitener.apply(rows)
        return total + white.T @ white

    size = len(whitener.values)
    if not size:
        return 0.0
    total = _summed(df, vector, lambda _: np.zeros((size, size)), products, np.add)
    return float(np.abs(total / whitener.n - np.eye(size)).max(initial=0))


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector isn't null and holds neither null nor infinite values nor NaN."""
    return df.filter(F.col(vector).isNotNull()).filter(
        F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))


def whiten(df: DataFrame, whitener: Whitener, vector: str = "vector", whitened: str = "whitened", deviation: str = "deviation") -> DataFrame:
    """Add each row's whitened components, strongest first, and its exact squared distance from the mean times n squared.

    ``vector`` holds whole numbers (``array<long>``) without nulls, all of the length that the whitener was fitted to.
    Repeated rows and keys repeat their result, columns named like an output are replaced, an empty table stays empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(whitener)
    rows = drop_clashing(df, [whitened, deviation])
    carried = rows.columns
    schema = T.StructType([*rows.schema.fields, T.StructField(whitened, T.ArrayType(T.DoubleType())), T.StructField(deviation, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix_of(batch.column(vector))
            white = shared.value.apply(values)
            ends = np.arange(len(values) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                                              pa.array(shared.value.deviations(values), pa.int64())], names=schema.names)

    return map_arrow(rows, run, schema)
