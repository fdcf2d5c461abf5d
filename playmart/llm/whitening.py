"""Embedding whitening from exact variances of dimensions and of their pairwise sums.

The covariance of two dimensions follows from three variances:
2 cov(a, b) = var(a + b) - var(a) - var(b). So tasks only add up squares, of every
dimension and of every sum of two, in whole numbers and without rounding. The
values are centred before they are squared: on the whole number next to the mean,
and by the remaining fraction when the covariance is assembled. The driver receives one
number for each pair of dimensions and finds the eigenvectors.

Vectors that are missing, empty or hold a missing or non-finite entry are left
out. A component without variance has no whitened values (NULL). Of an empty table
nothing is returned. Vectors of different lengths raise an error. Repeated rows
count as often as they occur. Only the identifier and vector columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.vectors import complete_vectors, scaled_entries

SCALE, SHIFT = 64, 1_000_000
WHOLE = pa.decimal128(38, 0)
# Share of the total variance below which a component counts as constant.
CONSTANT = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What the vectors have in common, in units of 1 / SCALE."""

    n: int
    sums: list[int]  # of floor(SCALE * entry) + SHIFT, for each dimension
    centre: np.ndarray  # the whole number next to each mean, without SHIFT
    rest: np.ndarray  # n times the distance from there to the mean
    values: np.ndarray  # eigenvalues, falling
    axes: np.ndarray  # unit eigenvectors [dimension, component]
    total: float  # sum of all variances

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the scaled entries of some vectors; NaN for constant components."""
        centred = (x - self.centre) - self.rest.astype(np.float64) / self.n
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.values > CONSTANT * self.total, centred @ self.axes / np.sqrt(np.abs(self.values)), np.nan)


def exact(x: np.ndarray, largest_result: int) -> np.ndarray:
    """``x`` itself if all results fit 64 bits, else as Python integers, which have no bound."""
    return x if largest_result < 2**63 else x.astype(object)


def summed(rows: DataFrame, sums: callable) -> dict[tuple[int, int], int]:
    """Totals by (i, j) of what ``sums`` yields, as (i, j, number), for the scaled entries of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], int] = {}
        for batch in batches:
            if batch.num_rows:
                for i, j, value in sums(scaled_entries(batch["vector"], SCALE)):
                    total[i, j] = total.get((i, j), 0) + int(value)
        at = list(total)
        columns = [pa.array([x[0] for x in at], pa.int32()), pa.array([x[1] for x in at], pa.int32()), pa.array([Decimal(total[x]) for x in at], WHOLE)]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "value"])

    found = rows.select("vector").mapInArrow(run, "i int, j int, value decimal(38,0)")
    return {(x["i"], x["j"]): int(x["value"]) for x in found.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}


def entry_sums(x: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The number of rows as (-1, -1), and the sum of each dimension."""
    yield -1, -1, len(x)
    for i, value in enumerate(exact(x, int(np.abs(x).max()) * len(x)).sum(axis=0)):
        yield i, i, value


def square_sums(x: np.ndarray, centre: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Sums of (x_i + x_j)^2 for all i <= j."""
    x = x - centre
    x = exact(x, 4 * int(np.abs(x).max()) ** 2 * len(x))
    for i in range(x.shape[1]):
        both = x[:, i:] + x[:, i : i + 1]
        for j, value in enumerate((both * both).sum(axis=0), i):
            yield i, j, value


def fit(embeddings: DataFrame, vector_col: str = "embedding") -> Whitening | None:
    """Eigenvectors and eigenvalues of the covariance of all complete vectors; None if there are none."""
    rows = complete_vectors(embeddings.select(embeddings[vector_col].alias("vector")), "vector")
    first = summed(rows, entry_sums)
    n = first.pop((-1, -1), 0)
    if not n:
        return None
    plain = [first[i, i] for i in range(len(first))]
    centre = np.array([(2 * s + n) // (2 * n) for s in plain], np.int64)
    rest = [s - n * int(c) for s, c in zip(plain, centre)]
    squares = summed(rows, lambda x: square_sums(x, centre))
    # n^2 times the variance of each sum of two dimensions; i with itself gives four times its own variance.
    spread = {(i, j): n * value - (rest[i] + rest[j]) ** 2 for (i, j), value in squares.items()}
    covariance = np.empty((len(plain), len(plain)))
    for (i, j), value in spread.items():
        covariance[i, j] = covariance[j, i] = (4 * value - spread[i, i] - spread[j, j]) / (8 * n * n)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    # Of the two signs, the one that makes the largest entry positive.
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))])
    return Whitening(n, [s + n * SHIFT for s in plain], centre, np.array(rest, np.int64), values, axes, float(np.trace(covariance)))


def whiten(embeddings: DataFrame, fitted: Whitening, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id, deviation and whitened for each complete vector.

    ``whitened`` has the first ``components`` coordinates. ``deviation`` is the sum over
    the dimensions of (n * x - sum of x)^2 for the whole numbers x, without rounding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = scaled_entries(batch["vector"], SCALE)
            y = x - fitted.centre
            largest = fitted.n * int(np.abs(y).max()) + int(np.abs(fitted.rest).max())
            far = exact(y, largest**2 * y.shape[1]) * fitted.n - fitted.rest
            deviation = pa.array([Decimal(int(d)) for d in (far * far).sum(axis=1)], WHOLE)
            white = fitted.project(x)[:, :components]
            flat = pa.array(white.ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays([batch["id"], deviation, lists], ["id", "deviation", "whitened"])

    rows = embeddings.select(embeddings[id_col].cast("long").alias("id"), embeddings[vector_col].alias("vector"))
    return complete_vectors(rows, "vector").mapInArrow(run, "id long, deviation decimal(38,0), whitened array<double>")


def identity_error(embeddings: DataFrame, fitted: Whitening, components: int = 32, vector_col: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened vectors, as measured on them, and the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                white = fitted.project(scaled_entries(batch["vector"], SCALE))[:, :components]
                white = np.column_stack([white, np.ones(len(white))])
                total = total + white.T @ white
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    rows = complete_vectors(embeddings.select(embeddings[vector_col].alias("vector")), "vector")
    found = rows.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = max(x["i"] for x in found) + 1
    moments = np.empty((size, size))
    for x in found:
        moments[x["i"], x["j"]] = x["value"] / fitted.n
    means = moments[-1, :-1]
    off = np.abs(moments[:-1, :-1] - np.outer(means, means) - np.eye(size - 1))
    return float(np.nanmax(off, initial=0.0))
