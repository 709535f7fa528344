"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are scaled to whole numbers, so counts and sums over any number of
rows are exact. Spark sums the centred scatter matrix partition by partition;
only that matrix, whose size depends on the vectors' length alone, reaches
the driver. There a pivoted Cholesky factorisation finds its rank and a
triangular factor, and one-sided Jacobi rotations make the factor's columns
orthogonal. Their squared norms are then the eigenvalues and the columns
themselves, scaled to length one, the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import by_batch, read

# Vectors are rounded down to multiples of 1 / SCALE and moved by OFFSET steps.
SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
WHITENED = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)
# Jacobi sweeps after which rotations must have died out; about ten are usual.
MAX_SWEEPS = 60


class Whitening(NamedTuple):
    """A fitted whitening of ``n`` vectors with per-dimension ``sums``.

    ``basis`` has one unit column per component, ``variances`` falls, and
    ``total`` is the variance of all dimensions together.
    """

    n: int
    sums: np.ndarray
    basis: np.ndarray
    variances: np.ndarray
    total: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of whole-number vectors, one column per component."""
        return centred(x, self.n, self.sums) @ self.basis / np.sqrt(self.variances)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector and all its entries are present and finite, as (vec_id, vector array<double>)."""
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(entries.isNotNull() & finite).select(F.col("vec_id").cast("long"), entries.alias("vector"))


def whole_numbers(vectors: pa.Array, dims: int) -> np.ndarray:
    """A batch of vectors as rows of whole numbers; missing last entries of shorter vectors count as 0."""
    out = np.zeros((len(vectors), dims))
    sizes = np.diff(vectors.offsets.to_numpy())
    out[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * out).astype(np.int64) + OFFSET


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance of every entry from its dimension's mean, exact up to one division."""
    return (n * x - sums) / n


def _task_sums(make: Callable[[np.ndarray], np.ndarray], dims: int) -> Callable:
    """One row per matrix cell and task: the sum of ``make`` over the task's batches."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = make(whole_numbers(batch.column("vector"), dims))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "v"])

    return work


def summed(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray], dims: int, kind: str = "double") -> np.ndarray:
    """Sum over all vectors of an array that ``make`` gives for a batch of them, flattened."""
    cells = rows.select("vector").mapInArrow(_task_sums(make, dims), f"cell long, v {kind}")
    return cells.groupBy("cell").agg(F.sum("v").alias("v")).toPandas().sort_values("cell").v.to_numpy()


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L L' = matrix and as many columns as the matrix has rank.

    The largest remaining diagonal entry is the next pivot; with rows in pivot
    order L is triangular. It ends when only rounding errors remain.
    """
    size = len(matrix)
    factor, left, pivots = np.zeros((size, size)), np.diag(matrix).astype(float), []
    least = size * np.finfo(float).eps * left.max(initial=0.0)
    while len(pivots) < size and left.max() > least:
        rank, pivot = len(pivots), int(left.argmax())
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(left[pivot])
        column[pivots] = 0.0
        factor[:, rank] = column
        left -= column**2
        pivots.append(pivot)
        left[pivots] = 0.0
    return factor[:, : len(pivots)]


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated, two at a time, until all are orthogonal.

    A sweep meets every pair of columns once, in rounds of disjoint pairs that
    are rotated together.
    """
    columns = np.array(factor, dtype=float)
    size = columns.shape[1]
    if size < 2:
        return columns
    seats = list(range(size + size % 2))
    for _ in range(MAX_SWEEPS):
        largest = 0.0
        for _ in range(len(seats) - 1):
            pairs = [(a, b) for a, b in zip(seats[: len(seats) // 2], reversed(seats)) if max(a, b) < size]
            i, j = np.array(pairs).T
            x, y = columns[:, i], columns[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            largest = max(largest, (np.abs(xy) / np.sqrt(xx * yy)).max())
            # Of the two angles that work, the one of at most 45 degrees leaves the columns in place.
            angle = 0.5 * np.arctan2(np.where(xx < yy, -2, 2) * xy, np.abs(xx - yy))
            cos, sin = np.cos(angle), np.sin(angle)
            columns[:, i], columns[:, j] = cos * x + sin * y, cos * y - sin * x
            seats = [seats[0], seats[-1], *seats[1:-1]]
        if largest <= size * np.finfo(float).eps:
            return columns
    raise ArithmeticError("the rotations did not settle")


def fit(rows: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Fit on every vector of ``rows``, as ``usable`` returns them; all have at most ``dims`` entries.

    There are fewer components than asked for if the vectors span fewer dimensions.
    """
    counted = summed(rows, lambda x: np.append(x.sum(0), len(x)), dims, "long")
    n, sums = int(counted[-1]), counted[:-1]

    def scatter(x: np.ndarray) -> np.ndarray:
        apart = centred(x, n, sums)
        return apart.T @ apart

    covariance = summed(rows, scatter, dims).reshape(dims, dims) / n
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (rotated**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, sums, rotated[:, order] / np.sqrt(variances[order]), variances[order], float(np.trace(covariance)))


def identity_error(rows: DataFrame, dims: int, model: Whitening) -> float:
    """Largest entry by which the whitened vectors' covariance differs from the identity."""
    size = len(model.variances)
    mean = summed(rows, lambda x: model.scaled(x).sum(0), dims) / model.n

    def scatter(x: np.ndarray) -> np.ndarray:
        apart = model.scaled(x) - mean
        return apart.T @ apart

    return float(np.abs(summed(rows, scatter, dims).reshape(size, size) / model.n - np.eye(size)).max())


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact sum over dimensions of (n x - sums)^2; Python integers where 64 bits may not do."""
    apart = n * x - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * max(1, apart.shape[1]) >= 2**62:
        apart = apart.astype(object)
    return (apart * apart).sum(1)


def _whitened_batches(model: Whitening, dims: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = whole_numbers(batch.column("vector"), dims)
        deviation = [Decimal(d) for d in squared_deviation(x, model.n, model.sums).tolist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(model.scaled(x)), pa.list_(pa.float64()))],
            names=["vec_id", "deviation", "whitened"],
        )

    return work


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector, fitted on all of them.

    ``vectors`` has vec_id and embedding. Returns one row per vector and
    component, numbered from 1 by falling variance: vec_id, component, n
    (vectors fitted), deviation (exact squared distance from the mean, times
    n^2), whitened, explained (the component's share of all variance) and
    identity_error (how far the result is from uncorrelated unit variances).

    Null vectors and those with null or non-finite entries take no part;
    shorter vectors count as ending in zeros; repeated rows and ids count and
    come out each time. Without vectors, or if all are equal, there is no
    component and the result is empty.
    """
    rows = usable(vectors)
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    model = fit(rows, dims, components) if dims else None
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    error = identity_error(rows, dims, model)
    scores = by_batch(rows, _whitened_batches, "vec_id long, deviation decimal(38,0), whitened array<double>", model, dims)
    return scores.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit((model.variances / model.total).tolist()), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Whitened components of the embeddings of a dataset folder; deviations must fit a long."""
    return whitened(read(spark, base, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
