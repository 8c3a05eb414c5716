"""Whitening of embeddings: components that are uncorrelated and have variance one.

The scatter matrix is summed over the different vectors, centred first. Pivoted Cholesky writes it as
L times its transpose, and one-sided Jacobi rotates the columns of L until they are orthogonal: their
squared lengths are the eigenvalues and the columns, at unit length, the components. The matrix is never
squared or inverted, so small eigenvalues keep their digits.

Only sums over the rows reach the driver: a number of values that the dimension sets, whatever the number
of rows. Components are whole numbers (see ``scaled``), and sums of whole numbers are exact in any order.

Defined results: null vectors and vectors with null or non-finite components take no part; shorter
vectors are filled up with zeros; repeated vectors count once in the fit and each get their own rows;
directions without any variance give no component; the largest entry of a component is positive; an
empty table gives an empty result; ``deviation`` is null where it exceeds a long.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.llm.tables import read, stored

EPS = np.finfo(float).eps
#: Passes over all pairs of columns; ten or fewer do, as the angles shrink quadratically.
MOST_SWEEPS = 60


def scaled(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``whole``, the components times ``scale`` rounded down, of the finite vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.filter(F.col("embedding").isNotNull() & finite)
    size = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    return kept.select("vec_id", F.concat(
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)),
        F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("embedding"))).alias("whole"))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A batch of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def summed(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of what ``part`` gives for each batch of them."""
    def run(batches):
        total = None
        for batch in batches:
            found = part(matrix(batch.column(0), size))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(total)],
                                             ["at", "value"])

    found = vectors.select("whole").mapInArrow(run, f"at long, value {kind}")
    return np.array([r[0] for r in found.groupBy("at").agg(F.sum("value").alias("value"))
                     .orderBy("at").select("value").collect()])


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """L with ``L @ L.T`` equal to ``v``: one column for each pivot left above rounding error."""
    rest, columns = np.diag(v).astype(float), []
    least = len(v) * EPS * rest.max(initial=0)
    left = np.zeros((len(v), 0))
    while len(columns) < len(v) and rest.max() > least:
        pivot = int(rest.argmax())
        column = (v[:, pivot] - left @ left[pivot]) / np.sqrt(rest[pivot])
        for done in columns:
            column[done] = 0.0                           # the factor is triangular in pivot order
        columns.append(pivot)
        left = np.column_stack([left, column])
        rest = np.maximum(rest - column ** 2, 0)
        rest[columns] = 0.0
    return left


def disjoint_pairs(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All pairs of n columns as rounds in which no column occurs twice."""
    ring, rounds = [*range(n), *[-1] * (n % 2)], []
    for _ in range(len(ring) - 1):
        half = len(ring) // 2
        pairs = [p for p in zip(ring[:half], ring[:half - 1:-1], strict=True) if min(p) >= 0]
        rounds.append((np.array([p for p, _ in pairs], int), np.array([q for _, q in pairs], int)))
        ring = [ring[0], ring[-1], *ring[1:-1]]
    return rounds


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after one-sided Jacobi rotations: columns at right angles, longest first."""
    a, rounds = factor.copy(), disjoint_pairs(factor.shape[1])
    for _ in range(MOST_SWEEPS):
        turned = False
        for p, q in rounds:
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > len(a) * EPS * np.sqrt(xx * yy)
            if not skew.any():
                continue
            turned = True
            tau = (yy - xx) / np.where(skew, 2 * xy, 1)
            t = np.where(tau < 0, -1, 1) / (np.abs(tau) + np.hypot(1, tau))
            t = np.where(skew, t, 0)
            c = 1 / np.hypot(1, t)
            a[:, p], a[:, q] = c * x - c * t * y, c * t * x + c * y
        if not turned:
            break
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")]


def principal_axes(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    a = orthogonal_columns(pivoted_cholesky(v))
    lengths = np.sqrt((a * a).sum(0))
    axes = a / lengths
    signs = np.sign(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])]) if axes.size else 1
    return lengths ** 2, axes * signs


def whiten(vectors: DataFrame, components: int | None = None) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``, for vectors with whole-number components ``whole``.

    ``deviation`` is the squared distance from the mean, times n squared. ``identity_error`` says how far
    the covariance of the whitened vectors is from the identity, measured on those vectors.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fit = stored(vectors.select("whole").distinct(), "vectors")
    first = fit.first()
    if first is None or not len(first[0]):
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(first[0])
    sums = summed(fit, size, lambda x: np.append(x.sum(0), len(x)), "long")
    n, sums = int(sums[-1]), sums[:-1]
    # Whole numbers near the mean: what is left of the mean is below one and enters at the end.
    middle = sums // n
    rest = (sums - n * middle) / n

    def scatter(x: np.ndarray) -> np.ndarray:
        x = (x - middle).astype(float)
        return (x.T @ x).ravel()

    v = summed(fit, size, scatter, "double").reshape(size, size) / n - np.outer(rest, rest)
    values, axes = principal_axes(v)
    kept = min(len(values), components or size)
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = values[:kept] / np.trace(v)
    turn = axes[:, :kept] / np.sqrt(values[:kept])

    def white(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n @ turn

    def products(x: np.ndarray) -> np.ndarray:
        w = white(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    found = summed(fit, size, products, "double") / n
    mean, found = found[:kept], found[kept:].reshape(kept, kept)
    error = float(np.abs(found - np.outer(mean, mean) - np.eye(kept)).max())

    def deviations(x: np.ndarray) -> pa.Array:
        far = n * x - sums
        if size * float(np.abs(far).max(initial=0)) ** 2 < 2 ** 62:
            return pa.array((far * far).sum(1))
        exact = (sum(int(c) ** 2 for c in row) for row in far)
        return pa.array([d if d < 2 ** 63 else None for d in exact], pa.int64())

    def run(batches):
        for batch in batches:
            x = matrix(batch.column(1), size)
            row = pa.array(np.repeat(np.arange(len(x)), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)), deviations(x).take(row), pa.array(white(x).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "whole").mapInArrow(run, schema)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored vector on the four main components of all different vectors."""
    return whiten(scaled(read(spark, folder, "embeddings")), components=4)
