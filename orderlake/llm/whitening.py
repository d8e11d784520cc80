"""Whitening of embedding vectors: uncorrelated components of unit variance.

The covariance is summed over all vectors in two distributed passes, one for the means and
one for products of centred entries. Each task sends one partial sum, a second layer of
tasks adds these up, and both carry the rounding error of every addition along. What
reaches the Spark driver depends on the number of dimensions only.

Eigenvectors start in single precision and are corrected by the matrix products of Ogita
and Aishima in extended precision, which doubles the number of right digits each time.
Eigenvalues too close to be told apart by that are solved among themselves.

Defined results: vectors that are null or hold null or non-finite entries take no part, nor
do those of another length than most (of two equally common lengths the greater counts);
repeated rows count each; an empty table gives an empty result; components without
variance are null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

WIDE = np.longdouble
#: Variance below this share of the total can't be told from rounding of the covariance.
LEAST_VARIANCE = 1e-13
_COMBINERS = 16
_ROUNDS = 30


@dataclass(frozen=True)
class Whitening:
    """Mean and leading principal components of ``rows`` vectors; ``sums`` adds up each dimension."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def explained(self) -> list[float]:
        """Share of the total variance along each component; 0 where there is none."""
        return [float(v / self.total_variance) if self.total_variance else 0.0 for v in self.variances]


def _add(total: tuple, value: np.ndarray, error: np.ndarray | float = 0.0) -> tuple:
    """``total`` (sum and rounding error) plus ``value``, with the addition's own error kept."""
    high, low = total
    added = high + value
    part = added - high
    return added, low + ((high - (added - part)) + (value - part)) + error


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over blocks of all vectors, in extended precision."""
    schema = "high binary, low binary"

    def rows(total: tuple | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in total], names=["high", "low"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = measure(_matrix(batch.column(0), width))
                total = (value, np.zeros_like(value)) if total is None else _add(total, value)
        yield from rows(total)

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for high, low in zip(*(column.to_pylist() for column in batch.columns)):
                high, low = np.frombuffer(high), np.frombuffer(low)
                total = (high, low) if total is None else _add(total, high, low)
        yield from rows(total)

    partial = vectors.mapInArrow(measured, schema).repartition(_COMBINERS).mapInArrow(combined, schema)
    return sum(np.frombuffer(r["high"]).astype(WIDE) + np.frombuffer(r["low"]) for r in partial.collect())


def covariance(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of the vectors in the only column of ``vectors``, all of ``width`` entries."""
    sums = _summed(vectors, width, lambda block: np.append(block.sum(axis=0), float(len(block))))
    if np.ndim(sums) == 0:
        return 0, np.zeros(width, WIDE), np.zeros((width, width), WIDE)
    rows, sums = int(sums[-1]), sums[:-1]
    centre = (sums / rows).astype(float)

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - centre
        return (centred.T @ centred).ravel()

    rest = sums / rows - centre  # what rounding the mean left out
    return rows, sums, _summed(vectors, width, products).reshape(width, width) / rows - np.outer(rest, rest)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix."""
    width = len(matrix)
    identity = np.eye(width, dtype=WIDE)
    mean = np.trace(matrix) / max(width, 1)
    centred = matrix - mean * identity
    scale = np.abs(centred).max(initial=0)
    if scale <= np.finfo(WIDE).eps * abs(mean):
        return np.full(width, mean), identity
    centred = centred / scale
    vectors = np.linalg.eigh(centred.astype(np.float32))[1].astype(WIDE)
    last, stalled = np.inf, 0
    for _ in range(_ROUNDS):
        skew = identity - vectors.T @ vectors
        inner = vectors.T @ (centred @ vectors)
        values = np.diag(inner) / (1 - np.diag(skew))
        off = np.abs(inner - np.diag(values))
        near = 2 * (off.sum(axis=1).max() + np.abs(skew).sum(axis=1).max())
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (inner + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ change
        size = np.abs(change).max()
        # Close eigenvalues magnify rounding, so the change may level off above the precision.
        stalled = stalled + 1 if size >= last / 2 else 0
        if size < np.finfo(WIDE).eps * width or stalled > 1:
            break
        last = size
        _solve_clusters(centred, vectors, values, near)
    for _ in range(2):  # back to right angles, which close eigenvalues blur
        vectors = vectors + vectors @ (identity - vectors.T @ vectors) / 2
    order = np.argsort(-values, kind="stable")
    return values[order] * scale + mean, vectors[:, order]


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, near: float) -> None:
    """Turn the vectors of each group of close eigenvalues by the eigenvectors of the group's own block."""
    order = np.argsort(-values, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(-values[order]) > near) + 1):
        if 1 < len(group) < len(values):
            own = vectors[:, group]
            block = own.T @ (matrix @ own - own * values[group].mean())
            vectors[:, group] = own @ refined_eigenvectors((block + block.T) / 2)[1]


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most common length of the arrays in ``column``; 0 without any."""
    lengths = vectors.filter(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return row["length"] if row else 0


def usable(vector: Column) -> Column:
    """True for an array of finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening:
    """Learn the leading ``components`` from all usable vectors."""
    width = usual_length(vectors.filter(usable(F.col(column))), column)
    taking_part = vectors.filter(usable(F.col(column)) & (F.size(column) == width))
    rows, sums, spread = covariance(taking_part.select(F.col(column).cast("array<double>")), width)
    values, directions = refined_eigenvectors(spread)
    return Whitening(rows, sums, values[:components], directions[:, :components], float(np.trace(spread)))


def whitened(column: str, model: Whitening) -> Column:
    """Whitened components of a vector, the one of greatest variance first; null for vectors that take no part."""
    width = len(model.sums)
    centre = (model.sums / max(model.rows, 1)).astype(float)
    rest = (model.sums / max(model.rows, 1) - centre).astype(float)
    varies = model.variances > LEAST_VARIANCE * model.total_variance
    scale = np.where(varies, np.sqrt(np.where(varies, model.variances, 1)), np.nan)
    turn = (model.directions / scale).astype(float)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        return pd.Series(list((np.stack(vectors.to_list()) - centre - rest) @ turn))

    fits = usable(F.col(column)) & (F.size(column) == width)
    filled = F.when(fits, F.col(column).cast("array<double>")).otherwise(F.array_repeat(F.lit(0.0), width))
    return F.when(fits, F.transform(project(filled), lambda x: F.when(~F.isnan(x), x)))


def identity_error(components: DataFrame, model: Whitening) -> float | None:
    """Largest absolute difference between the covariance of whitened vectors and the identity.

    ``components`` has them in its only column. Components without variance are left out.
    """
    width = int((model.variances > LEAST_VARIANCE * model.total_variance).sum())
    if not width:
        return None
    components = components.toDF("components").filter("components IS NOT NULL")
    spread = covariance(components.select(F.slice("components", 1, width)), width)[2]
    return float(np.abs(spread - np.eye(width)).max())
