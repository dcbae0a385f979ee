"""Whitening of vectors along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. The covariance matrix V
is never built: each pass over the data multiplies it with a block Q of a few columns, as
the sum of BᵀBQ over blocks B of centred rows, so a task holds a block and a small matrix.
A polynomial in V, evaluated by the Chebyshev recurrence, damps the part of the spectrum
below the block's least Ritz value. The filtered block is made orthonormal, and a small
eigenproblem inside it (Rayleigh-Ritz) gives the next estimates. This goes on until the
residuals |Vq - eq| certify every wanted component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewkit.llm.stored import stored

COMPONENTS = 8
#: Residuals, as a share of the largest eigenvalue, at which components are final.
TOLERANCE = 1e-13
MAX_ROUNDS = 200
_BLOCK_COLUMNS = 4
_MAX_DEGREE = 16
#: How much more a filter may enlarge the first component than the last wanted one.
_SPREAD = 1e8
_LOW_STEPS = 32
_GATHER_TASKS = 8
_ROWS = 4096


@dataclass
class Whitening:
    """``rows`` fitted vectors, their ``mean``, the axes as columns, and the variance along each and in total."""

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def matrix(vectors: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has no null, infinite or NaN entry, is not empty, and has the commonest length.

    Of equally common lengths the largest counts.
    """
    finite = ~F.exists(vector_col, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    lengths = whole.groupBy(F.size(vector_col).alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return whole.filter(F.size(vector_col) == (commonest["length"] if commonest else 0))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over blocks of rows of the only column of ``vectors``.

    Every task adds up its own blocks, and a few more add up those sums, so the driver
    receives at most ``_GATHER_TASKS`` small matrices at any number of partitions.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                total += part(matrix(batch.column(0).slice(at, _ROWS)))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for packed in batch.column(0):
                total += np.frombuffer(packed.as_buffer()).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = vectors.mapInArrow(blocks, "total binary").repartition(_GATHER_TASKS).mapInArrow(gather, "total binary")
    return sum((np.frombuffer(r["total"]).reshape(shape) for r in parts.collect()), np.zeros(shape))


class _LowEnd:
    """The lower end of a spectrum, by Lanczos steps on one column that rides along with each pass."""

    def __init__(self, size: int) -> None:
        column = np.random.default_rng(4).standard_normal(size)
        self.basis = (column / np.linalg.norm(column))[:, None]
        self.products = np.zeros((size, 0))

    def multiply(self, multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray) -> np.ndarray:
        """The matrix times ``block``, taking a step at the same time."""
        if self.basis.shape[1] == self.products.shape[1]:
            return multiply(block)
        product = multiply(np.column_stack([block, self.basis[:, -1]]))
        self.products = np.column_stack([self.products, product[:, -1]])
        rest = product[:, -1]
        for _ in range(2):
            rest = rest - self.basis @ (self.basis.T @ rest)
        length = np.linalg.norm(rest)
        if length > 1e-8 * np.linalg.norm(product[:, -1]) and self.basis.shape[1] < _LOW_STEPS:
            self.basis = np.column_stack([self.basis, rest / length])
        return product[:, :-1]

    def value(self) -> float:
        """The least eigenvalue as estimated so far, less its residual; never negative."""
        basis = self.basis[:, : self.products.shape[1]]
        values, turn = np.linalg.eigh(basis.T @ self.products)
        residual = np.linalg.norm(self.products @ turn[:, 0] - basis @ turn[:, 0] * values[0])
        return max(values[0] - residual, 0.0)


def _filter_degree(first: float, last: float) -> int:
    """The highest degree that leaves the last wanted component above rounding errors of the first.

    Both are places on the axis where the damped part of the spectrum lies from -1 to 1.
    """
    apart = np.arccosh(max(first, 1.0)) - np.arccosh(max(last, 1.0))
    return int(np.clip(np.log(_SPREAD) / max(apart, 1e-9), 2, _MAX_DEGREE))


def leading_axes(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns): the ``wanted`` largest of a symmetric matrix without negative ones.

    ``multiply`` returns the matrix times a block of columns. The same matrix always gives
    the same signs.
    """
    columns, low_end = min(size, _BLOCK_COLUMNS * wanted), _LowEnd(size)
    block, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((size, columns)))
    product = low_end.multiply(multiply, block)
    for _ in range(MAX_ROUNDS):
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0)
        if residuals.max() <= tolerance * max(values[0], 0.0):
            return values[:wanted], block[:, :wanted]
        # The damped part: from the spectrum's lower end to the block's least Ritz value.
        high = max(values[-1], 1e-12 * values[0])
        low = min(low_end.value(), 0.95 * high)
        centre, half = (high + low) / 2, (high - low) / 2
        degree = _filter_degree((values[0] - centre) / half, (values[wanted - 1] - centre) / half)
        earlier, filtered = block, (product - centre * block) / half
        for _ in range(degree - 1):
            moved = low_end.multiply(multiply, filtered) - centre * filtered
            earlier, filtered = filtered, 2 * moved / half - earlier
        block, _ = np.linalg.qr(filtered)
        product = low_end.multiply(multiply, block)
    raise ArithmeticError(f"principal components not certified after {MAX_ROUNDS} rounds: {residuals.max()}")


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The mean and the leading principal components of ``vector_col`` over all rows.

    Vectors must be usable (:func:`usable_vectors`); the table is read once for each pass and
    should be a stored one. Components without variance are left out, so there may be fewer
    than asked for, and none for an empty table or equal vectors.
    """
    only = vectors.select(vector_col)
    first = only.first()
    size = len(first[0]) if first else 0
    totals = _summed(only, lambda x: np.append(x.sum(axis=0), len(x)), (size + 1,)) if size else np.zeros(1)
    rows = int(totals[-1])
    mean = totals[:-1] / max(rows, 1)
    trace = float(_summed(only, lambda x: ((x - mean) ** 2).sum(), ())) / rows if rows else 0.0
    if trace == 0.0:
        return Whitening(rows, mean, np.zeros((size, 0)), np.zeros(0), 0.0)

    def multiply(block: np.ndarray) -> np.ndarray:
        return _summed(only, lambda x: (x - mean).T @ ((x - mean) @ block), block.shape) / rows

    variances, axes = leading_axes(multiply, size, min(components, size))
    real = variances > 1e-12 * trace
    return Whitening(rows, mean, axes[:, real], variances[real], trace)


def whiten(
    vectors: DataFrame, model: Whitening, vector_col: str = "embedding", whitened_col: str = "whitened"
) -> DataFrame:
    """``vectors`` with each vector's coordinates along the model's axes, scaled to variance one, in a new last column."""
    at = vectors.columns.index(vector_col)
    plain = vectors.toDF(*(f"c{i}" for i in range(len(vectors.columns))))
    schema = plain.withColumn("whitened", F.array(F.lit(0.0))).schema
    names, scaled = schema.names, model.axes / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.num_rows
            out = (matrix(batch.column(at)) - model.mean) @ scaled if count else np.zeros((0, scaled.shape[1]))
            offsets = pa.array(np.arange(count + 1, dtype=np.int32) * scaled.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))], names=names
            )

    return plain.mapInArrow(project, schema).toDF(*vectors.columns, whitened_col)


def identity_error(whitened: DataFrame, whitened_col: str = "whitened") -> float:
    """The largest difference between the covariance matrix of whitened rows and the identity."""
    only = stored(whitened.select(whitened_col), "whitened")
    first = only.first()
    size = len(first[0]) if first else 0
    if not size:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        with_ones = np.column_stack([x, np.ones(len(x))])
        return with_ones.T @ with_ones

    # Whitened columns have means next to zero, so nothing is lost by centring afterwards.
    totals = _summed(only, products, (size + 1, size + 1))
    mean = totals[:-1, -1] / totals[-1, -1]
    covariance = totals[:-1, :-1] / totals[-1, -1] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(size)).max())
