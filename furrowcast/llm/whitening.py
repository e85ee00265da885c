"""PCA whitening of embeddings, giving uncorrelated components with unit variance.

Each task reduces its centred vectors to a triangular factor by blockwise QR, and the factors are
merged by tree reduction. Only the final factor, which has the singular values and right singular
vectors of the whole table, is collected to the driver. Avoiding the covariance matrix preserves
precision for low-variance components and for vectors far from the origin.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    size,
    struct,
    zip_with,
)

from furrowcast.functions.expressions import array_constant
from furrowcast.learning.matrices import matrix_to_arrow, arrow_to_matrix
from furrowcast.llm.bidiagonal import EPSILON, Bidiagonal
from furrowcast.llm.frames import store, with_fields
from furrowcast.sources.tables import read_input
from furrowcast.workers import freeze_imports

FACTORS_PER_MERGE = 32

_BLOCK_ROWS = 2048
_FACTOR_SCHEMA = "row array<double>, n long, centre array<double>"


@dataclass(frozen=True)
class Scatter:
    """The `mean` of `n_rows` vectors, and the triangular `factor` of their centred matrix."""

    n_rows: int
    mean: np.ndarray
    factor: np.ndarray

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix (normalized by the row count)."""
        return self.factor.T @ self.factor / max(1, self.n_rows)

    def merged(self, other: "Scatter") -> "Scatter":
        """Merge two summaries, so a new batch can be added without rescanning earlier data."""
        if not self.n_rows or not other.n_rows:
            return self if self.n_rows else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"Vectors of lengths {len(self.mean)} and {len(other.mean)} don't mix"
            )
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        correction = math.sqrt(self.n_rows * other.n_rows / n_rows) * delta
        factor = np.linalg.qr(np.vstack([self.factor, other.factor, correction]), "r")
        return Scatter(n_rows, self.mean + delta * (other.n_rows / n_rows), factor)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with one row per dimension."""
        _save_dimensions(spark, path, self.n_rows, self.mean, factor=self.factor)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scatter":
        """Load a summary written by `save`, with no loss of precision."""
        return cls(*_load_dimensions(spark, path, "factor"))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model, with principal components in descending order of variance.

    Each component has a column in `directions`, a standard deviation in `deviations`, and its
    explained variance ratio over the `n_rows` training vectors in `explained`.
    """

    n_rows: int
    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with one row per dimension.

        Vectors are only comparable if whitened by the same model, so reuse it for later batches.
        """
        stats = {"deviations": self.deviations, "explained": self.explained}
        tiled = {
            name: np.tile(values, (len(self.mean), 1)) for name, values in stats.items()
        }
        matrices = {"directions": self.directions, **tiled}
        _save_dimensions(spark, path, self.n_rows, self.mean, **matrices)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`, with no loss of precision."""
        names = ("directions", "deviations", "explained")
        n_rows, mean, directions, *stats = _load_dimensions(spark, path, *names)
        return cls(n_rows, mean, directions, *[tiled[:1].ravel() for tiled in stats])


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-empty and contains only finite values."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def fit_whitening(
    df: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> Whitening:
    """Fit the top `n_components` (default: all) on the vectors selected by `compute_scatter`.

    Zero-variance directions cannot be whitened and are dropped, so few or identical vectors give
    fewer components, and an empty table gives none. Each direction's largest-magnitude entry is
    positive. Components of equal variance get an arbitrary orthonormal basis of their subspace.
    """
    return whitening_from_scatter(compute_scatter(df, column), n_components)


def whitening_from_scatter(
    scatter: Scatter, n_components: int | None = None
) -> Whitening:
    """Fit the same model as `fit_whitening` from a precomputed `scatter`."""
    if n_components is not None and n_components < 1:
        raise ValueError(f"Ask for at least one component, not {n_components}")
    bidiagonal = Bidiagonal.of(scatter.factor)
    values = bidiagonal.singular_values()
    max_value = values.max(initial=0) or 1.0
    top_values = values[values > 16 * len(values) * EPSILON * max_value][:n_components]
    directions = bidiagonal.right_vectors(top_values)
    for direction in directions.T:
        direction *= np.sign(direction[np.abs(direction).argmax()])
    explained = (top_values / max_value) ** 2 / ((values / max_value) ** 2).sum()
    deviations = top_values / math.sqrt(max(1, scatter.n_rows))
    return Whitening(scatter.n_rows, scatter.mean, directions, deviations, explained)


def whiten(df: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """Add a `whitened` column with each vector centred, projected and scaled. Does not shuffle.

    The value is null for invalid vectors and those whose length differs from the model's. Duplicate
    rows and other columns are preserved, but an existing `whitened` column is overwritten.
    """
    mean = whitening.mean
    projection = whitening.directions / whitening.deviations

    def project(vectors: pa.Array) -> pa.Array:
        freeze_imports()
        valid_mask, matrix = _filter_valid_vectors(vectors, len(mean))
        offsets = np.append(0, np.cumsum(valid_mask) * projection.shape[1]).astype(
            np.int32
        )
        values = ((matrix - mean) @ projection).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~valid_mask))

    whitened = arrow_udf(project, "array<double>")(col(column).cast("array<double>"))
    return with_fields(df, struct(whitened.alias("whitened")))


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices."""
    covariance = compute_scatter(df, column).covariance()
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_scatter(
    df: DataFrame, column: str = "embedding", factors_per_merge: int = FACTORS_PER_MERGE
) -> Scatter:
    """Summarise the valid vectors of the most common length (the longest on a tie) in one scan.

    Duplicate rows all count. Each task holds one block of vectors and one factor per length.

    The mean needs no separate pass. Each task subtracts a local centre, and a leading intercept
    column absorbs the residual mean. Only a factor's first row is nonzero in that column, so
    adjusting that row alone shifts all of the task's vectors to a common centre.
    """
    vectors = df.select(col(column).cast("array<double>").alias("vector"))
    partials = store(
        vectors.mapInArrow(_factor_vectors, _FACTOR_SCHEMA), "triangular-factors"
    )
    by_width = partials.groupBy(size("row").alias("width")).agg(
        F.sum("n").alias("n_rows"), count("*"), F.max(struct("n", "centre"))["centre"]
    )
    if not (most_common := by_width.orderBy(desc("n_rows"), desc("width")).first()):
        return Scatter(0, np.zeros(0), np.zeros((0, 0)))
    width, n_rows, height, centre = most_common

    row = col("row")
    shift = zip_with(
        "centre", array_constant(centre, "array<double>"), lambda x, y: x - y
    )
    shifted = zip_with(row, shift, lambda x, delta: x + row[0] * delta)
    factors = partials.filter(size(row) == width).select(
        coalesce(shifted, row).alias("row")
    )
    while height > width:
        n_tasks = math.ceil(height / (max(2, factors_per_merge) * width))
        merged = factors.repartition(n_tasks).mapInArrow(
            _merge_factors, "row array<double>"
        )
        factors, height = merged, n_tasks * width
    collected = arrow_to_matrix(factors.toArrow()["row"].combine_chunks())
    factor = np.linalg.qr(np.pad(collected, [(0, width - len(collected)), (0, 0)]), "r")
    return Scatter(n_rows, centre[1:] + factor[0, 1:] / factor[0, 0], factor[1:, 1:])


def _save_dimensions(
    spark: SparkSession,
    path: str,
    n_rows: int,
    mean: np.ndarray,
    **matrices: np.ndarray,
) -> None:
    arrays = {name: matrix_to_arrow(matrix) for name, matrix in matrices.items()}
    metadata = {"dimension": np.arange(len(mean)), "n_rows": np.full(len(mean), n_rows)}
    spark.createDataFrame(pa.table({**metadata, "mean": mean, **arrays})).write.parquet(
        path
    )


def _load_dimensions(spark: SparkSession, path: str, *matrix_names: str) -> tuple:
    """Load the row count, mean and named matrices written by `_save_dimensions`."""
    saved = read_input(
        spark, path, "saved fit", ["dimension", "n_rows", "mean", *matrix_names]
    )
    if not len(table := saved.toArrow().sort_by("dimension")):
        return 0, np.zeros(0), *[np.zeros((0, 0)) for _ in matrix_names]
    arrays = [arrow_to_matrix(table[name].combine_chunks()) for name in matrix_names]
    return table["n_rows"][0].as_py(), table["mean"].to_numpy(), *arrays


class _IncrementalQR:
    """The running R factor of a QR decomposition of centred vectors with a leading intercept."""

    def __init__(self, first_block: np.ndarray):
        # Clip the mean so that rounding error in a constant column is not mistaken for variance.
        mean = first_block.mean(axis=0).clip(
            first_block.min(axis=0), first_block.max(axis=0)
        )
        self._centre = np.append(0.0, mean)
        self._n_rows = 0
        self._triangle = np.zeros((0, len(self._centre)))

    def add(self, block: np.ndarray) -> None:
        centred = np.insert(block, 0, 1.0, axis=1) - self._centre
        self._triangle = np.linalg.qr(np.vstack([self._triangle, centred]), "r")
        self._n_rows += len(block)

    def rows(self) -> pa.RecordBatch:
        """Return the factor's rows, with the vector count and centre set on the first row only."""
        padding = [None] * (len(self._triangle) - 1)
        metadata = {
            "n": [self._n_rows, *padding],
            "centre": [self._centre.tolist(), *padding],
        }
        return pa.record_batch({"row": matrix_to_arrow(self._triangle), **metadata})


def _factor_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    freeze_imports()
    qr_by_length: dict[int, _IncrementalQR] = {}
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            vectors = batch["vector"][start : start + _BLOCK_ROWS]
            for length in vectors.value_lengths().drop_null().unique().to_pylist():
                _, block = _filter_valid_vectors(vectors, length)
                if len(block):
                    if length not in qr_by_length:
                        qr_by_length[length] = _IncrementalQR(block)
                    qr_by_length[length].add(block)
    yield from (factor.rows() for factor in qr_by_length.values())


def _merge_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    freeze_imports()
    merged = []
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = arrow_to_matrix(batch["row"][start : start + _BLOCK_ROWS])
            merged = [np.linalg.qr(np.vstack([*merged, block]), "r")]
    yield from (pa.record_batch({"row": matrix_to_arrow(factor)}) for factor in merged)


def _filter_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask and a matrix of the vectors of this length that satisfy `is_valid_vector`."""
    valid_mask = (vectors.value_lengths().fill_null(0).to_numpy() == length) & (
        length > 0
    )
    values = vectors.filter(valid_mask).flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(valid_mask.sum(), length)
    finite_mask = np.isfinite(matrix).all(axis=1)
    valid_mask[np.flatnonzero(valid_mask)] = finite_mask
    return valid_mask, matrix[finite_mask]
