"""Compact sufficient statistics for least squares over any number of rows."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from furrowcast.functions.expressions import quoted
from furrowcast.sources.tables import get_shuffle_task_count

# On large clusters, merge partial aggregates in two stages so no single task receives them all.
_TASKS_PER_POOL = 32


@dataclass(frozen=True)
class Moments:
    """Row count, means, minima, maxima and covariance structure of a set of numeric columns.

    `root` is the R factor from the QR decomposition of the centred data: a small triangular
    matrix with the same Gram matrix. Unlike the Gram matrix itself, it stays accurate when
    columns are nearly collinear (see Demmel et al., 2012, on tall-and-skinny QR).
    """

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    root: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        """Compute moments over the rows of a matrix."""
        mean = rows.mean(axis=0)
        return cls._reduced(
            len(rows), mean, rows.min(axis=0), rows.max(axis=0), rows - mean
        )

    @classmethod
    def pooled(cls, partials: Iterable["Moments"]) -> "Moments":
        """Merge the moments of disjoint sets of rows."""
        partials = list(partials)
        counts = np.array([partial.count for partial in partials])
        means = np.array([partial.mean for partial in partials])
        mean = counts @ means / counts.sum()
        weighted_mean_diffs = np.sqrt(counts)[:, None] * (means - mean)
        mins = np.min([partial.low for partial in partials], axis=0)
        maxs = np.max([partial.high for partial in partials], axis=0)
        centred = np.vstack(
            [weighted_mean_diffs, *[partial.root for partial in partials]]
        )
        return cls._reduced(int(counts.sum()), mean, mins, maxs, centred)

    @classmethod
    def _reduced(
        cls,
        count: int,
        mean: np.ndarray,
        mins: np.ndarray,
        maxs: np.ndarray,
        centred: np.ndarray,
    ) -> "Moments":
        # Mask constant columns so rounding error in the mean cannot give them nonzero variance.
        non_constant = mins < maxs
        r_factor = np.linalg.qr(centred * non_constant, mode="r")
        return cls(count, np.where(non_constant, mean, mins), mins, maxs, r_factor)

    @property
    def constant(self) -> np.ndarray:
        """A boolean mask of the constant columns."""
        return self.low == self.high

    @property
    def scale(self) -> np.ndarray:
        """Each column's population standard deviation, or 1 if it is constant."""
        std = np.linalg.norm(self.root, axis=0) / np.sqrt(self.count)
        return np.where(self.constant, 1.0, std)

    def select(self, columns: Iterable[int]) -> "Moments":
        """Return the moments for the given column indices."""
        idx = list(columns)
        return Moments(
            self.count, self.mean[idx], self.low[idx], self.high[idx], self.root[:, idx]
        )


def _to_batch(label: pa.Scalar, moments: Moments) -> pa.RecordBatch:
    values = np.vstack([moments.mean, moments.low, moments.high, moments.root]).ravel()
    columns = {"label": pa.array([label]), "count": [moments.count], "values": [values]}
    return pa.RecordBatch.from_pydict(columns)


def _from_values(count: int, values: Sequence[float], n_cols: int) -> Moments:
    mean, mins, maxs, *r_factor = np.reshape(values, (-1, n_cols))
    return Moments(count, mean, mins, maxs, np.array(r_factor))


def compute_grouped_moments(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> dict[Hashable, Moments]:
    """Compute moments of non-null columns, grouped by a low-cardinality key such as split or fold.

    Each task reduces its rows to one partial aggregate per group, and only those are shuffled.
    For wide tables this is several times faster than a SQL aggregate per pair of columns.
    """
    n_cols = len(columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[pa.Scalar, Moments] = {}
        for batch in batches:
            labels = batch.column(0).dictionary_encode()
            codes = labels.indices.to_numpy()
            column_values = np.stack(
                [column.to_numpy() for column in batch.columns[1:]]
            )
            for code, label in enumerate(labels.dictionary):
                partial = Moments.of(column_values.compress(codes == code, axis=1).T)
                totals[label] = (
                    Moments.pooled([totals[label], partial])
                    if label in totals
                    else partial
                )
        for label, total in totals.items():
            yield _to_batch(label, total)

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def merge_batch(batch: pa.RecordBatch) -> Moments:
            partials = batch.to_pylist()
            return Moments.pooled(
                _from_values(p["count"], p["values"], n_cols) for p in partials
            )

        yield _to_batch(key[0], Moments.pooled(merge_batch(batch) for batch in batches))

    label_type = df.schema[group_col].dataType.simpleString()
    schema = f"label {label_type}, count long, values array<double>"
    numeric_df = df.selectExpr(
        quoted(group_col), *[f"double({quoted(name)})" for name in columns]
    )
    partials_df = numeric_df.mapInArrow(aggregate_partition, schema)
    if (n_buckets := get_shuffle_task_count(df.sparkSession) // _TASKS_PER_POOL) > 1:
        salt = pmod(xxhash64("values"), lit(n_buckets))
        partials_df = partials_df.groupBy("label", salt).applyInArrow(
            merge_partials, schema
        )
    totals_df = partials_df.groupBy("label").applyInArrow(merge_partials, schema)
    return {
        label: _from_values(count, values, n_cols)
        for label, count, values in totals_df.collect()
    }
