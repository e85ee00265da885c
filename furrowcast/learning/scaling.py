"""Standardisation by mean and population standard deviation, with separate fit and transform.

Constant inputs get a scale of 1. MLlib's StandardScaler differs: it divides by the sample standard
deviation and maps constant inputs to 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode, zip_with

from furrowcast.functions.expressions import array_constant, quoted, sql_double

_MIN_RELATIVE_SCALE = 0.01
_NO_ROWS_MESSAGE = "There are no rows to fit the scaling on"


def _mean_and_scale(name: str) -> Column:
    x = quoted(name)
    return expr(
        f"if(min({x}) = max({x}), array(min({x}), 1D), array(avg({x}), stddev_pop({x})))"
    )


def _reduce_precision(values: Sequence) -> np.ndarray:
    """Round to float32 to drop partition-dependent summation error that training would amplify."""
    return np.float32(values).astype(float)


@dataclass(frozen=True)
class Scaling:
    """The means and scales used to standardise numeric columns."""

    columns: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute each column's mean and scale in a single aggregation."""
        means, scales = zip(*df.select(*map(_mean_and_scale, columns)).first())
        if None in means:
            raise ValueError(_NO_ROWS_MESSAGE)
        return cls(list(columns), list(means), list(scales))

    def repeatable(self) -> "Scaling":
        """Return a reduced-precision copy that is reproducible regardless of partitioning."""
        return Scaling(
            self.columns, *_reduce_precision([self.means, self.scales]).tolist()
        )

    def z_scores(self) -> dict[str, Column]:
        """Return the z-score expressions, keyed by column name."""
        return {
            name: expr(f"({quoted(name)} - {sql_double(mean)}) / {sql_double(scale)}")
            for name, mean, scale in zip(self.columns, self.means, self.scales)
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each column's z-score as `<column>_z`."""
        return df.withColumns({f"{name}_z": z for name, z in self.z_scores().items()})


@dataclass(frozen=True)
class VectorScaling:
    """Element-wise standardisation of an array column, independent of partitioning."""

    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "VectorScaling":
        """Compute each array position's mean and scale in a single aggregation.

        Scales have a lower bound, as a position that is near-constant here may vary in other data.
        """
        by_position = df.select(posexplode(column).alias("position", "x")).groupBy(
            "position"
        )
        stats = [
            pair for _, pair in sorted(by_position.agg(_mean_and_scale("x")).collect())
        ]
        if not stats:
            raise ValueError(_NO_ROWS_MESSAGE)
        means, scales = _reduce_precision(stats).T
        return cls(means, np.maximum(scales, _MIN_RELATIVE_SCALE * np.median(scales)))

    def z_scores(self, column: str) -> Column:
        """Return an expression for the standardised array."""
        stats = np.column_stack([self.means, self.scales]).tolist()
        stats_literal = array_constant(stats, "array<array<double>>")
        return zip_with(column, stats_literal, lambda x, pair: (x - pair[0]) / pair[1])

    def fold_into(self, parameters: np.ndarray) -> np.ndarray:
        """Convert (weights..., bias) rows for scaled inputs to equivalent rows for raw inputs."""
        weights = parameters[:, :-1] / self.scales
        return np.column_stack([weights, parameters[:, -1] - weights @ self.means])
