"""Column cleaning helpers shared by the tabular jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, FloatType, NumericType

from furrowcast.columns import MEASURES
from furrowcast.functions.numbers import nan_to_null, round_half_even

log = logging.getLogger(__name__)


def _floating_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns({name: nan_to_null(name) for name in _floating_columns(df)})


def round_doubles(df: DataFrame, decimals: int) -> DataFrame:
    """Round every floating-point column using half-even rounding."""
    return df.withColumns(
        {name: round_half_even(name, decimals) for name in _floating_columns(df)}
    )


def ensure_measures(weather: DataFrame, midpoint_mean_temp: bool = False) -> DataFrame:
    """Add each missing measure column as 0 and log a warning. Existing nulls are preserved.

    With `midpoint_mean_temp`, a missing mean temperature column is instead the midpoint of the
    daily minimum and maximum, if both columns exist.
    """
    existing = set(weather.columns)
    defaults = {}
    for name in MEASURES:
        if name in existing:
            continue
        if (
            name == "mean_temp_f"
            and midpoint_mean_temp
            and {"max_temp_f", "min_temp_f"} <= existing
        ):
            defaults[name] = (col("max_temp_f") + col("min_temp_f")) / 2
        else:
            log.warning("The weather has no %s column; it is filled with 0", name)
            defaults[name] = lit(0.0)
    return weather.withColumns(defaults)


def select_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns that exist, in the given order and without duplicates."""
    existing = set(df.columns)
    return df.select(*[name for name in dict.fromkeys(names) if name in existing])


def numeric_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the names that are numeric columns of `df`, in order and without duplicates."""
    numeric = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [name for name in dict.fromkeys(names) if name in numeric]
