"""Numeric expressions for null handling, rounding and clipping."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from furrowcast.functions.expressions import quoted, sql_double


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so it would count as rainfall."""
    return expr(f"nanvl({quoted(col_name)}, NULL)")


def is_complete(col_names: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names) or "true"
    )


def round_half_even(col_name: str, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching pandas.

    `round` and `bround` use a double's decimal representation and break many ties differently.
    """
    scale = sql_double(10**decimals)
    return expr(f"rint({quoted(col_name)} * {scale}) / {scale}")


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls (`greatest` would turn them into 0)."""
    return when(value < 0, 0.0).otherwise(value)
