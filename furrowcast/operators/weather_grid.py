"""Batch weather requests for neighbouring sites into one per grid cell and calendar period.

The weather service uses a gridded model, so sites in the same cell get nearly identical data.
Batching by cell bounds the request count by the farmed area, regardless of the number of sites.
Splitting by period bounds the response size, and when the sites' end dates are extended, only
the last periods need to be refetched.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    date_sub,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    make_ym_interval,
    sequence,
    trunc,
    when,
    xxhash64,
)

from furrowcast.sources.weather_service import DEFAULT_TIMEZONE, is_valid_request

CELL = ["latitude", "longitude", "timezone"]
PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


@dataclass(frozen=True)
class WeatherGrid:
    """Spatial grid and calendar `period` used to batch weather requests.

    Cells are squares `1 / cells_per_degree` degrees wide, with centres aligned to whole degrees.
    """

    cells_per_degree: int = 10
    period: str = "month"

    def __post_init__(self) -> None:
        if self.cells_per_degree < 1:
            raise ValueError(
                f"A degree needs at least one cell, got {self.cells_per_degree}"
            )
        if self.period not in PERIOD_MONTHS:
            raise ValueError(
                f"The period must be one of {[*PERIOD_MONTHS]}, got {self.period!r}"
            )

    def placed(self, sites: DataFrame) -> DataFrame:
        """Snap sites to their cell centres, drop duplicate site ranges and add a `cell_id`.

        The ID is deterministic, and null if the site's request is invalid. Days begin at local
        midnight, so sites in different time zones never share a cell.
        """
        centre_cols = [
            self._nearest(name).alias(name) for name in ("latitude", "longitude")
        ]
        cell_cols = [
            *centre_cols,
            coalesce("timezone", lit(DEFAULT_TIMEZONE)).alias("timezone"),
        ]
        snapped = sites.select(
            "site_id", *cell_cols, "start_date", "end_date"
        ).distinct()
        return snapped.withColumn(
            "cell_id", when(isnotnull("latitude"), xxhash64(*CELL))
        )

    def requests(self, snapped: DataFrame) -> DataFrame:
        """Build one request per cell and period, spanning the dates its `n_sites` sites need."""
        months = PERIOD_MONTHS[self.period]
        step = make_ym_interval(lit(0), lit(months))
        periods = explode(sequence(trunc("start_date", self.period), "end_date", step))
        period_end = date_sub(add_months("period", months), 1)
        return (
            snapped.filter("cell_id IS NOT NULL")
            .withColumn("period", periods)
            .groupBy("cell_id", *CELL, "period")
            .agg(
                greatest(F.min("start_date"), "period").alias("start_date"),
                least(F.max("end_date"), period_end).alias("end_date"),
                count_distinct("site_id").alias("n_sites"),
            )
            .drop("period")
        )

    def _nearest(self, coordinate_col: str) -> Column:
        cell_index = floor(
            col(coordinate_col).cast("double") * self.cells_per_degree + 0.5
        )
        return when(is_valid_request(), cell_index / self.cells_per_degree)
