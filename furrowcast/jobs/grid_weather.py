"""Daily weather for many sites, with responses fetched, stored and parsed once per grid cell."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    isnotnull,
    lag,
    sequence,
    when,
)

from furrowcast.columns import MEASURES, SITE_DAY
from furrowcast.jobs.reporting import quarantine_rows
from furrowcast.jobs.weather import RESPONSES, fetch_weather, extract_valid_days
from furrowcast.operators.cleaning import round_doubles
from furrowcast.operators.request_budget import RequestBudget
from furrowcast.operators.skew import salted_join, sample_range_bounds
from furrowcast.operators.weather import WEATHER_DECIMALS
from furrowcast.operators.weather_grid import WeatherGrid
from furrowcast.sources.files import join_path
from furrowcast.sources.schemas import RESPONSE_SCHEMA
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import (
    read_if_present,
    repartition_small_scan,
    table_path,
    write_parquet,
)
from furrowcast.sources.transport import HttpTransport, Transport
from furrowcast.sources.weather_service import ARCHIVE_URL

_CELL_DAY_KEYS = ["cell_id", "date"]


class GridWeather(NamedTuple):
    """Daily measures per site (`days`) and the `coverage` of each site's requested dates."""

    days: DataFrame
    coverage: DataFrame


def fetch_grid_weather(
    sites: DataFrame,
    output: str,
    grid: WeatherGrid = WeatherGrid(),
    transport: Transport = HttpTransport(),
    endpoint: str = ARCHIVE_URL,
    budget: RequestBudget = RequestBudget(),
) -> GridWeather:
    """Write each site's days, as of the centre of its cell, to `output`/daily_weather.parquet.

    The cells are fetched into `output`/cells as if they were sites, so commits, restarts and the
    `budget` work as in `fetch_weather`, and a quota counts a shared request once. A day comes from
    the newest sound answer that was asked for it. A site may have several ranges; if two of them
    overlap, the job fails before it makes a request.

    The coverage has each site's `n_wanted` and `n_found` days and a `status` of 'complete',
    'partial', 'missing' or 'invalid_site'; all but the first also go to `output`/incomplete_sites.
    `output`/site_cells.parquet says which cell a site is in, to look up why its requests failed.
    """
    spark = sites.sparkSession
    cell_store = join_path(output, "cells")
    site_cells = write_parquet(grid.placed(sites), table_path(output, "site_cells"))
    _require_disjoint_ranges(site_cells)
    cell_requests = grid.requests(site_cells).withColumnRenamed("cell_id", "site_id")
    fetch_weather(
        materialize(cell_requests, "cell-requests"),
        cell_store,
        transport,
        endpoint,
        budget,
    )

    responses = repartition_small_scan(
        read_if_present(spark, join_path(cell_store, RESPONSES), RESPONSE_SCHEMA)
    )
    valid_days = extract_valid_days(
        responses, join_path(cell_store, "refused_responses"), only_asked=True
    )
    cell_days = valid_days.select(col("site_id").alias("cell_id"), "date", *MEASURES)
    site_days = _join_cell_days_to_sites(
        round_doubles(cell_days, WEATHER_DECIMALS), site_cells
    )
    daily_weather = write_parquet(site_days, table_path(output, "daily_weather"))

    coverage = materialize(
        _compute_coverage(site_cells, daily_weather), "grid-coverage"
    )
    incomplete = coverage.filter("status != 'complete'")
    quarantine_rows(
        incomplete, join_path(output, "incomplete_sites"), "Incomplete sites", "site_id"
    )
    return GridWeather(daily_weather, coverage)


def _require_disjoint_ranges(site_cells: DataFrame) -> None:
    previous_end = lag("end_date").over(
        Window.partitionBy("site_id").orderBy("start_date")
    )
    ranges = site_cells.filter("cell_id IS NOT NULL").withColumn(
        "end_before", previous_end
    )
    if overlap := ranges.filter("start_date <= end_before").first():
        raise ValueError(
            f"Site {overlap.site_id} is listed twice for {overlap.start_date}"
        )


def _join_cell_days_to_sites(cell_days: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Join weather to sites on cell and date, salting to spread skewed cells across tasks."""
    dates = explode(sequence("start_date", "end_date")).alias("date")
    requested_days = site_cells.filter("cell_id IS NOT NULL").select(
        "cell_id", dates, "site_id"
    )
    bounds = sample_range_bounds(requested_days, requested_days.columns)
    return salted_join(requested_days, cell_days, _CELL_DAY_KEYS, bounds).select(
        *SITE_DAY, *MEASURES
    )


def _compute_coverage(site_cells: DataFrame, daily_weather: DataFrame) -> DataFrame:
    n_days = when(
        isnotnull("cell_id"), datediff("end_date", "start_date") + 1
    ).otherwise(0)
    expected_counts = site_cells.groupBy("site_id").agg(F.sum(n_days).alias("n_wanted"))
    actual_counts = daily_weather.groupBy("site_id").agg(count("*").alias("n_found"))
    n_wanted = col("n_wanted")
    n_found = col("n_found")
    status = (
        when(n_wanted == 0, "invalid_site")
        .when(n_found == 0, "missing")
        .when(n_found < n_wanted, "partial")
        .otherwise("complete")
    )
    return (
        expected_counts.join(actual_counts, "site_id", "left")
        .fillna(0, ["n_found"])
        .withColumn("status", status)
    )
