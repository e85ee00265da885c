"""Queries on the weather service's responses, the sensor feed and stored daily weather."""

from pyspark.sql import DataFrame, SparkSession

from furrowcast.jobs import weather as jobs
from furrowcast.jobs.backfill import RecordedArchive, backfill_weather
from furrowcast.operators import weather as operators
from furrowcast.operators.request_budget import RequestBudget
from furrowcast.operators.weather_grid import WeatherGrid
from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.tables import read_table, table_path
from furrowcast.sources.weather_service import (
    parse_responses,
    audit_responses,
    unnest_daily,
    unnest_hourly,
    weather_requests,
)

QUARTER_DEGREE_GRID = WeatherGrid(cells_per_degree=4, period="month")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_responses(spark, table_path(data_dir, "weather_responses"))


def fetch_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch weather from recorded responses and return each site's request outcome."""
    service = jobs.recorded_weather_service(
        read_table(spark, data_dir, "weather_responses")
    )
    sites_df = read_table(spark, data_dir, "sites")
    outcomes_df = jobs.fetch_weather(
        sites_df, scratch_path(spark, "fetched-weather"), service
    )
    return outcomes_df.drop("start_date", "end_date")


def fetch_weather_on_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's status in two runs, each with a request quota of half the site count."""
    service = jobs.recorded_weather_service(
        read_table(spark, data_dir, "weather_responses")
    )
    sites_df = read_table(spark, data_dir, "sites")
    output_path = scratch_path(spark, "fetched-weather")
    budget = RequestBudget(max_requests=(sites_df.count() + 1) // 2, max_refusals=1)
    first_run_df = jobs.fetch_weather(sites_df, output_path, service, budget=budget)
    second_run_df = jobs.fetch_weather(sites_df, output_path, service, budget=budget)
    return first_run_df.selectExpr("site_id", "status AS first_status").join(
        second_run_df.selectExpr("site_id", "status AS second_status"), "site_id"
    )


def fetch_weather_rechecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's status in two runs, first without and then with response validation."""
    service = jobs.recorded_weather_service(
        read_table(spark, data_dir, "weather_responses")
    )
    sites_df = read_table(spark, data_dir, "sites")
    output_path = scratch_path(spark, "fetched-weather")
    first_run_df = jobs.fetch_weather(sites_df, output_path, service)
    second_run_df = jobs.fetch_weather(sites_df, output_path, service, recheck=True)
    invalid_responses_df = jobs.failed_requests(spark, output_path).filter(
        "http_status < 400"
    )
    return (
        first_run_df.selectExpr("site_id", "status AS first_status")
        .join(second_run_df.selectExpr("site_id", "status AS second_status"), "site_id")
        .join(
            invalid_responses_df.selectExpr("site_id", "error AS fault"),
            "site_id",
            "left",
        )
    )


def weather_grid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly requests shared by the sites in each quarter-degree grid cell."""
    site_cells_df = QUARTER_DEGREE_GRID.placed(read_table(spark, data_dir, "sites"))
    return QUARTER_DEGREE_GRID.requests(site_cells_df).drop("cell_id")


def weather_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's validation status, any rejection reason and its date coverage."""
    quarantine_path = scratch_path(spark, "refused-responses")
    return audit_responses(
        jobs.validate_responses(_read_responses(spark, data_dir), quarantine_path)
    )


def unnest_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the daily arrays of all valid responses into typed rows."""
    return unnest_daily(parse_responses(_read_responses(spark, data_dir)))


def unnest_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the hourly arrays of all valid responses into typed rows in local time."""
    return unnest_hourly(parse_responses(_read_responses(spark, data_dir)))


def weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily weather table from the latest valid response for each site and day."""
    responses_path = table_path(data_dir, "weather_responses")
    return jobs.build_weather_table(
        spark, responses_path, scratch_path(spark, "weather-table")
    )


def _create_weather_store(spark: SparkSession, data_dir: str) -> str:
    """Create a weather store seeded with deduplicated daily weather and return its path."""
    store_path = scratch_path(spark, "weather-store")
    history_df = operators.deduplicate_days(
        read_table(spark, data_dir, "daily_weather")
    )
    jobs.weather_store(spark, store_path).upsert(history_df)
    return store_path


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses' daily records into the weather store and return the merged table."""
    responses_path = table_path(data_dir, "weather_responses")
    return jobs.upsert_weather(
        spark, responses_path, _create_weather_store(spark, data_dir)
    )


def weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the recorded archive and return every stored or still missing day."""
    archive = RecordedArchive(read_table(spark, data_dir, "archive_responses"))
    sites_df = read_table(spark, data_dir, "sites")
    return backfill_weather(sites_df, _create_weather_store(spark, data_dir), archive)


def weather_backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each site's stored weather."""
    sites_df = read_table(spark, data_dir, "sites")
    return operators.missing_ranges(
        sites_df, read_table(spark, data_dir, "daily_weather")
    )


def weather_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build requests for the missing date ranges only; `url` is null for invalid coordinates."""
    sites_df, weather_df = (
        read_table(spark, data_dir, name) for name in ("sites", "daily_weather")
    )
    return weather_requests(operators.backfill_sites(sites_df, weather_df))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sensor feed into daily mean humidity and wind per site."""
    return operators.daily_rollup(read_table(spark, data_dir, "hourly_readings"))


def join_daily_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored daily weather with the sensor feed's daily means."""
    daily_df = operators.deduplicate_days(read_table(spark, data_dir, "daily_weather"))
    return operators.with_feed_means(daily_df, daily_rollup(spark, data_dir))
