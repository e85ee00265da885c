"""Commands that ingest weather for the site table and build the model table."""

from pyspark.sql import SparkSession

from furrowcast.cli.command import (
    Arguments,
    Commands,
    add_command,
    add_transport_arguments,
    transport,
)
from furrowcast.jobs import backfill as backfill_jobs
from furrowcast.jobs import model_dataset as dataset_jobs
from furrowcast.jobs import refresh as refresh_jobs
from furrowcast.jobs import weather as weather_jobs
from furrowcast.jobs.feature_search import SearchSettings
from furrowcast.jobs.final_model import build_final_model, search_and_predict
from furrowcast.jobs.grid_weather import fetch_grid_weather
from furrowcast.jobs.log_deliveries import ingest_log_delivery
from furrowcast.jobs.site_files import build_from_site_files, train_by_target_type
from furrowcast.operators.request_budget import RequestBudget
from furrowcast.operators.weather import backfill_sites
from furrowcast.operators.weather_grid import PERIOD_MONTHS, WeatherGrid
from furrowcast.sources.inputs import read_sites, read_weather
from furrowcast.sources.transport import Transport
from furrowcast.sources.weather_service import ARCHIVE_URL


def _build_weather_transport(args: Arguments) -> Transport:
    return (
        weather_jobs.ValidatingTransport(transport(args))
        if args.check_answers
        else transport(args)
    )


def fetch_weather(spark: SparkSession, args: Arguments) -> None:
    """Fetch weather for every site that has no stored response yet."""
    sites_df = read_sites(spark, args.sites)
    if args.missing_from:
        sites_df = backfill_sites(sites_df, read_weather(spark, args.missing_from))
    budget = RequestBudget(args.max_requests, args.max_refusals)
    weather_jobs.fetch_weather(
        sites_df,
        args.output,
        _build_weather_transport(args),
        args.endpoint,
        budget,
        args.recheck,
    )


def grid_weather(spark: SparkSession, args: Arguments) -> None:
    """Write daily weather per site, using one request per grid cell and period."""
    sites_df = read_sites(spark, args.sites)
    grid = WeatherGrid(args.cells_per_degree, args.period)
    budget = RequestBudget(args.max_requests, args.max_refusals)
    fetch_grid_weather(
        sites_df,
        args.output,
        grid,
        _build_weather_transport(args),
        args.endpoint,
        budget,
    )


def backfill_weather(spark: SparkSession, args: Arguments) -> None:
    """Backfill missing days into the weather store in the output folder."""
    sites_df = read_sites(spark, args.sites)
    backfill_jobs.backfill_weather(
        sites_df, args.output, transport(args), args.endpoint
    )


def weather_table(spark: SparkSession, args: Arguments) -> None:
    """Build the daily weather table from stored responses."""
    weather_jobs.build_weather_table(spark, args.responses, args.output)


def upsert_weather(spark: SparkSession, args: Arguments) -> None:
    """Upsert daily records from stored responses into the weather store in the output folder."""
    weather_jobs.upsert_weather(spark, args.responses, args.output)


def model_dataset(spark: SparkSession, args: Arguments) -> None:
    """Build the model table from daily weather, raw responses or site files."""
    if args.site_files:
        build_from_site_files(spark, args.site_files, args.output)
    elif args.responses:
        dataset_jobs.build_from_responses(
            spark, args.responses, args.output, args.irrigation
        )
    else:
        dataset_jobs.build_model_dataset(
            spark, args.weather, args.output, args.irrigation
        )


def refresh_model_dataset(spark: SparkSession, args: Arguments) -> None:
    """Merge new or late weather and log records into the model table in the output folder."""
    if args.irrigation:
        ingest_log_delivery(spark, args.weather, args.irrigation, args.output)
        return
    weather_df = read_weather(spark, args.weather) if args.weather else None
    refresh_jobs.refresh_model_dataset(weather_df, args.output)


def final_model(spark: SparkSession, args: Arguments) -> None:
    """Fetch site weather, build the model table, select features, then save and apply a model."""
    settings = SearchSettings(max_features=args.max_features)
    if args.sites:
        sites_df = read_sites(spark, args.sites)
        build_final_model(
            sites_df,
            args.output,
            _build_weather_transport(args),
            settings,
            args.endpoint,
        )
    else:
        search_and_predict(spark, args.output, settings)


def train_from_site_files(spark: SparkSession, args: Arguments) -> None:
    """Build the model table from site files and train both models for each target type."""
    if args.site_files:
        build_from_site_files(spark, args.site_files, args.output)
    train_by_target_type(spark, args.output)


def register(subparsers: Commands) -> None:
    """Register the weather and model table subcommands."""
    fetch, backfill = (
        add_command(subparsers, fn) for fn in (fetch_weather, backfill_weather)
    )
    grid = add_command(subparsers, grid_weather)
    for parser in (fetch, backfill, grid):
        parser.add_argument(
            "--sites", required=True, help="coordinates and dates; CSV or Parquet"
        )
        parser.add_argument(
            "--endpoint", default=ARCHIVE_URL, help="the weather service's address"
        )
        add_transport_arguments(parser)
    fetch.add_argument(
        "--missing-from", help="stored weather; ask only for the days it lacks"
    )
    fetch.add_argument(
        "--recheck", action="store_true", help="ask again for unsound stored bodies"
    )
    for parser in (fetch, grid):
        parser.add_argument(
            "--max-requests", type=int, help="this run's quota; defer the rest"
        )
        parser.add_argument(
            "--max-refusals", type=int, help="give up after so many refusals"
        )
    grid.add_argument(
        "--cells-per-degree", type=int, default=WeatherGrid.cells_per_degree
    )
    grid.add_argument("--period", choices=PERIOD_MONTHS, default=WeatherGrid.period)

    for handler in (weather_table, upsert_weather):
        parser = add_command(subparsers, handler)
        parser.add_argument(
            "--responses", required=True, help="table of stored responses"
        )

    parser = add_command(subparsers, model_dataset)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--weather", help="daily weather, as CSV or Parquet")
    source_group.add_argument("--responses", help="table of stored responses")
    source_group.add_argument(
        "--site-files", help="table of the files that sites handed in"
    )
    parser.add_argument(
        "--irrigation", help="irrigation log; without one the target is the proxy"
    )

    parser = add_command(subparsers, refresh_model_dataset)
    parser.add_argument("--weather", help="the delivered days, as CSV or Parquet")
    parser.add_argument(
        "--irrigation", help="the delivered entries, with or without a log_id"
    )

    parser = add_command(subparsers, final_model)
    parser.add_argument(
        "--sites", help="coordinates and dates; by default search the stored table"
    )
    parser.add_argument(
        "--endpoint", default=ARCHIVE_URL, help="the weather service's address"
    )
    parser.add_argument(
        "--max-features", type=int, help="largest subset (default: all features)"
    )
    add_transport_arguments(parser)
    for subparser in (fetch, grid, parser):
        subparser.add_argument(
            "--check-answers", action="store_true", help="store only sound ones"
        )

    parser = add_command(subparsers, train_from_site_files)
    parser.add_argument(
        "--site-files", help="their table; by default train on the stored one"
    )
