"""Commands that run streaming jobs on Parquet file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from furrowcast.cli.command import (
    Arguments,
    Commands,
    add_command,
    add_download_arguments,
    transport,
)
from furrowcast.jobs.downloads import enable_photo_validation
from furrowcast.learning.classifier import CropClassifier
from furrowcast.learning.model import load_model, read_catalogue
from furrowcast.learning.neural import NEURAL_MODEL
from furrowcast.streaming import dry_spells, feeds, irrigation, photos, weather


def _read_feed_from_args(spark: SparkSession, args: Arguments, name: str) -> DataFrame:
    return feeds.read_feed(spark, name, getattr(args, name), args.files_per_batch)


def _run_stream(spark: SparkSession, args: Arguments, writer: DataStreamWriter) -> None:
    if args.every:
        feeds.start(spark, writer.trigger(processingTime=args.every)).awaitTermination()
    else:
        feeds.run_available_now(spark, writer)


def stream_daily_rollup(spark: SparkSession, args: Arguments) -> None:
    """Aggregate the sensor feed into daily humidity and wind per site."""
    readings_df = _read_feed_from_args(spark, args, "hourly_readings")
    _run_stream(spark, args, weather.daily_rollup_writer(readings_df, args.output))


def stream_weather_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest incoming weather responses, keeping the latest record per site and day."""
    responses_df = _read_feed_from_args(spark, args, "weather_responses")
    _run_stream(spark, args, weather.weather_ingest_writer(responses_df, args.output))


def stream_dry_spells(spark: SparkSession, args: Arguments) -> None:
    """Track each site's current dry spell and recent rainfall."""
    weather_df = _read_feed_from_args(spark, args, "daily_weather")
    _run_stream(spark, args, dry_spells.dry_spell_writer(weather_df, args.output))


def stream_irrigation_scores(spark: SparkSession, args: Arguments) -> None:
    """Score incoming daily weather with a saved model and store the predictions."""
    model = load_model(read_catalogue(spark, args.models), args.model_name)
    weather_df = _read_feed_from_args(spark, args, "daily_weather")
    _run_stream(
        spark, args, irrigation.irrigation_score_writer(weather_df, args.output, model)
    )


def stream_label_join(spark: SparkSession, args: Arguments) -> None:
    """Join the irrigation log stream with the daily weather stream."""
    logs_df = _read_feed_from_args(spark, args, "irrigation_logs")
    weather_df = _read_feed_from_args(spark, args, "daily_weather")
    _run_stream(
        spark, args, irrigation.label_join_writer(logs_df, weather_df, args.output)
    )


def stream_downloads(spark: SparkSession, args: Arguments) -> None:
    """Download the photos for incoming observations."""
    observations_df = _read_feed_from_args(spark, args, "observations")
    if args.whole_photos:
        enable_photo_validation(spark, args.output)
    _run_stream(
        spark,
        args,
        photos.download_writer(observations_df, args.output, transport(args)),
    )


def stream_photo_uploads(spark: SparkSession, args: Arguments) -> None:
    """Classify uploads, keeping the prediction for the latest upload per site and file name."""
    classifier = CropClassifier.load(read_catalogue(spark, args.models))
    uploads_df = _read_feed_from_args(spark, args, "field_photos")
    _run_stream(
        spark, args, photos.photo_upload_writer(uploads_df, args.output, classifier)
    )


def register(subparsers: Commands) -> None:
    """Register the streaming subcommands."""
    feeds_by_handler = {
        stream_daily_rollup: ["hourly-readings"],
        stream_weather_ingest: ["weather-responses"],
        stream_dry_spells: ["daily-weather"],
        stream_irrigation_scores: ["daily-weather"],
        stream_label_join: ["irrigation-logs", "daily-weather"],
        stream_downloads: ["observations"],
        stream_photo_uploads: ["field-photos"],
    }
    parsers = {
        handler: add_command(subparsers, handler) for handler in feeds_by_handler
    }
    for handler, parser in parsers.items():
        for feed in feeds_by_handler[handler]:
            parser.add_argument(
                f"--{feed}", required=True, help="folder in which files arrive"
            )
        parser.add_argument(
            "--every", help="such as '5 minutes'; by default catch up and stop"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="bound on the size of a batch"
        )

    add_download_arguments(parsers[stream_downloads])
    scores = parsers[stream_irrigation_scores]
    uploads = parsers[stream_photo_uploads]
    for parser in (scores, uploads):
        parser.add_argument("--models", required=True, help="catalogue of saved models")
    scores.add_argument("--model-name", default=NEURAL_MODEL)
