"""Queries that replay stored tables through a streaming job and return its sink table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from furrowcast.columns import SITE_DAY
from furrowcast.jobs.downloads import read_store
from furrowcast.learning.classifier import CropClassifier
from furrowcast.learning.model import load_model
from furrowcast.learning.neural import NEURAL_MODEL
from furrowcast.learning.scoring import PREDICTED
from furrowcast.plans.downloads import recorded_photo_transport
from furrowcast.plans.irrigation_models import saved_models
from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.tables import read_table
from furrowcast.streaming import dry_spells, irrigation, photos, weather
from furrowcast.streaming.replay import Recording, replay

# The column that defines the arrival order of each feed's rows.
ARRIVAL_TIME_COLUMNS = {
    "daily_weather": "date",
    "weather_responses": "fetched_at",
    "hourly_readings": "received_at",
    "irrigation_logs": "entered_at",
    "observations": "line_no",
    "field_photos": "uploaded_at",
}


def _load_recordings(
    spark: SparkSession, data_dir: str, *feeds: str
) -> list[Recording]:
    return [
        Recording(feed, read_table(spark, data_dir, feed), ARRIVAL_TIME_COLUMNS[feed])
        for feed in feeds
    ]


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sensor stream into daily mean humidity and wind per site."""
    output_path = scratch_path(spark, "rollup-stream")
    job = partial(weather.daily_rollup_writer, output=output_path)
    replay(_load_recordings(spark, data_dir, "hourly_readings"), job)
    return weather.rollup_table(spark, output_path).read()


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather response stream and return the latest record per site and day."""
    output_path = scratch_path(spark, "weather-stream")
    job = partial(weather.weather_ingest_writer, output=output_path)
    replay(_load_recordings(spark, data_dir, "weather_responses"), job)
    return weather.ingested_table(spark, output_path).read()


def stream_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each site's current dry spell and recent rainfall from the daily weather stream."""
    output_path = scratch_path(spark, "dry-spell-stream")
    job = partial(dry_spells.dry_spell_writer, output=output_path)
    replay(_load_recordings(spark, data_dir, "daily_weather"), job)
    return dry_spells.dry_spell_table(spark, output_path).read()


def stream_irrigation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day in the daily weather stream with the saved neural model."""
    output_path = scratch_path(spark, "score-stream")
    model = load_model(saved_models(spark, data_dir), NEURAL_MODEL)
    job = partial(irrigation.irrigation_score_writer, output=output_path, model=model)
    replay(_load_recordings(spark, data_dir, "daily_weather"), job)
    scores_df = irrigation.score_table(spark, output_path).read()
    return scores_df.select(*SITE_DAY, "temp_3day_avg_f", PREDICTED)


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the irrigation log and daily weather streams on site and date."""
    output_path = scratch_path(spark, "label-stream")
    job = partial(irrigation.label_join_writer, output=output_path)
    replay(_load_recordings(spark, data_dir, "irrigation_logs", "daily_weather"), job)
    return irrigation.labelled_table(spark, output_path).read()


def stream_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the images referenced by the observation stream and return their file metadata."""
    output_path = scratch_path(spark, "download-stream")
    job = partial(
        photos.download_writer,
        output=output_path,
        transport=recorded_photo_transport(spark, data_dir),
    )
    replay(_load_recordings(spark, data_dir, "observations"), job)
    files_df = read_store(spark, output_path)
    return files_df.select("file_name", "line_no", "image_url", "size_bytes", "sha256")


def stream_photo_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's prediction for the latest upload per site and file name."""
    output_path = scratch_path(spark, "upload-stream")
    classifier = CropClassifier.load(saved_models(spark, data_dir))
    job = partial(photos.photo_upload_writer, output=output_path, classifier=classifier)
    replay(_load_recordings(spark, data_dir, "field_photos"), job)
    return photos.upload_table(spark, output_path).read()
