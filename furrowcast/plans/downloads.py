"""Queries that download observation photos, replaying recorded responses instead of live HTTP."""

from pyspark.sql import DataFrame, SparkSession

from furrowcast.jobs import downloads as jobs
from furrowcast.jobs.download_folders import download_into_folder
from furrowcast.learning.classifier import CropClassifier
from furrowcast.plans.irrigation_models import saved_models
from furrowcast.sources.inputs import read_observations
from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.tables import read_table, repartition_small_scan, table_path
from furrowcast.sources.transport import HttpTransport, RecordedTransport


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, table_path(data_dir, "observations"))


def recorded_photo_transport(spark: SparkSession, data_dir: str) -> RecordedTransport:
    """Create a transport that replays the recorded photo responses."""
    return RecordedTransport(read_table(spark, data_dir, "photo_responses"))


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that have an image URL, with their target file names."""
    return jobs.get_download_candidates(_observations(spark, data_dir))


def download_host_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-host load of downloading into an empty store at maximum concurrency."""
    transport = HttpTransport(tasks=HttpTransport.tasks_per_host)
    output = scratch_path(spark, "downloads")
    return jobs.estimate_host_loads(
        _observations(spark, data_dir), output, transport=transport
    )


def download_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download into an empty store and return each line's status: saved, skipped or failed."""
    output = scratch_path(spark, "downloads")
    transport = recorded_photo_transport(spark, data_dir)
    return jobs.download_images(
        _observations(spark, data_dir), output, transport=transport
    )


def download_images_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a download halfway, resume it and return each line's status in both runs."""
    output = scratch_path(spark, "downloads")
    transport = recorded_photo_transport(spark, data_dir)
    observations = _observations(spark, data_dir)
    limit = jobs.get_download_candidates(observations).count() // 2
    first_run = jobs.download_images(observations, output, limit, transport)
    second_run = jobs.download_images(observations, output, None, transport)
    return (
        second_run.selectExpr("line_no", "file_name", "status AS second_status")
        .join(
            first_run.selectExpr("line_no", "status AS first_status"), "line_no", "left"
        )
        .select("line_no", "file_name", "first_status", "second_status")
    )


def download_images_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download without photo validation, rerun with it and return each line's status in both runs.

    `fault` is the validation error, if any, of the file saved for that line in the first run.
    """
    output = scratch_path(spark, "downloads")
    transport = recorded_photo_transport(spark, data_dir)
    observations = _observations(spark, data_dir)
    first_run = jobs.download_images(observations, output, transport=transport)
    faults = (
        jobs.read_store(spark, output)
        .filter("fault IS NOT NULL")
        .select("line_no", "fault")
    )
    jobs.enable_photo_validation(spark, output)
    second_run = jobs.download_images(observations, output, transport=transport)
    return (
        first_run.selectExpr("line_no", "file_name", "status AS first_status")
        .join(faults, "line_no", "left")
        .join(second_run.selectExpr("line_no", "status AS second_status"), "line_no")
    )


def download_folder_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a half-downloaded folder with a new store and report each file as kept or written."""
    folder = scratch_path(spark, "photo-folder")
    transport = recorded_photo_transport(spark, data_dir)
    observations = _observations(spark, data_dir)
    limit = jobs.get_download_candidates(observations).count() // 2
    old_store = scratch_path(spark, "downloads")
    new_store = scratch_path(spark, "downloads")
    jobs.download_images(observations, old_store, limit, transport)
    jobs.export_downloads(spark, old_store, folder)
    return download_into_folder(
        observations, new_store, folder, transport=transport
    ).files


def download_failing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per URL over two runs, where the second does not retry permanent failures."""
    output = scratch_path(spark, "downloads")
    transport = recorded_photo_transport(spark, data_dir)
    observations = _observations(spark, data_dir)
    for max_refusals in (None, 1):
        jobs.download_images(
            observations, output, transport=transport, max_refusals=max_refusals
        )
    return jobs.summarise_failed_links(spark, output)


def download_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the photos and classify each stored file with the saved crop classifier."""
    classifier = CropClassifier.load(saved_models(spark, data_dir))
    output = scratch_path(spark, "downloads")
    transport = recorded_photo_transport(spark, data_dir)
    jobs.download_images(_observations(spark, data_dir), output, transport=transport)
    files = jobs.read_store(spark, output).selectExpr(
        "file_name", "bigint(id) AS id", "content"
    )
    return classifier.classify(repartition_small_scan(files))
