"""Queries on the CSV files submitted by sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from furrowcast.jobs.site_files import (
    ValidatedFiles,
    build_from_site_files,
    validate_site_files,
    train_from_site_files,
)
from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.site_files import IRRIGATION_FILE, WEATHER_FILE, FileLayout
from furrowcast.sources.tables import table_path


def _validate_site_files(
    spark: SparkSession, data_dir: str, *layouts: FileLayout
) -> ValidatedFiles:
    files_path = table_path(data_dir, "site_files")
    return validate_site_files(
        spark, files_path, scratch_path(spark, "site-files"), layouts
    )


def site_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weather and irrigation file's validation status and any rejection reason."""
    audit_df = _validate_site_files(
        spark, data_dir, WEATHER_FILE, IRRIGATION_FILE
    ).audit
    return audit_df.withColumn("n_padded", array_size("padded")).drop("padded")


def scan_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid weather files as typed rows, defaulting absent measures to 0."""
    return _validate_site_files(spark, data_dir, WEATHER_FILE).rows(WEATHER_FILE)


def scan_irrigation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid irrigation files as typed rows."""
    return _validate_site_files(spark, data_dir, IRRIGATION_FILE).rows(IRRIGATION_FILE)


def model_dataset_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's model table from its files, using logged irrigation where available."""
    files_path = table_path(data_dir, "site_files")
    return build_from_site_files(
        spark, files_path, scratch_path(spark, "model-dataset")
    )


def site_files_to_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train linear and neural models per target type on site files and return test residuals."""
    files_path = table_path(data_dir, "site_files")
    return train_from_site_files(
        spark, files_path, scratch_path(spark, "site-file-models")
    )
