"""Queries that build or profile the model tables."""

from pyspark.sql import DataFrame, SparkSession

from furrowcast.columns import (
    LOGGED_FEATURES,
    NOISE_RANGES,
    PROXY_FEATURES,
    SITE_DAY,
    TARGET,
    WEATHER_FEATURES,
)
from furrowcast.jobs.model_dataset import build_from_responses, build_model_dataset
from furrowcast.operators import model_table, profiling
from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.tables import read_table, table_path, write_json_lines


def proxy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the proxy model table lazily, so Spark can prune whatever a query does not use."""
    return model_table.proxy_model_table(read_table(spark, data_dir, "daily_weather"))


def build_logged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table with logged irrigation as the target, without writing it."""
    weather = read_table(spark, data_dir, "daily_weather")
    return model_table.logged_model_table(
        weather, read_table(spark, data_dir, "irrigation_logs")
    )


def model_dataset_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the weather-only model table, with ET0 minus precipitation as the target."""
    weather_path = table_path(data_dir, "daily_weather")
    return build_model_dataset(
        spark, weather_path, scratch_path(spark, "model-dataset")
    )


def model_dataset_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the model table from irrigation logs joined to daily weather."""
    return build_model_dataset(
        spark,
        table_path(data_dir, "daily_weather"),
        scratch_path(spark, "model-dataset"),
        table_path(data_dir, "irrigation_logs"),
    )


def responses_to_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the proxy model table from raw responses, writing the intermediate weather table."""
    responses_path = table_path(data_dir, "weather_responses")
    return build_from_responses(
        spark, responses_path, scratch_path(spark, "model-dataset")
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's target, features, row count and date range in both model tables."""
    proxy = model_table.site_profiles(proxy_table(spark, data_dir))
    logged = model_table.site_profiles(build_logged_table(spark, data_dir))
    return write_json_lines(
        proxy.unionByName(logged), scratch_path(spark, "site-profiles")
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather days and log entries that the logged table keeps or drops per site."""
    weather = read_table(spark, data_dir, "daily_weather")
    return model_table.label_coverage(
        weather, read_table(spark, data_dir, "irrigation_logs")
    )


def field_irrigation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log entry's previous amount and entries since last irrigation, per field."""
    return model_table.field_history(read_table(spark, data_dir, "irrigation_logs"))


def leak_free_irrigation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since irrigation from earlier rows only, to avoid target leakage."""
    history = model_table.with_prior_irrigation(proxy_table(spark, data_dir))
    return history.select(
        *SITE_DAY, TARGET, "days_since_prior_irrigation", "prior_irrigation_date"
    )


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-row rolling means of temperature and irrigation per site, for trend charts."""
    return model_table.smoothed_trend(proxy_table(spark, data_dir))


def noise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proxy target with five random noise features as negative controls."""
    return model_table.with_noise_features(
        proxy_table(spark, data_dir).select(*SITE_DAY, TARGET)
    )


def feature_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each feature and summarise the proxy target per bin."""
    return profiling.feature_target_profile(
        proxy_table(spark, data_dir), PROXY_FEATURES
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with logged irrigation."""
    return profiling.feature_target_correlation(
        build_logged_table(spark, data_dir), LOGGED_FEATURES
    )


def noise_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather and noise features by their correlation with the proxy target."""
    table = model_table.with_noise_features(proxy_table(spark, data_dir))
    return profiling.feature_target_correlation(
        table, [*WEATHER_FEATURES, *NOISE_RANGES]
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the proxy target and each feature, for chart and scenario ranges."""
    return profiling.feature_quantiles(
        proxy_table(spark, data_dir), [TARGET, *PROXY_FEATURES]
    )
