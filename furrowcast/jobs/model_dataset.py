"""Build and store the model table from daily weather or raw responses."""

import logging

from pyspark.sql import DataFrame, SparkSession

from furrowcast.columns import MEASURES, SITE_DAY
from furrowcast.jobs.weather import WEATHER_TABLE, build_weather_table
from furrowcast.operators.cleaning import select_present
from furrowcast.operators.model_table import logged_model_table, proxy_model_table
from furrowcast.sources.inputs import read_irrigation_log, read_weather
from furrowcast.sources.model_tables import write_model_table
from furrowcast.sources.tables import table_path, write_parquet

log = logging.getLogger(__name__)

WEATHER_INPUT = "inputs/weather"
LOGS_INPUT = "inputs/irrigation_log"


def build_model_dataset(
    spark: SparkSession,
    weather_path: str,
    output: str,
    irrigation_path: str | None = None,
) -> DataFrame:
    """Write the model table and its metadata to `output`, and return the table.

    The target is the logged irrigation if a log exists at `irrigation_path`, otherwise the proxy.
    """
    weather = read_weather(spark, weather_path)
    logs = read_irrigation_log(spark, irrigation_path)
    if irrigation_path and logs is None:
        log.warning(
            "There is no irrigation log at %s, so the target is the proxy",
            irrigation_path,
        )
    return store_model_dataset(weather, logs, output)


def store_model_dataset(
    weather: DataFrame, logs: DataFrame | None, output: str
) -> DataFrame:
    """Build and store the model table, overwriting any previously built or refreshed version.

    The inputs are stored alongside it because a refresh needs their unrounded and unmatched rows.
    """
    table = (
        proxy_model_table(weather)
        if logs is None
        else logged_model_table(weather, logs)
    )
    inputs = {WEATHER_INPUT: select_present(weather, [*SITE_DAY, *MEASURES])}
    if logs is not None:
        inputs[LOGS_INPUT] = logs
    for name, df in inputs.items():
        write_parquet(df, table_path(output, name))
    return write_model_table(table, output, inputs=[*inputs])


def build_from_responses(
    spark: SparkSession,
    responses_path: str,
    output: str,
    irrigation_path: str | None = None,
) -> DataFrame:
    """Write the weather table, then build the model table from the stored result.

    If the second stage fails, resume by running `build_model_dataset` on `output`/weather.parquet.
    """
    build_weather_table(spark, responses_path, output)
    return build_model_dataset(
        spark, table_path(output, WEATHER_TABLE), output, irrigation_path
    )
