"""Incrementally update daily weather from sensor readings and weather API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from furrowcast.columns import SITE_DAY
from furrowcast.jobs.weather import extract_valid_days
from furrowcast.operators.weather import (
    RESPONSE_ORDER,
    daily_means,
    deduplicate_readings,
)
from furrowcast.sources.files import join_path
from furrowcast.sources.keyed_table import KeyedTable
from furrowcast.sources.schemas import MEASURE_FIELDS
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import repartition_small_scan
from furrowcast.streaming.feeds import batch_writer

_ROLLUP_SCHEMA = """
    site_id long, date date, n_readings long, mean_humidity_pct double, avg_wind_mph double
"""
_INGESTED_SCHEMA = f"""
    site_id long, date date, response_id long, fetched_at timestamp_ntz, {MEASURE_FIELDS}
"""


def rollup_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `daily_rollup_writer`."""
    return KeyedTable.by_date(spark, output, _ROLLUP_SCHEMA, SITE_DAY)


def daily_rollup_writer(readings: DataFrame, output: str) -> DataStreamWriter:
    """Upsert daily mean humidity and wind per site, only for the days affected by each micro-batch.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state.
    The query is therefore stateless: distinct readings are stored in a table partitioned by day,
    and each micro-batch reads only the affected partitions to deduplicate and recompute the means.
    """

    def aggregate_batch(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        path = join_path(output, "readings")
        incoming = materialize(deduplicate_readings(batch), "arrived-readings")
        readings_table = KeyedTable.by_date(
            spark, path, incoming.schema, ["reading_id"], period="day"
        )
        readings_table.insert_missing(incoming)
        affected_keys = incoming.select(*SITE_DAY).distinct()
        updates = daily_means(readings_table.read_near(incoming)).join(
            affected_keys, SITE_DAY, "left_semi"
        )
        rollup_table(spark, output).upsert(materialize(updates, "revised-days"))

    return batch_writer(readings, output, aggregate_batch)


def ingested_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `weather_ingest_writer`."""
    return KeyedTable.by_date(spark, output, _INGESTED_SCHEMA, SITE_DAY)


def weather_ingest_writer(responses: DataFrame, output: str) -> DataStreamWriter:
    """Upsert weather per site and day from the latest valid response, regardless of arrival order.

    Rejected responses are written to `output`/refused_responses with their status and body.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        rejected_path = join_path(output, "refused_responses", f"batch={batch_id}")
        valid_days = extract_valid_days(repartition_small_scan(batch), rejected_path)
        table = ingested_table(batch.sparkSession, output)
        table.upsert(materialize(valid_days, "days"), newest=RESPONSE_ORDER)

    return batch_writer(responses, output, ingest_batch)
