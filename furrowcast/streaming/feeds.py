"""Streaming sources and shared utilities for streaming jobs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrowcast.sources import schemas
from furrowcast.sources.files import join_path
from furrowcast.sources.keyed_table import KeyedTable
from furrowcast.sources.scratch import scratch_path, scratch_scope
from furrowcast.sources.tables import SHUFFLE_SETTING, get_shuffle_task_count

FEED_SCHEMAS = {
    "daily_weather": schemas.DAILY_WEATHER_SCHEMA,
    "weather_responses": schemas.RESPONSE_SCHEMA,
    "hourly_readings": schemas.READING_SCHEMA,
    "irrigation_logs": schemas.LOG_ENTRY_SCHEMA,
    "observations": schemas.OBSERVATION_SCHEMA,
    "field_photos": schemas.UPLOAD_SCHEMA,
}

# Keep state off-heap in RocksDB. With changelog checkpointing, each batch uploads only its changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the named feed's schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Stateful operators shuffle without map-side aggregation, so heavy duplication would overload a
    single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)


def batch_writer(
    stream: DataFrame, output: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `handler` with each micro-batch and its ID in a scratch scope."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, batch_id)

    checkpoint = join_path(output, "progress")
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def upsert_writer(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts a stateful stream's updated rows into `table`."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        # AQE is disabled in the micro-batch's session, so run the upsert in the table's session.
        staging_path = scratch_path(table.spark, "updates")
        batch.write.parquet(staging_path)
        table.upsert(table.spark.read.schema(batch.schema).parquet(staging_path))

    return batch_writer(updates, table.path, upsert_batch).outputMode("update")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, using this library's state store defaults for any unset session configs."""
    defaults = {**_STATE_DEFAULTS, SHUFFLE_SETTING: str(get_shuffle_task_count(spark))}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
