"""Incrementally update predictions and labelled data from weather and irrigation log streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import DataStreamWriter

from furrowcast.columns import LOGGED_FEATURES, MEASURES, SITE_DAY
from furrowcast.functions.dates import calendar_features
from furrowcast.jobs.refresh import get_day_lookback_spans
from furrowcast.jobs.weather import weather_store
from furrowcast.learning.model import Model
from furrowcast.learning.scoring import PREDICTED, predict
from furrowcast.operators.cleaning import nans_to_null, round_doubles
from furrowcast.operators.model_table import LOG_ORDER, MODEL_DECIMALS
from furrowcast.operators.series import add_series_features, rolling_sum
from furrowcast.operators.skew import salted_join, sample_range_bounds
from furrowcast.operators.weather import (
    TRAILING_REACH,
    TRAILING_WEATHER,
    deduplicate_days,
)
from furrowcast.sources.files import join_path
from furrowcast.sources.keyed_table import KeyedTable
from furrowcast.sources.schemas import (
    DAILY_WEATHER_SCHEMA,
    LOG_ENTRY_SCHEMA,
    MEASURE_FIELDS,
)
from furrowcast.sources.scratch import materialize
from furrowcast.streaming.feeds import batch_writer


def score_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `irrigation_score_writer` table of measures, rolling features and predictions."""
    derived_fields = ", ".join(
        f"{name} double" for name in [*TRAILING_WEATHER, PREDICTED]
    )
    return KeyedTable.by_date(
        spark, output, f"{DAILY_WEATHER_SCHEMA}, {derived_fields}", SITE_DAY
    )


def irrigation_score_writer(
    weather: DataFrame, output: str, model: Model
) -> DataStreamWriter:
    """Upsert daily predictions, rescoring subsequent days when data arrives late.

    The model may use the measures, their rolling features and calendar features. Counter features
    need an unbounded lookback and are maintained by `jobs.refresh.refresh_model_dataset` instead.
    """
    available = {*MEASURES, *TRAILING_WEATHER, *calendar_features()}
    if unavailable := [
        name for name in model.features if name in set(LOGGED_FEATURES) - available
    ]:
        raise ValueError(
            f"The stream does not derive {unavailable}, which {model.name} uses"
        )

    def score_batch(batch: DataFrame, _: int) -> None:
        table = score_table(batch.sparkSession, output)
        incoming = materialize(deduplicate_days(batch), "arrived-days")
        history = table.read_since(get_day_lookback_spans(incoming, table))
        existing = history.select(incoming.columns).join(
            incoming, SITE_DAY, "left_anti"
        )
        combined = incoming.withColumn("_new", lit(1)).unionByName(
            existing.withColumn("_new", lit(0))
        )
        features = {
            **TRAILING_WEATHER,
            "_affected": rolling_sum("_new", TRAILING_REACH + 1),
        }
        affected = add_series_features(
            combined, ["site_id"], ["date"], features
        ).filter("_affected > 0")
        # Store the measures unrounded, since later batches compute rolling features from them.
        inputs = affected.withColumns(
            {"_exact": struct(*MEASURES), **calendar_features()}
        )
        scored = predict(round_doubles(inputs, MODEL_DECIMALS), model)
        updates = scored.select(*SITE_DAY, "_exact.*", *TRAILING_WEATHER, PREDICTED)
        table.upsert(materialize(updates, "revised-scores"))

    return batch_writer(weather, output, score_batch)


def labelled_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `label_join_writer`: one row per log entry matched to weather."""
    return KeyedTable.by_date(
        spark, output, f"{LOG_ENTRY_SCHEMA}, {MEASURE_FIELDS}", ["log_id"]
    )


def pending_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of log entries that `label_join_writer` has not yet matched to weather."""
    return KeyedTable.by_date(
        spark, join_path(output, "waiting"), LOG_ENTRY_SCHEMA, ["log_id"]
    )


def label_join_writer(
    logs: DataFrame, weather: DataFrame, output: str
) -> DataStreamWriter:
    """Join each log entry to that day's weather exactly once, regardless of arrival order.

    Either side can be arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, the weather and the unmatched log entries are stored in tables, and each micro-batch
    reads only the affected partitions.
    """

    def join_batch(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        weather_table = weather_store(spark, join_path(output, "weather"))
        pending = pending_table(spark, output)
        incoming = materialize(
            nans_to_null(batch).filter("date IS NOT NULL"), "arrivals"
        )
        log_entries = incoming.filter("log_id IS NOT NULL").select(pending.schema.names)

        weather_table.insert_missing(
            deduplicate_days(incoming.filter("log_id IS NULL"))
        )
        candidates = log_entries.unionByName(pending.read_near(incoming))
        range_bounds = sample_range_bounds(candidates, LOG_ORDER)
        matched = salted_join(
            candidates, weather_table.read_near(incoming), SITE_DAY, range_bounds
        )
        labelled = materialize(matched.dropDuplicates(["log_id"]), "pairs")
        labelled_table(spark, output).insert_missing(labelled)
        pending.remove(
            labelled.join(pending.read_near(labelled), "log_id", "left_semi")
        )
        pending.insert_missing(log_entries.join(labelled, "log_id", "left_anti"))

    return batch_writer(
        logs.unionByName(weather, allowMissingColumns=True), output, join_batch
    )
