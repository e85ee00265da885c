"""Incrementally update the model table from irrigation logs whose entries have no IDs.

Farms export their logs repeatedly over overlapping date ranges, and a log can contain legitimate
duplicates. Entries are therefore identified by content and occurrence number: the k-th identical
row in a delivery is new only if fewer than k are stored. New entries get a `log_id` that increases
with the delivery and row number, which orders the entries within a day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, sha2, struct, to_json

from furrowcast.functions.expressions import quoted
from furrowcast.functions.numbers import nan_to_null
from furrowcast.jobs.merged_tables import MergedTables
from furrowcast.jobs.model_dataset import store_model_dataset
from furrowcast.jobs.refresh import conform_log_entries, merge_delivery
from furrowcast.operators.model_table import LOG_ORDER
from furrowcast.operators.series import add_series_features, running_count
from furrowcast.operators.skew import salted_join, sample_range_bounds
from furrowcast.sources.files import exists, join_path
from furrowcast.sources.inputs import with_row_index, read_log_entries, read_weather
from furrowcast.sources.model_tables import METADATA_FILE, read_model_csv
from furrowcast.sources.scratch import materialize

# IDs for the n-th delivery start at (n - 1) * IDS_PER_DELIVERY.
IDS_PER_DELIVERY = 1 << 40


def ingest_log_delivery(
    spark: SparkSession, weather_path: str | None, delivery_path: str, output: str
) -> None:
    """Ingest one delivery, updating the model table in `output`, its CSV and its metadata.

    The first delivery builds the table and requires weather data. Later deliveries may also include
    new or revised weather days; unchanged days are not reprocessed. A delivery that has its own
    `log_id` column is merged on that key. Ingestion is idempotent.
    """
    logs = read_log_entries(spark, delivery_path)
    weather = read_weather(spark, weather_path) if weather_path else None
    if not exists(spark, join_path(output, METADATA_FILE)):
        if weather is None:
            raise ValueError(
                f"There is no model table in {output}, so the weather is needed too"
            )
        store_model_dataset(weather, with_row_index(logs, "log_id"), output)
        return
    stored = MergedTables.open(spark, output)
    if "log_id" not in logs.columns:
        logs = _get_new_entries(
            conform_log_entries(with_row_index(logs, "log_id"), stored), stored
        )
    merge_delivery(stored, weather, logs)


def exclude_known_lines(
    incoming: DataFrame, existing: DataFrame, order_col: str
) -> DataFrame:
    """Drop the first n occurrences of each incoming row, where n is its count in `existing`.

    Rows are compared on all columns except `order_col`. Null and NaN compare equal, and strings are
    case- and whitespace-sensitive. Any number of duplicates is supported.
    """
    value_dtypes = [
        (name, dtype) for name, dtype in incoming.dtypes if name != order_col
    ]
    hashed = materialize(
        incoming.withColumn("_content", _content(value_dtypes)), "delivered-lines"
    )
    bounds = sample_range_bounds(hashed, ["_content", order_col])
    features = {"_occurrence": running_count(lit(True))}
    numbered = add_series_features(hashed, ["_content"], [order_col], features, bounds)
    existing_counts = existing.groupBy(_content(value_dtypes).alias("_content")).agg(
        count("*").alias("_seen")
    )
    joined = salted_join(numbered, existing_counts, ["_content"], bounds, "left")
    return joined.filter("_occurrence > zeroifnull(_seen)").select(
        [*map(quoted, incoming.columns)]
    )


def delivered_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the model table's CSV, replacing the surrogate `log_id` with `delivery` and `position`.

    `delivery` numbers the deliveries that added rows, from 1. `position` numbers each site's rows.
    """
    df = materialize(read_model_csv(spark, output), "delivered-rows")
    features = {"position": running_count(lit(True))}
    bounds = sample_range_bounds(df, LOG_ORDER)
    numbered = add_series_features(
        df, ["site_id"], ["date", "log_id"], features, bounds
    )
    delivery = expr(f"int(log_id div {IDS_PER_DELIVERY} + 1) AS delivery")
    return numbered.select(
        "site_id", "position", delivery, *df.drop("log_id", "site_id").columns
    )


def _get_new_entries(logs: DataFrame, stored: MergedTables) -> DataFrame:
    """Return the entries not yet stored, with IDs from the next delivery's range.

    Rows written by an interrupted run are ignored so that a retry assigns the same IDs.
    """
    last_id = stored.progress.last_log_id
    existing = stored.logs.read_near(logs).filter(col("log_id") <= last_id)
    first_id = (last_id // IDS_PER_DELIVERY + 1) * IDS_PER_DELIVERY
    if first_id + IDS_PER_DELIVERY > 2**63:
        raise ValueError(
            "The stored log_id values leave no room for entries without one"
        )
    return exclude_known_lines(logs, existing, "log_id").withColumn(
        "log_id", col("log_id") + first_id
    )


def _content(dtypes: Sequence[tuple[str, str]]) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    normalized_cols = [
        (nan_to_null(name) + 0.0 if dtype == "double" else col(quoted(name))).alias(
            name
        )
        for name, dtype in dtypes
    ]
    return sha2(to_json(struct(*normalized_cols)), 256)
