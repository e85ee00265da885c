"""Read and write model tables and the JSON metadata that lists their target and features."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, sort_array, zeroifnull

from furrowcast.columns import (
    LOGGED_FEATURES,
    PROXY_FEATURES,
    PROXY_TARGET_TYPE,
    SITE_DAY,
    TARGET,
)
from furrowcast.functions.dates import format_iso_date
from furrowcast.sources.files import exists, join_path, read_json, write_json
from furrowcast.sources.inputs import with_row_index, with_site_id
from furrowcast.sources.keyed_table import ROWS_FOLDER
from furrowcast.sources.tables import read_input, table_path, write_csv, write_parquet

TABLE_NAME = "model_dataset"
CSV_NAME = f"{TABLE_NAME}.csv"
METADATA_FILE = "model_metadata.json"


def summarise(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute a mergeable summary per group: row count, date range and target types."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        sort_array(collect_set("target_type")).alias("target_types"),
    )


def merge_summaries(
    summaries_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll up partial summaries by `group_cols`, or over the whole table by default."""
    return summaries_df.groupBy(*group_cols).agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
        expr(
            "sort_array(array_distinct(flatten(collect_set(target_types)))) AS target_types"
        ),
    )


def write_metadata(
    df: DataFrame,
    folder: str,
    inputs: Sequence[str] = (),
    merged_subdir: str | None = None,
    summaries_df: DataFrame | None = None,
) -> None:
    """Write the metadata file for the model table in `folder`.

    If any row uses the proxy target, features that would leak it are excluded. `inputs` names the
    source tables, and `merged_subdir` is the subfolder that holds the table after a refresh.
    Passing partial summaries in `summaries_df` avoids scanning the table.
    """
    summary_df = (
        summarise(df) if summaries_df is None else merge_summaries(summaries_df)
    )
    iso_dates = {name: format_iso_date(col(name)) for name in ("date_min", "date_max")}
    n_rows, date_min, date_max, target_types = summary_df.withColumns(iso_dates).first()
    using_proxy_target = PROXY_TARGET_TYPE in target_types
    metadata = {
        "target_col": TARGET,
        "target_type": ", ".join(target_types) or None,
        "feature_cols": PROXY_FEATURES if using_proxy_target else LOGGED_FEATURES,
        "using_proxy_target": using_proxy_target,
        "rows": n_rows,
        "date_min": date_min,
        "date_max": date_max,
        "notes": "A proxy target is estimated as max(et0_in - precip_in, 0); nobody logged it.",
        "column_types": dict(df.dtypes),
        "inputs": list(inputs),
        "merged_in": merged_subdir,
    }
    write_json(df.sparkSession, metadata, join_path(folder, METADATA_FILE))


def write_model_table(
    df: DataFrame, folder: str, csv: bool = True, inputs: Sequence[str] = ()
) -> DataFrame:
    """Write a model table as Parquet, plus its metadata and, if `csv`, a CSV copy with headers.

    Returns a DataFrame backed by the written Parquet files.
    """
    stored_df = write_parquet(df, table_path(folder, TABLE_NAME))
    if csv:
        write_csv(stored_df, join_path(folder, CSV_NAME))
    write_metadata(stored_df, folder, inputs)
    return stored_df


def read_model_table(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Read the model table in `folder` and its metadata.

    Prefers the refreshed table named in the metadata, then Parquet, then CSV. CSV columns are cast
    to the types in the metadata, or inferred if it lists none. A `row_id` is added to a CSV table
    if no identifier distinguishes rows with the same site and date.
    """
    metadata = read_metadata(spark, folder)
    if merged_subdir := metadata.get("merged_in"):
        path = join_path(folder, merged_subdir, ROWS_FOLDER)
    elif not exists(spark, path := table_path(folder, TABLE_NAME)):
        return _with_row_id(read_model_csv(spark, folder)), metadata
    if merged_subdir and not metadata["rows"]:
        # An empty partitioned table has no files to infer the schema from.
        path = table_path(folder, TABLE_NAME)
    df = read_input(spark, path, "model table", [metadata["target_col"]])
    return with_site_id(df.drop("period", "bucket") if merged_subdir else df), metadata


def read_metadata(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metadata of the model table in `folder`."""
    return read_json(spark, join_path(folder, METADATA_FILE), "model table metadata")


def read_model_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV copy of a built or refreshed model table, cast to the types in its metadata."""
    metadata = read_metadata(spark, folder)
    dtypes = metadata.get("column_types", {})
    path = join_path(folder, CSV_NAME)
    options = {"inferSchema": not dtypes, "recursiveFileLookup": True}
    df = read_input(spark, path, "model table", [metadata["target_col"]], **options)
    casts = {
        name: col(name).cast(dtypes[name]) for name in df.columns if name in dtypes
    }
    return with_site_id(df.withColumns(casts))


def _with_row_id(df: DataFrame) -> DataFrame:
    if {"log_id", "position"} & set(df.columns):
        return df
    if (
        "date" in df.columns
        and df.groupBy(*SITE_DAY).count().filter("count > 1").isEmpty()
    ):
        return df
    return with_row_index(df, "row_id")
