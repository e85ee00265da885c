"""Read sites, weather, irrigation logs and observations from Parquet or CSV files with headers.

Single-farm files may omit `site_id`, which defaults to 0. Log entries and observations without a
`log_id` or `line_no` column are numbered in file order.
"""

import re
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from furrowcast.columns import LOG_NUMERIC_COLUMNS, MEASURES, TARGET
from furrowcast.functions.dates import parse_date
from furrowcast.functions.expressions import quoted
from furrowcast.sources.csv_pieces import get_chunk_origins
from furrowcast.sources.files import exists
from furrowcast.sources.scratch import materialize
from furrowcast.sources.site_files import NULL_VALUES
from furrowcast.sources.tables import (
    collect_bounded,
    is_csv,
    create_local_df,
    read_input,
)

DEFAULT_SITE_ID = 0
MAX_SPLITS = 1_000_000


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read sites with their coordinates, requested date range and optional `timezone`."""
    types = {
        "latitude": "double",
        "longitude": "double",
        "start_date": "date",
        "end_date": "date",
    }
    sites_df = _cast_columns(read_input(spark, path, "site table", list(types)), types)
    if "timezone" in sites_df.columns:
        return sites_df
    return sites_df.withColumn("timezone", lit(None).cast("string"))


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read daily weather with a `date` and any of the measure columns."""
    weather_df = read_input(spark, path, "weather table", ["date"], multiLine=False)
    typed_df = _cast_columns(weather_df, dict.fromkeys(MEASURES, "double"))
    if not is_csv(path):
        return typed_df
    return typed_df.withColumn(
        "date", coalesce("date", raise_error("A weather row has no date"))
    )


def read_irrigation_log(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read logged irrigation dates and amounts, or return None if there is no log at `path`."""
    if path is None or not exists(spark, path):
        return None
    return with_row_index(read_log_entries(spark, path), "log_id")


def read_log_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read typed log entries without generating a `log_id`. Missing CSV values become null."""
    logs_df = read_input(spark, path, "irrigation log", ["date", TARGET])
    if is_csv(path):
        columns = {name: col(quoted(name)) for name in logs_df.columns}
        logs_df = logs_df.withColumns(
            {n: when(~c.isin(NULL_VALUES), c) for n, c in columns.items()}
        )
    return _cast_columns(
        logs_df, dict.fromkeys([TARGET, *LOG_NUMERIC_COLUMNS], "double")
    )


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read the `line_no`, `id` and `image_url` of each observation. An ID may be any string."""
    observations_df = read_input(spark, path, "observation list", ["id", "image_url"])
    columns = [
        name
        for name in ("line_no", "id", "image_url")
        if name in observations_df.columns
    ]
    return with_row_index(observations_df.select(*columns), "line_no").select(
        col("line_no").cast("long"), "id", "image_url"
    )


def with_site_id(df: DataFrame) -> DataFrame:
    """Add a `site_id` column set to DEFAULT_SITE_ID if the column is missing."""
    if "site_id" in df.columns:
        return df
    return df.select(lit(DEFAULT_SITE_ID).cast("long").alias("site_id"), "*")


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the known columns by name. A value that is neither missing nor valid fails the job."""
    target_types = {"site_id": "bigint", "log_id": "bigint", "date": "date", **types}
    casts = {}
    for name, source_type in df.dtypes:
        if target_types.get(name, source_type) == source_type:
            continue
        column = col(name)
        if source_type == "string":
            column = when(~column.isin(NULL_VALUES), column)
        casts[name] = column.cast(target_types[name])
        if (source_type, target_types[name]) == ("string", "date"):
            casts[name] = coalesce(parse_date(column), casts[name])
    return with_site_id(df.withColumns(casts))


def with_row_index(scan_df: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index `index_col` to a DataFrame read directly from files.

    Files are ordered by name using natural sort. The result does not depend on how Spark splits and
    packs the files, and no input rows are shuffled. If the column already exists, the DataFrame is
    returned unchanged.
    """
    if index_col in scan_df.columns:
        return scan_df
    split_cols = {"_file": input_file_name(), "_start": input_file_block_start()}
    # These IDs are consecutive within a split. Materialize them once, then add a per-split offset.
    indexed_df = materialize(
        scan_df.withColumns({**split_cols, index_col: monotonically_increasing_id()}),
        "drawn",
    )
    split_stats_df = indexed_df.groupBy(*split_cols).agg(F.min(index_col), count("*"))
    splits = collect_bounded(split_stats_df, MAX_SPLITS, "splits of files")
    origins = get_chunk_origins(scan_df.sparkSession, {file for file, *_ in splits})
    sort_keys = {
        file: (_natural_sort_key(origin), offset)
        for file, (origin, offset) in origins.items()
    }
    id_offsets, n_preceding_rows = [], 0
    for file, start, first_id, n_rows in sorted(
        splits, key=lambda s: (sort_keys[s[0]], *s)
    ):
        id_offsets.append((file, start, n_preceding_rows - first_id))
        n_preceding_rows += n_rows
    offsets_df = create_local_df(
        scan_df.sparkSession, id_offsets, "_file string, _start long, _shift long"
    )
    joined_df = indexed_df.join(broadcast(offsets_df), [*split_cols])
    return joined_df.withColumn(index_col, col(index_col) + col("_shift")).drop(
        *split_cols, "_shift"
    )


def _natural_sort_key(file: str) -> tuple[list[str | int], str]:
    parts = re.split("([0-9]+)", path := urlsplit(file).path)
    return [int(part) if i % 2 else part for i, part in enumerate(parts)], path
