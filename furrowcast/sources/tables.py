"""Parquet and CSV table I/O, and helpers for moving rows between the driver and the cluster."""

import secrets
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrowcast.sources.csv_files import CSV_DIALECT, read_csv
from furrowcast.sources.files import exists, is_spark_output, join_path, require_path

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
MAX_BROADCAST_BYTES = 32 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name` in `data_dir`."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return read_input(spark, table_path(data_dir, name), f"table {name}")


def is_csv(path: str) -> bool:
    """Return whether a file or directory of part files has a CSV extension."""
    return str(path).rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_input(
    spark: SparkSession,
    path: str,
    label: str,
    required: Sequence[str] = (),
    **csv_options: object,
) -> DataFrame:
    """Read Parquet, or CSV with a header if the path ends in .csv, and check required columns.

    CSV fields are read as strings and may contain quoted line breaks; see `read_csv`.
    """
    require_path(spark, path, label)
    df = (
        read_csv(spark, path, **csv_options)
        if is_csv(path)
        else spark.read.parquet(str(path))
    )
    require_columns(df, required, label)
    return df


def read_if_present(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_local_df(spark, [], schema)


def require_columns(df: DataFrame, required: Sequence[str], label: str) -> None:
    """Raise ValueError if any required column is missing."""
    actual_cols = df.columns
    if missing_cols := [name for name in required if name not in actual_cols]:
        raise ValueError(f"The {label} lacks the column(s) {', '.join(missing_cols)}")


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` exists and is not Spark output."""
    if exists(df.sparkSession, path) and not is_spark_output(df.sparkSession, path):
        raise FileExistsError(f"{path} is not an earlier output, so it is not replaced")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    _safe_overwrite_writer(df, path).options(**options).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table.

    Each write uses its own attempt ID. With a shared ID, Hadoop would also commit the completed
    tasks of an earlier write that was killed, duplicating their rows.
    """
    options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(1 << 30)}
    df.write.options(**options).partitionBy(*partition_by).parquet(path, "append")


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
) -> None:
    """Write a directory of CSV files with headers and ISO dates, overwriting any previous output.

    With `dynamic_overwrite`, only the partitions present in `df` are overwritten.
    """
    writer = _safe_overwrite_writer(df, path).partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.csv(path, dateFormat="yyyy-MM-dd", **CSV_DIALECT)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as JSON Lines, overwriting any previous output, and read it back."""
    _safe_overwrite_writer(df, path).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `name`.parquet for downstream jobs and `name`.csv for users; read the Parquet back."""
    stored_df = write_parquet(df, table_path(folder, name))
    write_csv(stored_df, join_path(folder, f"{name}.csv"))
    return stored_df


def to_struct_type(schema: str | StructType) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of known size via Arrow, so reading it starts no Python workers."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, label: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {label}")
    return rows


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan with more partitions than cores is returned unchanged, which avoids shuffling large
    inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def lookup_join_hint(lookup_df: DataFrame, max_bytes: int | None = None) -> str:
    """Choose a hash join hint for a materialized lookup table, to avoid sorting the other side.

    Returns "broadcast", which also avoids shuffling that side, if the estimated size is at most
    `max_bytes` (default: MAX_BROADCAST_BYTES). Otherwise returns "shuffle_hash".
    """
    threshold = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    n_bytes = lookup_df.agg(
        F.sum(octet_length(concat_ws(",", *lookup_df.columns)))
    ).first()[0]
    return "broadcast" if (n_bytes or 0) <= threshold else "shuffle_hash"


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of post-shuffle tasks the session is sized for."""
    sc = spark.sparkContext
    if sc.master.startswith("local") and spark.conf.get(SHUFFLE_SETTING, None) is None:
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_SETTING)), sc.defaultParallelism)
