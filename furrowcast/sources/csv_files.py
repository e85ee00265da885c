"""Read CSV files with headers, with as much parallelism as their quoting allows.

Spark can split a file on line boundaries only if no quoted field contains a line break; otherwise
it reads the file in a single task. A text scan, which is always splittable, detects multiline
files, and the large ones are split into chunks before they are read.
"""

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if

from furrowcast.sources.csv_pieces import split_into_chunks

# RFC 4180 quoting, with whitespace in fields preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_COMPLETE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COMPLETE_LINE_PATTERN = (
    rf"\A{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\z"
)
_FILE_PATH_COLUMN = "_metadata.file_path"
_CHUNKS_PER_TASK = 2


def audit_line_breaks(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return the `size`, `n_lines` and `n_open_lines` of each non-empty `file`.

    An open line is not a complete record: it has an unclosed quoted field or malformed quoting.
    """
    line = col("value")
    is_open = line.contains('"') & ~line.rlike(_COMPLETE_LINE_PATTERN)
    lines_df = spark.read.options(**options).text(str(path))
    by_file = lines_df.groupBy(
        col(_FILE_PATH_COLUMN).alias("file"), col("_metadata.file_size").alias("size")
    )
    return by_file.agg(
        count("*").alias("n_lines"), count_if(is_open).alias("n_open_lines")
    )


def read_csv(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read a CSV file, or a folder of CSV files with the same header.

    Columns are strings unless `options` specify otherwise. A file that may contain quoted line
    breaks is read by a single task. If it exceeds the maximum partition size, it is split into
    chunks instead, unless it is compressed, in a partition folder, read with `options` or skipped
    by `split_into_chunks`. Passing `multiLine` applies that setting to all files and skips the scan.
    """

    def read_files(
        paths: list[str], multi_line: object, include_files: list[str] | None = None
    ) -> DataFrame:
        reader_options = {
            **CSV_DIALECT,
            "enforceSchema": False,
            **options,
            "multiLine": multi_line,
        }
        df = spark.read.csv(paths, **reader_options)
        if include_files is not None:
            df = df.filter(col(_FILE_PATH_COLUMN).isin(include_files))
        return df.toDF(*[name.removeprefix("﻿").strip('"') for name in df.columns])

    input_paths = [str(path)]
    if "multiLine" in options:
        return read_files(input_paths, options["multiLine"])
    # Safe to collect: one small row per file, like the listing the driver already holds.
    file_stats = audit_line_breaks(spark, path, **options).collect()
    chunk_folders = (
        {}
        if options
        else _split_large_files(spark, [row for row in file_stats if row.n_open_lines])
    )
    multiline_files = [
        row.file
        for row in file_stats
        if row.n_open_lines and row.file not in chunk_folders
    ]
    splittable_files = [row.file for row in file_stats if not row.n_open_lines]
    if not chunk_folders and (
        not multiline_files or not splittable_files or options.get("inferSchema")
    ):
        return read_files(input_paths, bool(multiline_files))
    files_by_mode = {False: splittable_files, True: multiline_files}
    dfs = [
        read_files(input_paths, multi_line, files)
        for multi_line, files in files_by_mode.items()
        if files
    ]
    if chunk_folders:
        dfs.append(read_files([*chunk_folders.values()], True))
    if any(df.columns != dfs[0].columns for df in dfs):
        raise ValueError(f"The files in {path} have different headers")
    return reduce(DataFrame.union, dfs)


def _split_large_files(spark: SparkSession, file_stats: list[Row]) -> dict[str, str]:
    partition_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    task_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        partition_size
    )
    candidates = [
        row
        for row in file_stats
        if row.file.lower().endswith(".csv") and "=" not in row.file
    ]
    file_sizes = {row.file: row.size for row in candidates if row.size > task_bytes}
    return split_into_chunks(spark, file_sizes, max(1, task_bytes // _CHUNKS_PER_TASK))
