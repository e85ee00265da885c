"""Split large multiline CSV files into chunks, each with a header, for parallel reading.

In a file with well-formed quoting, a line break ends a record if and only if an even number of
quotes precedes it. Tasks count the quotes in each byte range, and a running total over the ranges
locates the first record in each. Field parsing is left to Spark's reader, and no file content is
shuffled.
"""

import logging
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    explode,
    first,
    lead,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from furrowcast.sources.files import join_path, qualify_path, read_json, write_json
from furrowcast.sources.scratch import materialize, scratch_path
from furrowcast.sources.task_files import resolve_file_system, write_atomic
from furrowcast.workers import freeze_imports

log = logging.getLogger(__name__)

_LABEL, _ORIGIN = "csv-pieces", "_origin.json"
_CHUNK_PATH_PATTERN = re.compile(rf"(.*/{_LABEL}-[0-9a-f]+)/([0-9]+)\.csv")
_HEADER_PATTERN = re.compile(rb"[^\x00- ][^\r\n]*\r?\n")
_BYTE_ORDER_MARK = "﻿".encode()
# Each range has two candidate parses: starting outside a quoted field, and starting inside one.
_PARSE_CANDIDATE_TYPE = pa.struct({"is_regular": pa.bool_(), "begin": pa.int64()})
_BYTE_RANGE_FIELDS = {
    "file": pa.string(),
    "folder": pa.string(),
    "size": pa.int64(),
    "start": pa.int64(),
}
_QUOTE_SCAN_SCHEMA = pa.schema(
    {
        **_BYTE_RANGE_FIELDS,
        "n_quotes": pa.int64(),
        "readings": pa.list_(_PARSE_CANDIDATE_TYPE),
    }
)


def split_into_chunks(
    spark: SparkSession, file_sizes: Mapping[str, int], chunk_bytes: int
) -> dict[str, str]:
    """Split each eligible file into chunks and return a mapping from file to scratch folder.

    `file_sizes` is keyed by URI, as reported by Spark's scans. A chunk holds about `chunk_bytes`,
    or one longer record. A file is skipped if it has a stray quote in the middle of a field, if its
    first line is not the complete header, or if Arrow cannot access it.
    """
    accessible_files = [file for file in file_sizes if _is_accessible(file)]
    folders = {
        file: qualify_path(spark, scratch_path(spark, _LABEL))
        for file in accessible_files
    }
    if not folders or not _is_accessible(folders[accessible_files[0]]):
        return {}
    for file, folder in folders.items():
        write_json(spark, file, join_path(folder, _ORIGIN))

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in batches:
            rows = [row | _scan_quotes(row, chunk_bytes) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _QUOTE_SCAN_SCHEMA)

    file_rows = [
        {"file": file, "folder": folders[file], "size": file_sizes[file]}
        for file in folders
    ]
    start_offsets = sequence(lit(0), col("size") - 1, lit(chunk_bytes))
    ranges_df = spark.createDataFrame(pa.Table.from_pylist(file_rows))
    ranges_df = ranges_df.withColumn("start", explode(start_offsets))
    n_tasks = sum(math.ceil(file_sizes[file] / chunk_bytes) for file in folders)
    scanned_df = ranges_df.repartition(n_tasks).mapInArrow(
        scan_ranges, from_arrow_schema(_QUOTE_SCAN_SCHEMA)
    )

    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("start")
    n_preceding_quotes = F.sum("n_quotes").over(ordered_window) - col("n_quotes")
    chunks_df = (
        materialize(scanned_df, "csv-ranges")
        .withColumn("reading", col("readings")[(n_preceding_quotes % 2).cast("int")])
        .select(
            *_BYTE_RANGE_FIELDS,
            "reading.begin",
            every("reading.is_regular").over(file_window).alias("sure"),
        )
        .where("sure AND begin IS NOT NULL")
        .withColumn("stop", coalesce(lead("begin").over(ordered_window), "size"))
        .withColumn("header_bytes", first("begin").over(ordered_window))
    )
    written_df = chunks_df.repartition(n_tasks).mapInArrow(_write_chunks, "file string")
    return {file: folders[file] for (file,) in written_df.distinct().collect()}


def get_chunk_origins(
    spark: SparkSession, files: Iterable[str]
) -> dict[str, tuple[str, int]]:
    """Map each chunk to its source file and byte offset, and any other file to `(file, 0)`."""
    read_origin = cache(
        lambda folder: read_json(spark, join_path(unquote(folder), _ORIGIN))
    )
    matches = {file: _CHUNK_PATH_PATTERN.fullmatch(file) for file in files}
    return {
        file: (read_origin(match[1]), int(match[2])) if match else (file, 0)
        for file, match in matches.items()
    }


def _is_accessible(uri: str) -> bool:
    try:
        file_system, path = resolve_file_system(uri)
        file_system.get_file_info(path)
    except (OSError, pa.ArrowException) as exc:
        log.warning(
            "A large CSV file is read by one task, as Arrow fails on %s: %s", uri, exc
        )
        return False
    return True


def _read_byte_range(uri: str, start: int, stop: int) -> bytes:
    file_system, path = resolve_file_system(
        unquote(uri) if uri.startswith("file:") else uri
    )
    with file_system.open_input_file(path) as file:
        return file.read_at(stop - start, start)


def _scan_quotes(byte_range: dict, length: int) -> dict:
    """Count the quotes in a byte range and locate its first record under both candidate parses."""
    start, stop = byte_range["start"], min(
        byte_range["start"] + length, byte_range["size"]
    )
    data = _read_byte_range(
        byte_range["file"], max(0, start - 1), min(stop + 1, byte_range["size"])
    )
    if is_first := start == 0:
        start = len(_BYTE_ORDER_MARK) * data.startswith(_BYTE_ORDER_MARK)
        data = b"\n" + data[start:]
    # Include one byte of context on each side, padding with a newline at the file boundaries.
    byte_values = np.frombuffer(data + b"\n" * (stop == byte_range["size"]), np.uint8)
    quotes, line_ends = (
        np.flatnonzero(byte_values[1:-1] == byte) + 1 for byte in b'"\n'
    )
    parities = np.searchsorted(quotes, line_ends) % 2

    def parse_candidate(in_quotes: int) -> dict:
        opening = quotes[in_quotes::2]
        closing = quotes[1 - in_quotes :: 2]
        end = next(map(int, line_ends[parities == in_quotes]), None)
        is_well_formed = (
            np.isin(byte_values[opening - 1], [*b',\n"']).all()
            and np.isin(byte_values[closing + 1], [*b',\r\n"']).all()
            and (not is_first or end and _HEADER_PATTERN.fullmatch(data, 1, end + 1))
        )
        return {"is_regular": bool(is_well_formed), "begin": end and start + end}

    return {
        "n_quotes": len(quotes),
        "readings": [parse_candidate(0), parse_candidate(1)],
    }


def _write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    freeze_imports()
    for batch in batches:
        for chunk in batch.to_pylist():
            file_system, folder = resolve_file_system(chunk["folder"])
            header = _read_byte_range(chunk["file"], 0, chunk["header_bytes"])
            records = _read_byte_range(chunk["file"], chunk["begin"], chunk["stop"])
            write_atomic(
                file_system, f"{folder}/{chunk['begin']}.csv", header + records
            )
        yield batch.select(["file"])
