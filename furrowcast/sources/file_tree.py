"""List, read and write folder trees on the executors, as DataFrames of (path, content).

Spark's `binaryFile` source lists a tree in a single process and skips empty files and names
that start with '_' or '.', which cameras do produce. It also does not support writing.
"""

import math
import os
import posixpath
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, zeroifnull

from furrowcast.sources.files import qualify_path, require_path
from furrowcast.sources.folder_listing import folder_pages_of, list_folders
from furrowcast.sources.object_listing import (
    ObjectPaginator,
    list_objects,
    create_object_paginator,
)
from furrowcast.sources.overlap import run_concurrently, load_columns_concurrently
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import get_shuffle_task_count
from furrowcast.sources.task_files import resolve_file_system, write_atomic

FILE_THREADS_SETTING = "spark.furrowcast.fileThreads"
READ_BYTES_PER_TASK = 2 << 30

# Opening a remote file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 256 << 10
_CONTENT_SCHEMA = pa.schema({"content": pa.binary()})
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "path string, size_bytes long, stamp string, is_folder boolean"


def list_tree(
    spark: SparkSession, folder: str, pages: ObjectPaginator | None = None
) -> DataFrame:
    """List the relative `path`, `size_bytes` and `stamp` of every file under `folder`.

    The stamp identifies the file version: an object's ETag, or else its size and modification time.

    Object stores are paginated in key ranges distributed across tasks; pass a paginator as `pages`
    for a store that `create_object_paginator` does not support. HDFS and Azure are paginated per
    folder if `folder_pages_of` returns a paginator. Any other tree takes one job per level.
    """
    if pages := pages or create_object_paginator(str(folder)):
        if (objects_df := list_objects(spark, pages)).isEmpty():
            raise FileNotFoundError(f"There is no folder at {folder}")
        # Exclude the empty objects that some tools create as folder markers.
        return objects_df.filter((col("path") != "") & ~col("path").endswith("/"))
    require_path(spark, folder, "folder")
    root_uri = qualify_path(spark, folder)
    if folder_paginator := folder_pages_of(spark, root_uri):
        return list_folders(spark, folder_paginator)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(root_uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            for entries in _iter_entry_batches(
                file_system, posixpath.join(root, parent)
            ):
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": [
                            posixpath.join(parent, info.base_name) for info in entries
                        ],
                        "size_bytes": pa.array(
                            [info.size for info in entries], pa.int64()
                        ),
                        "stamp": [f"{info.size}@{info.mtime_ns}" for info in entries],
                        "is_folder": [
                            info.type == fs.FileType.Directory for info in entries
                        ],
                    }
                )

    level_dfs = []
    folders_df = spark.range(1).select(lit("").alias("path"))
    while not folders_df.isEmpty():
        parents_df = folders_df.select("path").repartition(
            get_shuffle_task_count(spark)
        )
        entries_df = parents_df.mapInArrow(list_children, _ENTRY_SCHEMA)
        level_dfs.append(materialize(entries_df, "folder-entries"))
        folders_df = level_dfs[-1].filter("is_folder")
    all_entries_df = reduce(DataFrame.unionByName, level_dfs)
    return all_entries_df.filter("NOT is_folder AND size_bytes IS NOT NULL").drop(
        "is_folder"
    )


def _iter_entry_batches(
    file_system: fs.FileSystem, folder: str
) -> Iterator[Sequence[fs.FileInfo]]:
    """Yield a folder's entries in batches.

    Arrow lists a remote folder all at once; HDFS limits the number of entries per folder.
    """
    if not isinstance(file_system, fs.LocalFileSystem):
        yield from batched(
            file_system.get_file_info(fs.FileSelector(folder)), _ENTRIES_PER_BATCH
        )
        return
    with os.scandir(folder) as entries:
        for batch in batched(entries, _ENTRIES_PER_BATCH):
            yield file_system.get_file_info([entry.path for entry in batch])


def diff_listings(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Compare two listings, returning each `path`, its `change` and `earlier` and `later` structs.

    `change` is 'added', 'removed', 'unchanged' or 'changed'. A missing stamp counts as changed.
    """
    before_df = earlier_df.select("path", struct("*").alias("earlier"))
    joined_df = before_df.join(
        later_df.select("path", struct("*").alias("later")), "path", "full"
    )
    change = (
        when(isnull("earlier"), "added")
        .when(isnull("later"), "removed")
        .when(col("earlier.stamp") == col("later.stamp"), "unchanged")
        .otherwise("changed")
    )
    return joined_df.select("path", change.alias("change"), "earlier", "later")


def with_content(
    files: DataFrame, folder: str, bytes_per_task: int = READ_BYTES_PER_TASK
) -> DataFrame:
    """Add a binary `content` column, read from each row's relative `path` under `folder`.

    Spark sees only the small listing rows, so the partition count is computed here from the file
    count and `size_bytes`, if present. Hash partitioning gives each task at most `bytes_per_task`
    on average.
    """
    spark = files.sparkSession
    root_uri = qualify_path(spark, folder)
    n_threads = _get_file_thread_count(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(root_uri)

        def read_file(path: str) -> tuple[bytes]:
            with file_system.open_input_file(posixpath.join(root, path)) as file:
                return (file.read(),)

        for batch in batches:
            yield from load_columns_concurrently(
                batch, read_file, ["path"], _CONTENT_SCHEMA, n_threads
            )

    size = zeroifnull("size_bytes") if "size_bytes" in files.columns else lit(0)
    n_bytes = files.agg(F.sum(size + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    n_tasks = max(get_shuffle_task_count(spark), math.ceil(n_bytes / bytes_per_task))
    schema = files.withColumn("content", lit(None).cast("binary")).schema
    return files.repartition(n_tasks, "path").mapInArrow(read_partition, schema)


def write_tree(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to its relative `path` under `folder`.

    Each file is written atomically, so tasks are safe to retry.
    """
    root_uri = qualify_path(files.sparkSession, folder)
    n_threads = _get_file_thread_count(files.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(root_uri)
        make_folder = lru_cache(_ENTRIES_PER_BATCH)(file_system.create_dir)

        def write_file(path: str, content: pa.Scalar) -> str:
            if posixpath.isabs(path) or ".." in path.split("/"):
                raise ValueError(f"The path {path!r} leads out of the output folder")
            target = posixpath.join(root, path)
            make_folder(posixpath.dirname(target))
            write_atomic(file_system, target, content.as_py())
            return path

        for batch in batches:
            writes = (
                partial(write_file, *row)
                for row in zip(batch["path"].to_pylist(), batch["content"])
            )
            yield pa.record_batch(
                {"path": pa.array(run_concurrently(writes, n_threads), pa.string())}
            )

    written_df = files.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_df.write.format("noop").mode("append").save()


def _get_file_thread_count(spark: SparkSession) -> int:
    """Return how many files a task opens concurrently. Remote file access is latency-bound."""
    if (n_threads := int(spark.conf.get(FILE_THREADS_SETTING, "8"))) < 1:
        raise ValueError(f"{FILE_THREADS_SETTING} must be at least 1, got {n_threads}")
    return n_threads
