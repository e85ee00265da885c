"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read multiple times, or that must not be recomputed (such as downloads), are
materialized there once. Losing an executor then costs a re-read instead of recomputing the lineage.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from furrowcast.sources.files import exists, hadoop_path, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="furrowcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, tracked by any active `scratch_scope`."""
    path = join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def materialize(df: DataFrame, prefix: str, **options: object) -> DataFrame:
    """Write `df` to the checkpoint directory and return a DataFrame backed by those files.

    Unlike `checkpoint()`, a Parquet table lets downstream steps prune columns, skip row groups and
    choose join strategies based on its actual size.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slice_id(key_cols: Sequence[str], n_slices: int) -> Column:
    """Return a row's slice index, computed from a deterministic hash of `key_cols`."""
    return pmod(xxhash64(lit("slice"), *key_cols), lit(n_slices))


def iter_stored_slices(
    df: DataFrame, key_cols: Sequence[str], n_slices: int
) -> Iterator[DataFrame]:
    """Partition a materialized table by `slice_id` and yield slices that read only their own files.

    Empty slices are skipped. If only one slice is requested, `df` is yielded as is, even if empty.
    """
    if n_slices <= 1:
        yield df
        return
    spark = df.sparkSession
    path = scratch_path(spark, "slices")
    sliced_df = df.withColumn("part", slice_id(key_cols, n_slices))
    sliced_df.hint("rebalance", "part").write.partitionBy("part").parquet(path)
    for index in range(n_slices):
        if exists(spark, slice_path := join_path(path, f"part={index}")):
            yield spark.read.schema(df.schema).parquet(slice_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch paths created inside the block and delete them on exit."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            file_system, fs_path = hadoop_path(spark, path)
            file_system.delete(fs_path, True)
