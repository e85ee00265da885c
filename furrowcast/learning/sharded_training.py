"""Data-parallel training: shards train independently and their states are averaged every epoch.

This is local SGD (McMahan et al., 2017), with one Spark job per epoch instead of one per batch.
Only parameter vectors leave the executors. Results depend only on the data, the seed and the shard
size, not on partitioning, cluster size or task retries.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, size

from furrowcast.learning.learners import (
    Learner,
    ReluRegressor,
    make_epoch_rng,
    initial_state,
    run_epochs,
    run_stacked_epoch,
)
from furrowcast.learning.matrices import arrow_to_matrix
from furrowcast.sources.tables import get_shuffle_task_count
from furrowcast.workers import freeze_imports

SHARD_ROWS = 1024

_SUMS_PER_TASK = 64
_VALUES_PER_TASK = 8 << 20
# Large enough to amortise NumPy call overhead across shards, small enough to fit in the CPU cache.
_STACK_BYTES = 3 << 20
# Weights are summed in fixed point, as two integers each, so the result is independent of order.
_COARSE, _FINE = 2**10, 2**30


def train_sharded(
    examples_df: DataFrame,
    learners: Sequence[Learner],
    epochs: int,
    shard_rows: int = SHARD_ROWS,
) -> list[np.ndarray]:
    """Train all learners together and return each learner's per-epoch parameter history.

    `examples_df` has a random BIGINT `key` that identifies the row, an array `x` and a number `y`.
    Rows are assigned by key to shards of about `shard_rows` rows. In each epoch, all shards start
    from the same state and take one step per batch. Their weights and Adam moment estimates are
    then averaged, weighted by row count. Larger shards give more sequential steps; smaller shards
    give more parallelism.

    Every epoch uses all examples unless there is an `epoch` column. In that case each key must have
    one row per epoch, numbered from 0, and each epoch uses only its own rows.
    """
    if epochs < 1 or shard_rows < 1:
        raise ValueError("Training needs at least one epoch and one row per shard")
    n_rows, n_inputs = (
        _filter_to_epoch(examples_df, 0).agg(count("*"), F.max(size("x"))).first()
    )
    if not n_rows:
        raise ValueError("There are no rows to train on")
    n_shards = math.ceil(n_rows / shard_rows)
    n_tasks = min(
        n_shards, _choose_task_count(examples_df.sparkSession, n_rows * (n_inputs + 1))
    )
    states = [initial_state(learner, n_inputs) for learner in learners]
    widths = [state.shape[1] for state in states]
    history = []
    shards = _pack_shards(examples_df, n_shards, n_tasks).persist()
    try:
        for epoch in range(epochs):
            total = _tree_sum(
                _trained(_filter_to_epoch(shards, epoch), learners, states, epoch),
                n_tasks,
            )
            states = np.hsplit(
                total.reshape(-1, sum(widths)) / n_rows, np.cumsum(widths)[:-1]
            )
            history.append([state[0] for state in states])
    finally:
        shards.unpersist()
    return [np.array(learner_history) for learner_history in zip(*history)]


def _choose_task_count(spark: SparkSession, n_values: int) -> int:
    """Use one task per core unless the data needs more, capped at the shuffle task count.

    The count is kept low because task startup overhead is paid in every epoch.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        get_shuffle_task_count(spark),
        cores * math.ceil(n_values / (cores * _VALUES_PER_TASK)),
    )


def _filter_to_epoch(rows: DataFrame, epoch: int) -> DataFrame:
    return rows.filter(col("epoch") == epoch) if "epoch" in rows.columns else rows


def _pack_shards(examples_df: DataFrame, n_shards: int, n_tasks: int) -> DataFrame:
    """Serialise one float32 matrix per shard (and `epoch`) for cheap repeated transfer to Python."""
    group_columns = ["shard", "epoch"] if "epoch" in examples_df.columns else ["shard"]

    def pack_shard(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ordered = rows.sort_by("key")
        matrix = np.column_stack(
            [arrow_to_matrix(ordered["x"].combine_chunks()), ordered["y"]]
        )
        values = [*group_key, len(matrix), matrix.tobytes()]
        return pa.table(
            [[value] for value in values], [*group_columns, "n_rows", "matrix"]
        )

    sharded_df = examples_df.withColumn("shard", pmod("key", lit(n_shards))).select(
        *[col(name).cast("int") for name in group_columns],
        "key",
        col("x").cast("array<float>"),
        col("y").cast("float"),
    )
    schema = ", ".join(
        [*[f"{name} int" for name in group_columns], "n_rows long, matrix binary"]
    )
    return (
        sharded_df.repartitionById(n_tasks, "shard")
        .groupBy(*group_columns)
        .applyInArrow(pack_shard, schema)
    )


def _trained(
    shards: DataFrame,
    learners: Sequence[Learner],
    states: Sequence[np.ndarray],
    epoch: int,
) -> DataFrame:
    """Train one epoch and return one row per task: its shard states' row-count-weighted sum."""

    def train_and_sum_stack(stack: dict[int, np.ndarray]) -> np.ndarray:
        n_rows = np.array([len(matrix) for matrix in stack.values()])
        get_shuffled_rows = cache(partial(_shuffle_and_pad, stack, epoch))
        updated_states = [
            (
                run_stacked_epoch(
                    learner, state, get_shuffled_rows(learner.seed), n_rows, epoch
                )
                if isinstance(learner, ReluRegressor)
                else _run_epoch_per_shard(learner, state, stack, epoch)
            )
            for learner, state in zip(learners, states)
        ]
        scaled = np.concatenate(updated_states, axis=-1) * n_rows[:, None] * _COARSE
        coarse = np.floor(scaled)
        return (
            np.array([coarse, np.rint((scaled - coarse) * _FINE)], np.int64)
            .sum(axis=2)
            .ravel()
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        return _emit_partial_sum(map(train_and_sum_stack, _iter_shard_stacks(batches)))

    return shards.mapInArrow(train_partition, "total binary")


def _iter_shard_stacks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[int, np.ndarray]]:
    """Yield matrices keyed by shard ID in groups of about _STACK_BYTES, each longest first."""
    for batch in batches:
        stack, n_bytes = {}, 0
        shards = zip(
            batch["n_rows"].to_pylist(), batch["shard"].to_pylist(), batch["matrix"]
        )
        for n_rows, shard_id, matrix in sorted(shards, key=lambda shard: -shard[0]):
            stack[shard_id] = np.frombuffer(matrix.as_buffer(), np.float32).reshape(
                n_rows, -1
            )
            n_bytes += stack[shard_id].nbytes
            if n_bytes >= _STACK_BYTES:
                yield stack
                stack, n_bytes = {}, 0
        if stack:
            yield stack


def _shuffle_and_pad(stack: dict[int, np.ndarray], epoch: int, seed: int) -> np.ndarray:
    """Shuffle each shard's rows for the epoch and zero-pad them to the first shard's length."""
    rows = np.zeros((len(stack), *next(iter(stack.values())).shape), np.float32)
    for padded, (shard_id, matrix) in zip(rows, stack.items()):
        permutation = make_epoch_rng(seed, shard_id, epoch).permutation(len(matrix))
        padded[: len(matrix)] = matrix.take(permutation, axis=0)
    return rows


def _run_epoch_per_shard(
    learner: Learner, state: np.ndarray, stack: dict[int, np.ndarray], epoch: int
) -> np.ndarray:
    """Return each shard's state after one epoch, for learners that sample randomly per shard."""

    def train_shard(shard_id: int, matrix: np.ndarray) -> np.ndarray:
        x = matrix[:, :-1].astype(float)
        y = matrix[:, -1].astype(float)
        return run_epochs(learner, state, x, y, range(epoch, epoch + 1), shard_id)

    return np.stack([train_shard(*shard) for shard in stack.items()], axis=1)


def _tree_sum(sums_df: DataFrame, n_sums: int) -> np.ndarray:
    """Tree-reduce the partial sums to limit the fan-in of any one task or the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = (total for batch in batches for total in batch["total"].to_pylist())
        return _emit_partial_sum(np.frombuffer(total, np.int64) for total in totals)

    while n_sums > _SUMS_PER_TASK:
        n_sums = math.ceil(n_sums / _SUMS_PER_TASK)
        sums_df = sums_df.repartition(n_sums).mapInArrow(sum_partition, "total binary")
    coarse, fine = np.split(
        sum(np.frombuffer(row.total, np.int64) for row in sums_df.collect()), 2
    )
    return (coarse + fine / _FINE) / _COARSE


def _emit_partial_sum(terms: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(terms, None)) is not None:
        yield pa.record_batch({"total": [sum(terms, first).tobytes()]})
