"""Tiled self-join that finds fingerprints within a small Hamming distance.

Similar fingerprints match on every bit of at least one of a few masks. Spark groups fingerprints
that match on a mask into tiles of bounded size, and each task compares them within its tiles.
Candidate pairs are never shuffled: a task emits only a spanning forest of the matches it finds.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from furrowcast.llm.batches import counts_to_offsets, run_starts, rebatch_by_key
from furrowcast.llm.frames import broadcast_if_small, store
from furrowcast.workers import freeze_imports

TILE_ROWS = 8192

# Comparing up to this many unrelated fingerprints per bucket is cheaper than shuffling more masks.
_RANDOM_COLLISION_ROWS = 1024
_ROWS_PER_BATCH = 30_000

Pairs = tuple[np.ndarray, np.ndarray]


def key_bits_needed(n_fingerprints: int) -> float:
    """Return the number of mask bits needed to limit random collisions among `n_fingerprints`."""
    return math.log2(max(2, n_fingerprints / _RANDOM_COLLISION_ROWS))


def assign_tiles(
    df: DataFrame,
    masks: Sequence[int],
    tile_rows: int,
    weight: Column | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Replicate each row once per assigned tile, adding the `mask` index and `tile` ID.

    `df` should be materialized and must have a `fingerprint` column. Any two rows that match on a
    mask and on `group_cols` share a tile for that mask. A bucket with more than `tile_rows` rows,
    weighted by `weight`, is split into sub-buckets, and each pair of sub-buckets forms a tile.
    """
    signed_masks = array(
        *[lit(mask - (mask >> 63 << 64)).cast("long") for mask in masks]
    )
    bucketed = df.select(
        "*", posexplode(signed_masks).alias("mask", "bits")
    ).withColumn(
        "bucket",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("bits")), *group_cols),
    )
    hot_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.sum(lit(1) if weight is None else weight).alias("size"))
        .filter(col("size") > tile_rows)
        .select("bucket", ceil(2 * col("size") / tile_rows).cast("int").alias("parts"))
    )
    salt = pmod(F.hash(*df.columns), col("parts"))
    salted_tiles = transform(
        array_remove(sequence(lit(0), col("parts") - 1), salt),
        lambda other_salt: xxhash64(
            "bucket", least(salt, other_salt), greatest(salt, other_salt)
        ),
    )
    tile_ids = when(isnull("parts"), array("bucket")).otherwise(salted_tiles)
    joined = bucketed.join(
        broadcast_if_small(store(hot_buckets, "crowded-buckets")), "bucket", "left"
    )
    return joined.select(*df.columns, "mask", explode(tile_ids).alias("tile"))


def map_tiles(
    tiled: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete tiles, each batch sorted by descending tile size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
            sizes = _tile_sizes(batch["tile"].to_numpy())
            yield func(batch.take(np.argsort(-np.repeat(sizes, sizes), kind="stable")))

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def tile_pairs(
    batch: pa.RecordBatch,
    group_ids: np.ndarray,
    max_distance: int,
    bit_masks: np.ndarray | None = None,
) -> Iterator[Pairs]:
    """Yield batches of index pairs for rows in the same tile within Hamming distance `max_distance`.

    `batch` must come from `map_tiles`. Pairs with equal `group_ids` are skipped; the caller may
    update that array between iterations. If `bit_masks` is given, only the bits in each row's mask
    are compared.
    """
    tile_ids = batch["tile"].to_numpy()
    fingerprints = unsigned_fingerprints(batch)
    sizes = _tile_sizes(tile_ids)
    lags = np.arange(1, sizes[0])
    ends = counts_to_offsets(sizes)[np.searchsorted(-sizes, -lags)]
    for lag, end in zip(lags.tolist(), ends.tolist()):
        diff_bits = fingerprints[: end - lag] ^ fingerprints[lag:end]
        if bit_masks is not None:
            diff_bits &= bit_masks[: end - lag]
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= group_ids[: end - lag] != group_ids[lag:end]
        (left,) = is_candidate.nonzero()
        if len(left):
            left = left[tile_ids[left] == tile_ids[left + lag]]
            yield left, left + lag


def unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    """Return the `fingerprint` column as uint64, so that bit counts are correct."""
    return batch["fingerprint"].to_numpy().view(np.uint64)


def spanning_edges(
    nodes: pa.Array,
    find_candidates: Callable[[np.ndarray], Iterable[Pairs]],
    is_match: Callable[[int, int], bool] | None = None,
) -> pa.RecordBatch:
    """Return the edges (left, right) of a spanning forest over the verified candidate pairs.

    `find_candidates` receives the nodes' component IDs, which are updated in place as components
    merge, so it can skip pairs that are already connected.
    """
    component_ids = np.arange(len(nodes), dtype=np.int32)
    members: dict[int, list[int]] = {}
    edges = []
    for left, right in find_candidates(component_ids):
        for u, v in zip(left.tolist(), right.tolist()):
            if component_ids[u] != component_ids[v] and (
                is_match is None or is_match(u, v)
            ):
                edges.append((u, v))
                smaller, larger = sorted(
                    (members.pop(component_ids[i], [i]) for i in (u, v)), key=len
                )
                component_ids[smaller] = component_ids[larger[0]]
                larger += smaller
                members[component_ids[u]] = larger
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch(
        {"left": nodes.take(endpoints[:, 0]), "right": nodes.take(endpoints[:, 1])}
    )


def edge_schema(df: DataFrame) -> str:
    """Return the output schema of `spanning_edges` for the `node` column of `df`."""
    node_type = df.schema["node"].dataType.simpleString()
    return f"left {node_type}, right {node_type}"


def _tile_sizes(tile_ids: np.ndarray) -> np.ndarray:
    return np.diff(run_starts(tile_ids), append=len(tile_ids))
