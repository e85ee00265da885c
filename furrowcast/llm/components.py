"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from furrowcast.llm.batches import representative_indices, rebatch_by_key
from furrowcast.llm.frames import store
from furrowcast.operators.skew import salted_join, sample_range_bounds
from furrowcast.workers import freeze_imports

LINKS_PER_BATCH = 250_000


def connected_components(
    links: DataFrame, links_at_once: int = LINKS_PER_BATCH
) -> DataFrame:
    """Return (node, root) for each non-root node, where a component's root is its smallest node.

    `links` is an edge list whose `left` and `right` columns are structs of integers. Each iteration
    applies pointer jumping, which halves long paths, then merges edges within each partition in
    batches of about `links_at_once`. Edges are partitioned by their larger endpoint and high-degree
    roots are salted, so large components do not cause skew. The edge count never grows, and each
    iteration is materialised. The algorithm stops once every component is a star.
    """
    directed_df = links.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    forest_df = _merge_within_partitions(directed_df, links_at_once)
    while not (unresolved_df := _find_unresolved_nodes(forest_df)).isEmpty():
        forest_df = _merge_within_partitions(
            _compress_paths(forest_df, unresolved_df), links_at_once
        )
    return forest_df


def _find_unresolved_nodes(forest_df: DataFrame) -> DataFrame:
    """Return nodes that have a root and at least one other edge, each with its smallest root."""
    roots_df = forest_df.select(col("root").alias("node"))
    endpoints_df = forest_df.unionByName(roots_df, allowMissingColumns=True)
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("root"), count("*").alias("n_links")
    )
    return store(
        nodes_df.filter("root IS NOT NULL AND n_links > 1").drop("n_links"), "unsettled"
    )


def _compress_paths(forest_df: DataFrame, unresolved_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if any (pointer jumping)."""
    bounds = sample_range_bounds(forest_df, ["root", "node"])
    joined_df = salted_join(
        forest_df, unresolved_df.toDF("root", "above"), ["root"], bounds, "left"
    )
    return joined_df.select("node", coalesce("above", "root").alias("root"))


def _merge_within_partitions(links: DataFrame, links_at_once: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        return map(as_stars, rebatch_by_key(batches, "node", links_at_once))

    partitioned_df = links.repartition("node").sortWithinPartitions("node")
    return store(
        partitioned_df.mapInArrow(merge_partition, links.schema.toNullable()), "forest"
    )


def as_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite a batch of edges so each node links directly to its component's smallest node."""
    endpoints = pa.concat_arrays([links["node"], links["root"]])
    ranks = _struct_ranks(endpoints)
    node_ranks, root_ranks = np.split(ranks, 2)
    labels = _smallest_reachable(ranks.max() + 1, node_ranks, root_ranks)
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    nodes = endpoints.take(representative_indices(ranks))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(labels[non_roots])}
    )


def _struct_ranks(values: pa.StructArray) -> np.ndarray:
    fields = np.stack([field.to_numpy() for field in values.flatten()])
    order = np.lexsort(fields[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (fields[:, order[1:]] != fields[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _smallest_reachable(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents
