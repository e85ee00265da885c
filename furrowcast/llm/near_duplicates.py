"""Near-duplicate detection with SimHash and pigeonring filtering (Qin and Xiao, 2018).

Each fingerprint is split into m segments arranged in a ring. If two fingerprints differ in at most
d bits, there is a starting segment from which every chain of l consecutive segments differs in at
most l * d / m bits. Short chains serve as self-join keys, and longer chains prune candidate pairs
before the full Hamming distance is computed. The filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    row_number,
    struct,
    to_json,
    when,
)

from furrowcast.functions.expressions import quoted
from furrowcast.llm.batches import text_udf
from furrowcast.llm.components import connected_components
from furrowcast.llm.frames import (
    MAX_ID,
    document_key,
    store,
    text_or_empty,
    unused_name,
)
from furrowcast.llm.simhash import BITS, majority_bits, segment_masks
from furrowcast.llm.tiles import (
    TILE_ROWS,
    Pairs,
    assign_tiles,
    key_bits_needed,
    edge_schema,
    map_tiles,
    spanning_edges,
    tile_pairs,
    unsigned_fingerprints,
)
from furrowcast.operators.skew import salted_join, sample_range_bounds

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


@dataclass(frozen=True)
class Pigeonring:
    """Segment ring for matching fingerprints within a Hamming distance of `max_distance`."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(
                f"The distance must be from 0 to 31 bits, got {self.max_distance}"
            )

    @property
    def n_segments(self) -> int:
        """Number of segments, chosen so that a two-segment chain must match exactly."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of `length` segments."""
        return length * self.max_distance // self.n_segments

    def chain(self, start: int, length: int) -> list[int]:
        """Return the bit masks of `length` segments from `start`, wrapping around the ring."""
        return (2 * segment_masks(self.n_segments))[start : start + length]

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask of matching segments) for each mismatch pattern within budget."""
        patterns = [
            mismatches
            for mismatches in combinations(range(length), self.budget(length))
            if all(count <= self.budget(i + 1) for count, i in enumerate(mismatches, 1))
        ]
        return [
            (
                start,
                sum(
                    mask
                    for i, mask in enumerate(self.chain(start, length))
                    if i not in pattern
                ),
            )
            for start in range(self.n_segments)
            for pattern in patterns
        ]

    def key_length(self, n_fingerprints: int) -> int:
        """Return the shortest chain length with enough join key bits for `n_fingerprints`."""
        min_segments = key_bits_needed(n_fingerprints) / (BITS // self.n_segments)
        lengths = range(1, self.n_segments)
        return next(
            (n for n in lengths if n - self.budget(n) >= min_segments), self.n_segments
        )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's word shingles, including repeats, as a BIGINT.

    Tokenization lowercases A-Z and splits on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle, and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, got {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [_shingle_hashes(text, shingle_words) for text in texts.to_pylist()]
        counts = np.array([len(text_hashes) for text_hashes in hashes], np.int64)
        flat_hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        return pa.array(majority_bits(flat_hashes, counts))

    return text_udf(compute_fingerprints, "long")(text_or_empty(text).cast("binary"))


def near_duplicate_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_length: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges connecting all materialized (fingerprint, node) rows within `max_distance` bits.

    `key_length` (the chain length of the join key) and `tile_rows` only affect how the work is
    partitioned. By default, the key length grows with the table to bound the candidates per row.
    """
    ring = Pigeonring(max_distance)
    key_length = key_length or ring.key_length(nodes.count())
    starts, masks = zip(*ring.keys(key_length))
    length = max(key_length, 2 * ring.n_segments // 3)
    prefixes = np.array(
        [[*accumulate(ring.chain(start, length))] for start in starts], np.uint64
    )
    budgets = np.array([ring.budget(n) for n in range(1, length + 1)])

    def find_matching_pairs(
        batch: pa.RecordBatch, group: np.ndarray
    ) -> Iterator[Pairs]:
        fingerprints = unsigned_fingerprints(batch)
        chains = prefixes[batch["mask"].to_numpy()]
        for left, right in tile_pairs(
            batch, group, int(budgets[-1]), chains[:, -1].copy()
        ):
            diff_bits = fingerprints[left] ^ fingerprints[right]
            prefix_distances = np.bitwise_count(diff_bits[:, None] & chains[left])
            candidates = np.flatnonzero((prefix_distances <= budgets).all(axis=1))
            matches = candidates[
                np.bitwise_count(diff_bits[candidates]) <= max_distance
            ]
            yield left[matches], right[matches]

    return map_tiles(
        assign_tiles(nodes, masks, tile_rows),
        lambda batch: spanning_edges(
            batch["node"], partial(find_matching_pairs, batch)
        ),
        edge_schema(nodes),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one (doc_id, fingerprint, component_id) row for each row of `docs`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, and is null only if all its ids
    are null. Null texts and texts without words share fingerprint 0, so they are grouped together.
    Every shingle contributes to the fingerprint, regardless of text length.
    """
    nodes = _store_fingerprints(docs, shingle_words)
    bounds = sample_range_bounds(nodes, ["fingerprint", "node"])
    joined = salted_join(
        nodes, _component_roots(nodes, max_distance), ["fingerprint"], bounds
    )
    component_id = when(col("root.doc") < MAX_ID, col("root.doc")).otherwise(
        col("doc_id")
    )
    return joined.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per group in `near_duplicate_groups`.

    If that document has multiple rows, ties are broken by the remaining columns.
    """
    doc_col, variant_col, row_num_col = map(
        partial(unused_name, docs), ["doc", "variant", "place"]
    )
    roots = _component_roots(_store_fingerprints(docs, shingle_words), max_distance)
    root_keys = roots.filter("is_root").select("root.*").toDF(doc_col, variant_col)
    key = document_key(docs)
    tiebreaker = struct(*map(quoted, docs.drop("text").columns))
    # The window is partitioned by the join keys, so the texts are shuffled only once.
    dedup_window = Window.partitionBy(doc_col, variant_col).orderBy(to_json(tiebreaker))
    return (
        docs.withColumns({doc_col: key["doc"], variant_col: key["variant"]})
        .join(root_keys, [doc_col, variant_col], "left_semi")
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .drop(doc_col, variant_col, row_num_col)
    )


def _store_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    nodes = docs.select(
        "doc_id",
        document_key(docs).alias("node"),
        fingerprint(docs["text"], shingle_words).alias("fingerprint"),
    )
    return store(nodes, "fingerprints")


def _component_roots(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to the smallest document key in its connected component."""
    min_nodes = nodes.groupBy("fingerprint").agg(F.min("node").alias("node"))
    distinct_df = store(min_nodes, "distinct-fingerprints")
    components = connected_components(near_duplicate_edges(distinct_df, max_distance))
    return distinct_df.join(components, "node", "left").select(
        "fingerprint",
        coalesce("root", "node").alias("root"),
        isnull("root").alias("is_root"),
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
