import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import monotonically_increasing_id

from furrowcast.llm import queries
from furrowcast.llm.components import connected_components
from furrowcast.llm.near_duplicates import (
    Pigeonring,
    near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from furrowcast.sources.tables import create_local_df, read_table
from tests.llm.corpus import (
    SORT_LAST,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    brute_force_components,
)
from tests.support import physical_plan

NODE_TYPE = "struct<id: long>"
ORIGINAL_TEXT = generate_text("original", 400)
ROWS = [
    *[
        (doc_id, replace_random_words(ORIGINAL_TEXT, doc_id, doc_id % 5))
        for doc_id in range(1, 60)
    ],
    *[(doc_id, generate_text(doc_id, 40)) for doc_id in range(100, 120)],
    (200, "THREE Short\twords"),
    (201, " three short words\n"),
    (202, "Écart"),
    (203, "écart"),
    *edge_case_rows(),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[pos : pos + 4] for pos in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_groups(rows):
    nodes = [
        (SORT_LAST if doc_id is None else doc_id, reference_simhash(text))
        for doc_id, text in rows
    ]
    roots = brute_force_components(nodes, lambda a, b: (a[1] ^ b[1]).bit_count() <= 4)
    group_rows = [
        (doc_id, fingerprint, roots[doc_id, fingerprint][0])
        for doc_id, fingerprint in nodes
    ]
    return Counter(
        tuple(None if value == SORT_LAST else value for value in row)
        for row in group_rows
    )


def collect_component_roots(edges_df, **options):
    return {
        row.node.id: row.root.id
        for row in connected_components(edges_df, **options).collect()
    }


@settings(deadline=None)
@given(
    st.integers(0, 5).flatmap(
        lambda d: st.tuples(st.just(d), st.integers(1, 2 * d + 1))
    ),
    st.data(),
)
def test_similar_fingerprints_share_key_with_prefix_viable_chain(sizes, data):
    max_distance, key_length = sizes
    ring = Pigeonring(max_distance)
    flip_mask = sum(
        1 << bit
        for bit in data.draw(st.sets(st.integers(0, 63), max_size=max_distance))
    )

    def is_prefix_viable(start):
        lengths = range(1, ring.n_segments + 1)
        return all(
            (flip_mask & sum(ring.chain(start, n))).bit_count() <= ring.budget(n)
            for n in lengths
        )

    assert any(
        not flip_mask & mask and is_prefix_viable(start)
        for start, mask in ring.keys(key_length)
    )


def test_key_length_grows_with_corpus_size():
    ring = Pigeonring(4)
    lengths = [ring.key_length(n) for n in (10**6, 10**9, 10**11)]
    assert [len(ring.keys(length)) for length in lengths] == [9, 18, 45]


@pytest.mark.parametrize(("key_length", "tile_rows"), [(1, 8192), (2, 16), (6, 40)])
def test_edges_yield_same_components_as_pairwise_hamming_comparison(
    spark, key_length, tile_rows
):
    rng = random.Random(key_length)
    centres = [rng.getrandbits(63) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 5)))
        for _ in range(300)
    )
    fingerprints = sorted({rng.choice(centres) ^ flip_mask for flip_mask in flip_masks})
    fingerprints_df = create_local_df(
        spark,
        [(fingerprint, (fingerprint,)) for fingerprint in fingerprints],
        f"fingerprint long, node {NODE_TYPE}",
    )
    expected = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    actual = collect_component_roots(
        near_duplicate_edges(fingerprints_df, 4, key_length, tile_rows)
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_connected_components_on_long_chain_and_large_star(spark, tiny_blocks):
    chain = random.Random(1).sample(range(200), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *[(1050, leaf) for leaf in range(1000, 1100)],
        (7000, 7000),
    ]
    edges_df = create_local_df(
        spark,
        [((a,), (b,)) for a, b in pairs * 2],
        f"left {NODE_TYPE}, right {NODE_TYPE}",
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        actual = collect_component_roots(edges_df, links_at_once=30)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(1001, 1100), 1000
    )


def test_connected_components_on_random_graph_across_partitions(spark):
    rng = random.Random(2)
    pairs = {(rng.randrange(120), rng.randrange(120)) for _ in range(90)}
    edges_df = create_local_df(
        spark, [((a,), (b,)) for a, b in pairs], f"left {NODE_TYPE}, right {NODE_TYPE}"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = connected_components(edges_df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = brute_force_components(
        range(120), lambda a, b: (a, b) in pairs or (b, a) in pairs
    )
    assert sorted((row.node.id, row.root.id) for row in actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_groups_match_brute_force(spark, tiny_blocks):
    rows = ROWS + [(doc_id, ORIGINAL_TEXT) for doc_id in range(300, 350)]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ) == reference_groups(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS).withColumn("note", monotonically_increasing_id())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    roots = {root for _, _, root in reference_groups(ROWS)}
    # Two dissimilar texts share doc_id 9011, and each forms its own group.
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*roots, 9011]
    )


def test_deduplication_shuffles_text_once(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    deduplicated_df = drop_near_duplicates(docs_df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        post_join_plan = physical_plan(deduplicated_df).partition("SortMergeJoin")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in reference_groups(rows)
    )
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, data_dir).collect()))
        == expected
    )
