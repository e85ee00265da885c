"""Check that splitting skewed groups across tasks does not change results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from furrowcast.operators import series
from furrowcast.operators.ranking import Ranking, first_rows, latest_rows
from furrowcast.operators.skew import (
    many_to_many_join,
    salted_join,
    sample_range_bounds,
)
from furrowcast.sources.tables import create_local_df
from tests.support import assert_same_table, nth_day, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tiny_blocks")

SORT_KEY = ["field", "date", "id"]


@pytest.fixture(scope="module")
def entries(spark):
    """Return many short series and two long ones, one with a null key and skewed to one date."""
    rng = np.random.default_rng(3)
    fields = ["north"] * 150 + [None] * 150 + [f"plot {n % 30}" for n in range(90)]
    rows = [
        (
            field,
            nth_day(5 if field is None and rng.random() < 0.8 else rng.integers(40)),
            int(row_id),
            None if rng.random() < 0.3 else float(rng.integers(100)),
        )
        for field, row_id in zip(fields, rng.permutation(10_000))
    ]
    return create_local_df(
        spark, rows, "field string, date date, id long, amount double"
    )


def test_range_blocks_are_ordered_and_bounded_in_size(entries):
    bounds = sample_range_bounds(entries, SORT_KEY)
    blocks = [
        row[-1]
        for row in collect_sorted_rows(entries.select(*SORT_KEY, bounds.block()))
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < 8 * bounds.block_rows


def test_positions_match_global_sort(entries):
    ranked_df = Ranking.by_columns(entries.repartition(3), SORT_KEY).with_position()
    assert [
        row[-1] for row in collect_sorted_rows(ranked_df, *SORT_KEY, "position")
    ] == list(range(390))


def test_parts_have_exact_sizes_even_if_empty(entries):
    parts = Ranking.by_columns(entries, SORT_KEY).with_part(
        lambda n: [0, 100, 100, n - 1, n, 500]
    )
    assert [row[-1] for row in collect_sorted_rows(parts, *SORT_KEY, "part")] == [
        1
    ] * 100 + [3] * 289 + [4]


@pytest.mark.parametrize("count", [0, 17, 1000])
def test_first_rows(entries, count):
    assert (
        collect_sorted_rows(first_rows(entries, ["id"], count), "id")
        == collect_sorted_rows(entries, "id")[:count]
    )


def test_latest_rows_preserves_nulls(spark):
    df = create_local_df(
        spark,
        [("a", 1, 5.0), ("a", 2, None), (None, 1, 2.0)],
        "k string, t int, v double",
    )
    assert collect_sorted_rows(latest_rows(df, ["k"], ["t"])) == [
        (None, 1, 2.0),
        ("a", 2, None),
    ]


def test_chunked_series_features_match_unchunked(spark, entries):
    is_rare_event = col("amount") > 95
    features = {
        "mean": series.rolling_mean("amount", 5),
        "total": series.rolling_sum("amount", 12),
        "previous": series.previous_or_zero("amount"),
        "since": series.rows_since(is_rare_event),
        "since_or_null": series.rows_since(is_rare_event, null_before_first=True),
        "since_earlier": series.rows_since(is_rare_event, include_current=False),
        "known": series.running_count(col("amount").isNotNull()),
        "record": series.prior_max(col("amount")),
    }
    bounds = sample_range_bounds(entries, SORT_KEY)
    assert {(None,), ("north",)} <= {
        key for key, _ in bounds.hot_keys(spark, ["field"]).collect()
    }
    chunked_df = series.add_series_features(
        entries, ["field"], ["date", "id"], features, bounds
    )
    unchunked_df = series.add_series_features(
        entries, ["field"], ["date", "id"], features
    )
    assert_same_table(chunked_df, unchunked_df, ["id"])


def test_salted_join_on_hot_key_matches_regular_join(spark, entries):
    rain_df = create_local_df(
        spark, [(nth_day(n), n / 10) for n in range(30)], "date date, rain double"
    )
    bounds = sample_range_bounds(entries, ["date", "id"])
    assert dict(bounds.hot_keys(spark, ["date"]).collect())[(nth_day(5),)] > 5
    assert_same_table(
        salted_join(entries, rain_df, ["date"], bounds),
        entries.join(rain_df, "date"),
        ["id"],
    )


def make_repeated_keys_df(spark, id_col, key_counts):
    rows = [(key, i) for key, count in key_counts.items() for i in range(count)]
    return create_local_df(spark, rows, f"key string, {id_col} long")


def test_many_to_many_join_emits_each_pair_once_and_distributes_hot_keys(spark):
    left = make_repeated_keys_df(
        spark, "a", {"square": 40, "tall": 90, "flat": 1, "few": 2, None: 9}
    )
    right = make_repeated_keys_df(
        spark, "b", {"square": 30, "tall": 1, "flat": 70, "few": 3, None: 9}
    )
    joined_df = many_to_many_join(left, right, ["key"], "a", "b")
    assert_same_table(joined_df, left.join(right, "key"), ["key", "a", "b"])

    key_partitions = collect_sorted_rows(joined_df.select("key", spark_partition_id()))
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == "square"
    )
    assert max(rows_per_partition.values()) < 40 * 30 / 2


def test_many_to_many_join_is_empty_without_matching_keys(spark):
    left = make_repeated_keys_df(spark, "a", {"north": 20})
    right = make_repeated_keys_df(spark, "b", {})
    assert many_to_many_join(left, right, ["key"], "a", "b").collect() == []
