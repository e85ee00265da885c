"""Tests that splits and folds have exact sizes and are independent of partitioning and row order."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from furrowcast.learning.scaling import Scaling
from furrowcast.operators import splits
from furrowcast.sources.tables import create_local_df
from tests.support import collect_sorted_rows


def sizes(assignments):
    return Counter(split for _, split in assignments)


@pytest.mark.parametrize(
    ("total", "expected"),
    [(1, {"test": 1}), (103, {"test": 26, "train": 61, "val": 16})],
)
def test_holdout_sizes_are_exact_regardless_of_partitioning(spark, total, expected):
    df = spark.range(total)
    reordered_df = df.repartition(3).sortWithinPartitions(desc("id"))
    assignments = collect_sorted_rows(
        splits.holdout_split(df, ["id"], validation_fraction=0.2)
    )
    assert sizes(assignments) == expected
    assert (
        collect_sorted_rows(
            splits.holdout_split(reordered_df, ["id"], validation_fraction=0.2)
        )
        == assignments
    )


def test_holdout_split_handles_empty_input(spark):
    assert collect_sorted_rows(splits.holdout_split(spark.range(0), ["id"])) == []


def test_stable_split_preserves_assignments_as_data_grows(spark):
    small = collect_sorted_rows(splits.stable_holdout_split(spark.range(500), ["id"]))
    large = collect_sorted_rows(splits.stable_holdout_split(spark.range(4000), ["id"]))
    assert large[:500] == small
    assert sizes(large)["test"] == pytest.approx(1000, abs=100)


def test_chronological_split_holds_out_latest_rows(spark, tiny_blocks):
    assignments = collect_sorted_rows(
        splits.chronological_split(spark.range(50), ["id"])
    )
    assert [split for _, split in assignments] == ["train"] * 37 + ["test"] * 13


def test_remainder_rows_are_assigned_to_first_folds(spark, tiny_blocks):
    shuffled = collect_sorted_rows(splits.shuffled_folds(spark.range(52), ["id"]))
    consecutive = [
        fold
        for _, fold in collect_sorted_rows(
            splits.consecutive_folds(spark.range(52), ["id"])
        )
    ]
    assert (
        sizes(shuffled) == Counter(consecutive) == {0: 11, 1: 11, 2: 10, 3: 10, 4: 10}
    )
    assert consecutive == sorted(consecutive) != [fold for _, fold in shuffled]


@pytest.mark.parametrize("folds", [1, 5])
def test_rejects_invalid_fold_counts(spark, folds):
    with pytest.raises(ValueError, match="fold count"):
        splits.shuffled_folds(spark.range(4), ["id"], folds)


def test_scaling_uses_population_stddev_and_only_centers_constant_columns(spark):
    df = create_local_df(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1), (4, 2.1)], "a int, b double"
    )
    scaled_df = Scaling.fit(df.filter("a < 4"), ["a", "b"]).transform(df)
    a, b = zip(*collect_sorted_rows(scaled_df, "a_z", "b_z"))
    assert a == pytest.approx((-1.2247, 0, 1.2247, 2.4495), abs=1e-4)
    assert b == (0, 0, 0, 2)
