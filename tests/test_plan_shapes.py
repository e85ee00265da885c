"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from furrowcast.operators import photo_classes, photos, splits
from furrowcast.plans import irrigation_models, model_tables, weather
from furrowcast.plans.photos import raw_photos
from tests.support import physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", physical_plan(df)))


@pytest.mark.parametrize(
    ("query", "expected_shuffles"),
    [
        (model_tables.proxy_table, 2),
        (model_tables.smoothed_trend, 2),
        (model_tables.label_coverage, 2),
        (irrigation_models.regression_metrics, 2),
        (irrigation_models.score_scenarios, 2),
        (weather.daily_rollup, 2),
        (weather.weather_backfill_ranges, 2),
    ],
)
def test_tabular_queries_use_distributed_jvm_only_plans(
    spark, data_dir, query, expected_shuffles
):
    result = query(spark, data_dir)
    assert not re.search(
        "Python|InArrow|SinglePartition|Cartesian|NestedLoop", physical_plan(result)
    )
    assert count_shuffles(result) == expected_shuffles


def test_all_features_share_one_sort(spark, data_dir):
    assert physical_plan(model_tables.proxy_table(spark, data_dir)).count("Sort [") == 1


def test_unused_columns_are_pruned(spark, data_dir):
    plan = physical_plan(model_tables.noise_features(spark, data_dir))
    assert (
        "ReadSchema: struct<site_id:bigint,date:date,precip_in:double,et0_in:double>"
        in plan
    )
    assert "Window" not in plan


def test_filters_do_not_duplicate_json_parsing(spark, data_dir):
    assert (
        physical_plan(weather.unnest_weather_daily(spark, data_dir)).count("from_json(")
        <= 2
    )


def test_exact_holdout_split_does_not_shuffle(spark):
    assert count_shuffles(splits.holdout_split(spark.range(100), ["id"])) == 0


def test_stratified_split_does_not_shuffle_photo_content(spark, data_dir):
    images = photo_classes.class_images(raw_photos(spark, data_dir).listing)
    split = photo_classes.StratifiedSplit(images)
    assert "content" not in physical_plan(split.places())
    assert count_shuffles(photos.crop_resize(split.images())) == 0
