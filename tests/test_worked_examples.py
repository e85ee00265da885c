"""Tests on small synthetic datasets with hand-calculated expected results."""

from collections import Counter

import pytest

from furrowcast.columns import TARGET
from furrowcast.jobs.model_dataset import build_from_responses
from furrowcast.learning.evaluation import accuracy_grid, compare_with_logs
from furrowcast.learning.scoring import ACTUAL, PREDICTED
from furrowcast.operators import model_table, weather
from furrowcast.operators.photo_classes import cap_per_class
from furrowcast.sources.schemas import READING_SCHEMA
from furrowcast.sources.tables import create_local_df
from furrowcast.sources.weather_service import (
    parse_responses,
    unnest_daily,
    unnest_hourly,
)
from tests.support import (
    day,
    parse_timestamp,
    nth_day,
    make_records_df,
    make_responses_df,
    collect_sorted_rows,
    make_weather_body,
    make_weather_df,
)

DAYS = ["2024-07-02", "2024-07-01"]
HOURS = ["2024-07-01T23:00", "2024-07-02T00:00"]


@pytest.fixture(scope="module")
def days(spark):
    """Build weather for alternate days, each a degree warmer; only rows 2 and 3 need irrigation."""
    rows = [
        {
            "site_id": 1,
            "date": nth_day(2 * n),
            "max_temp_f": 60.0 + n,
            "et0_in": 0.7 * (0 < n < 3),
        }
        for n in range(9)
    ]
    return make_weather_df(spark, rows)


def test_smoothed_trend_averages_up_to_seven_rows(days):
    trend = collect_sorted_rows(
        model_table.smoothed_trend(model_table.proxy_model_table(days))
    )
    assert [row[3] for row in trend] == [60, 60.5, 61, 61.5, 62, 62.5, 63, 64, 65]
    assert [row[4] for row in trend[-3:]] == pytest.approx([0.2, 0.2, 0.1])


def test_days_since_prior_irrigation_excludes_current_day(days):
    model_df = model_table.with_prior_irrigation(model_table.proxy_model_table(days))
    rows = collect_sorted_rows(
        model_df, "date", "days_since_prior_irrigation", "prior_irrigation_date"
    )
    expected = [(1, None), (2, None), (1, nth_day(2)), (1, nth_day(4)), (2, nth_day(4))]
    assert [row[1:] for row in rows[:5]] == expected


def test_site_profile_reports_row_count_date_range_and_target_type(days):
    (profile,) = model_table.site_profiles(
        model_table.proxy_model_table(days)
    ).collect()
    assert (profile.n_rows, profile.date_min, profile.date_max) == (
        9,
        "2024-01-01",
        "2024-01-17",
    )
    assert profile.using_proxy_target and len(profile.feature_cols) == 17


def test_feed_means_are_left_joined_to_daily_weather(spark, days):
    times = ["2024-01-01T00:00", "2024-01-01T23:59", "2024-01-02T00:00"]
    readings = [
        {
            "reading_id": n,
            "site_id": 1,
            "local_time": parse_timestamp(time),
            "wind_speed_10m": 3.0 * n,
        }
        for n, time in enumerate(times)
    ]
    rollup_df = weather.daily_rollup(make_records_df(spark, readings, READING_SCHEMA))
    joined_rows = collect_sorted_rows(
        weather.with_feed_means(days, rollup_df), "date", "n_readings", "feed_wind_mph"
    )
    assert [row[1:] for row in joined_rows] == [(2, 1.5), *[(0, None)] * 8]


def test_arrays_are_unnested_by_position(spark):
    body = make_weather_body(
        DAYS, HOURS, precipitation_sum=[0.5, None], wind_speed_10m=[7, 8]
    )
    parsed_df = parse_responses(make_responses_df(spark, [{"body": body}]))
    second_date, first_date = map(day, DAYS)
    assert collect_sorted_rows(unnest_daily(parsed_df), "date", "precip_in") == [
        (first_date, None),
        (second_date, 0.5),
    ]
    hourly_rows = collect_sorted_rows(
        unnest_hourly(parsed_df), "position", "date", "wind_speed_10m"
    )
    assert hourly_rows == [(0, first_date, 7), (1, second_date, 8)]


def test_weather_is_rounded_before_computing_features(spark, tmp_path):
    arrays = {
        "et0_fao_evapotranspiration": [0.2004, 0.1004],
        "precipitation_sum": [0.0096, 0],
    }
    responses_df = make_responses_df(
        spark, [{"body": make_weather_body(DAYS, **arrays)}]
    )
    responses_df.write.parquet(str(tmp_path / "responses"))
    model_df = build_from_responses(
        spark, str(tmp_path / "responses"), str(tmp_path / "out")
    )
    # Without rounding, the second day would count as dry and have a target of 0.1908.
    assert collect_sorted_rows(model_df, TARGET, "days_since_rain") == [
        (0.1, 1),
        (0.19, 0),
    ]


@pytest.fixture(scope="module")
def residuals(spark):
    pairs = [(0.25, 0.5), (0.255, 0.51), (0.0, 0.125), (0.5, None)]
    rows = [(1, nth_day(n), *pair) for n, pair in enumerate(pairs)]
    return create_local_df(
        spark, rows, f"site_id long, date date, {ACTUAL} double, {PREDICTED} double"
    )


def test_accuracy_grid_bin_width_is_two_hundredths(residuals):
    low_bin, high_bin = collect_sorted_rows(accuracy_grid(residuals))
    assert low_bin == (0, 6, 1, 0, 0.125) and high_bin == pytest.approx(
        (12, 25, 2, 0.2525, 0.505)
    )


def test_compares_only_logged_amounts_with_predictions(spark, residuals):
    entries = [(0, 1.0), (0, 0.5), (1, None), (3, 9.0), (9, 9.0)]
    rows = [
        (n, 1, nth_day(day_offset), amount)
        for n, (day_offset, amount) in enumerate(entries)
    ]
    logs_df = create_local_df(
        spark, rows, f"log_id long, site_id long, date date, {TARGET} double"
    )
    assert collect_sorted_rows(compare_with_logs(residuals, logs_df)) == [
        (1, nth_day(0), 2, 0.75, 0.5, 0.25)
    ]


def test_cap_applies_to_each_class_independently(spark):
    rows = [(f"{name}/{n}.png", name) for n, name in enumerate("aaaaabb")]
    capped_df = cap_per_class(
        create_local_df(spark, rows, "path string, class_name string"), 3
    )
    assert Counter(collect_sorted_rows(capped_df, "class_name", "kept")) == {
        ("a", True): 3,
        ("a", False): 2,
        ("b", True): 2,
    }
