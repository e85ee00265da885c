"""Tests for gridded weather, using a fake API that returns the requested latitude as every value."""

import uuid
from datetime import date, timedelta
from urllib.parse import parse_qsl, urlsplit

import pytest

from furrowcast.jobs.grid_weather import fetch_grid_weather
from furrowcast.operators.request_budget import RequestBudget
from furrowcast.operators.weather_grid import CELL, WeatherGrid
from furrowcast.sources.tables import create_local_df
from furrowcast.sources.transport import HttpTransport
from tests.hosts import count_logged_requests
from tests.support import NAN, collect_sorted_rows, make_weather_body

SITE_SCHEMA = """
    site_id long, latitude double, longitude double, timezone string, start_date date, end_date date
"""


def july_date(day_number: int) -> date:
    """Return the given day of July 2024. Values outside 1 to 31 roll over into other months."""
    return date(2024, 6, 30) + timedelta(day_number)


def site(site_id, latitude, start_day, end_day, timezone="UTC"):
    return site_id, latitude, -119.0, timezone, july_date(start_day), july_date(end_day)


def make_fake_weather_service(log_dir):
    """Return a transport backed by a fake weather API that logs each request.

    Responses cover the same summer dates regardless of the requested range. The response body
    is truncated for latitude 10.
    """
    log_dir.mkdir()
    body_template = make_weather_body(
        [str(july_date(day)) for day in range(-10, 45)], value=12345.5
    )

    def fake_get(url, timeout_s):
        query = dict(parse_qsl(urlsplit(url).query))
        log_entry = " ".join(
            query[name] for name in ("latitude", "start_date", "end_date")
        )
        (log_dir / uuid.uuid4().hex).write_text(log_entry)
        body = body_template.replace("12345.5", query["latitude"]).encode()
        return 200, body[:-1] if query["latitude"] == "10.0" else body

    return HttpTransport(2, get=fake_get)


def test_groups_sites_by_nearest_cell_centre_and_timezone(spark):
    latitudes = [46.46, 46.54, 46.56, -0.04, 0.04, 90.0, 90.01, NAN, None]
    rows = [site(n, latitude, 1, 2) for n, latitude in enumerate(latitudes)]
    rows += [rows[0], site(9, 46.5, 1, 2, None), site(10, 46.5, 2, 1)]
    grid = WeatherGrid()
    requests_df = grid.requests(grid.placed(create_local_df(spark, rows, SITE_SCHEMA)))
    assert collect_sorted_rows(requests_df, *CELL, "n_sites") == [
        (0.0, -119.0, "UTC", 2),
        (46.5, -119.0, "America/Los_Angeles", 1),
        (46.5, -119.0, "UTC", 2),
        (46.6, -119.0, "UTC", 1),
        (90.0, -119.0, "UTC", 1),
    ]


@pytest.mark.parametrize(
    ("period", "n_requests"), [("month", 28), ("quarter", 10), ("year", 3)]
)
def test_periods_cover_date_range_without_gaps_or_overlaps(spark, period, n_requests):
    grid = WeatherGrid(period=period)
    requests_df = grid.requests(
        grid.placed(create_local_df(spark, [site(1, 5.0, -400, 400)], SITE_SCHEMA))
    )
    starts, ends = zip(*collect_sorted_rows(requests_df, "start_date", "end_date"))
    assert (len(starts), starts[0], ends[-1]) == (
        n_requests,
        july_date(-400),
        july_date(400),
    )
    assert [end + timedelta(1) for end in ends[:-1]] == [
        day.replace(day=1) for day in starts[1:]
    ]


def test_fetches_shared_cell_once_per_month_and_refetches_only_extended_ranges(
    spark, tmp_path, tiny_blocks
):
    same_cell_sites = [site(n, 46.5 + n / 1000, -1, 1 + n % 2) for n in range(40)]
    rows = [
        *same_cell_sites,
        same_cell_sites[0],
        site(50, 10.0, 1, 3),
        site(51, 99.0, 1, 3),
    ]
    output_dir = str(tmp_path / "out")
    transport = make_fake_weather_service(tmp_path / "log")
    sites_df = create_local_df(spark, rows, SITE_SCHEMA)
    daily_df, coverage_df = fetch_grid_weather(
        sites_df, output_dir, transport=transport
    )
    expected = [
        (n, july_date(day), 46.5) for n in range(40) for day in range(-1, 2 + n % 2)
    ]
    assert collect_sorted_rows(daily_df, "site_id", "date", "max_temp_f") == expected
    assert collect_sorted_rows(coverage_df)[-3:] == [
        (39, 4, 4, "complete"),
        (50, 3, 0, "missing"),
        (51, 0, 0, "invalid_site"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/incomplete_sites"), "site_id"
    ) == [(50,), (51,)]

    # The request budget covers the rest of July, but not August.
    extended_sites_df = create_local_df(
        spark, [*rows, site(60, 46.46, 0, 33)], SITE_SCHEMA
    )
    second_run = fetch_grid_weather(
        extended_sites_df, output_dir, transport=transport, budget=RequestBudget(1)
    )
    assert collect_sorted_rows(second_run.coverage)[-1] == (60, 34, 32, "partial")
    assert (
        collect_sorted_rows(
            second_run.days.filter("site_id < 60"), "site_id", "date", "max_temp_f"
        )
        == expected
    )
    assert count_logged_requests(tmp_path / "log") == {
        "10.0 2024-07-01 2024-07-03": 1,
        "46.5 2024-06-29 2024-06-30": 1,
        "46.5 2024-07-01 2024-07-02": 1,
        "46.5 2024-07-01 2024-07-31": 1,
    }


def test_rejects_overlapping_site_date_ranges_before_sending_requests(spark, tmp_path):
    sites_df = create_local_df(
        spark, [site(1, 5.0, 1, 9), site(1, 6.0, 9, 10)], SITE_SCHEMA
    )
    with pytest.raises(ValueError, match="Site 1 is listed twice for 2024-07-09"):
        fetch_grid_weather(
            sites_df,
            str(tmp_path / "out"),
            transport=make_fake_weather_service(tmp_path / "log"),
        )
    assert not count_logged_requests(tmp_path / "log")


def test_empty_input_returns_empty_results(spark, tmp_path):
    sites_df = create_local_df(spark, [], SITE_SCHEMA)
    transport = make_fake_weather_service(tmp_path / "log")
    daily_df, coverage_df = fetch_grid_weather(
        sites_df, str(tmp_path / "out"), transport=transport
    )
    assert daily_df.isEmpty() and coverage_df.isEmpty()


@pytest.mark.parametrize("setting", [{"cells_per_degree": 0}, {"period": "week"}])
def test_rejects_invalid_grid_settings(setting):
    with pytest.raises(ValueError):
        WeatherGrid(**setting)
