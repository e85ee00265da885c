"""Tests for request quotas and retry limits on rejected requests, run offline with mock hosts."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from furrowcast.jobs.downloads import download_images, summarise_failed_links
from furrowcast.jobs.weather import failed_requests, fetch_weather
from furrowcast.operators.request_budget import RequestBudget
from furrowcast.sources.tables import create_local_df
from furrowcast.sources.transport import HttpTransport
from tests.hosts import logging_host, observations, count_logged_requests
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("quota", "max_refusals"), [(0, None), (70, 2), (500, 1), (None, 1)]
)
def test_budget_matches_reference_priority_queue(
    spark, tiny_blocks, quota, max_refusals
):
    rng = random.Random(3)
    failures = [
        (rng.randrange(120), rng.choice([None, 400, 404, 429, 503])) for _ in range(200)
    ]
    n_failures = Counter(key for key, _ in failures)
    n_refusals = Counter(key for key, status in failures if status in (400, 404))
    queue = sorted(range(100), key=lambda key: (n_failures[key], key))
    queue = [
        key for key in queue if max_refusals is None or n_refusals[key] < max_refusals
    ]
    expected = dict.fromkeys(range(100), "given_up") | dict.fromkeys(queue, "deferred")

    history_df = create_local_df(spark, failures, "id long, http_status int")
    planned_df = RequestBudget(quota, max_refusals).applied(
        spark.range(100), history_df, ["id"]
    )
    assert dict(collect_sorted_rows(planned_df)) == expected | dict.fromkeys(
        queue[:quota]
    )


def test_quota_limited_runs_request_all_sites_before_retrying_failures(spark, tmp_path):
    sites = spark.range(5).selectExpr(
        "id AS site_id",
        "double(id) AS latitude",
        "0D AS longitude",
        "'UTC' AS timezone",
        "DATE '2024-07-01' AS start_date",
        "DATE '2024-07-02' AS end_date",
    )

    def fake_get(url, timeout_s):
        return {"0": 400, "1": 429}.get(url.split("latitude=")[1][0], 200), b"{}"

    def fetch_statuses(sites_df):
        transport = HttpTransport(1, get=fake_get)
        budget = RequestBudget(2, max_refusals=1)
        report = fetch_weather(sites_df, str(tmp_path), transport, budget=budget)
        return " ".join(
            status for _, status in collect_sorted_rows(report, "site_id", "status")
        )

    assert fetch_statuses(sites) == "http_error http_error deferred deferred deferred"
    assert fetch_statuses(sites) == "given_up deferred fetched fetched deferred"
    assert fetch_statuses(sites) == "given_up http_error fetched fetched fetched"
    corrected_sites = sites.withColumn("latitude", col("latitude") + 2)
    assert fetch_statuses(corrected_sites) == "fetched fetched fetched fetched fetched"
    failures = failed_requests(spark, str(tmp_path))
    assert collect_sorted_rows(failures, "site_id", "http_status") == [
        (0, 400),
        (1, 429),
        (1, 429),
    ]


def test_url_fails_without_request_after_max_refusals(spark, tmp_path, tiny_blocks):
    output = str(tmp_path / "out")
    log_path = tmp_path / "log"
    transport = HttpTransport(1, get=logging_host(log_path))
    pairs = [(n, "gone") for n in range(40)]
    for run_name, extra_pairs in [
        ("first", []),
        ("second", []),
        ("third", [(0, "spare"), (50, "gone too")]),
    ]:
        observations_df = observations(spark, pairs + extra_pairs)
        report = download_images(
            observations_df, output, None, transport, run_name, max_refusals=2
        )

    request_counts = {
        url.rsplit("/", 1)[1]: count
        for url, count in count_logged_requests(log_path).items()
    }
    assert request_counts == {"gone.png": 2, "spare.png": 1, "gone too.png": 1}
    assert Counter(collect_sorted_rows(report, "status")) == {
        ("failed",): 41,
        ("saved",): 1,
    }
    failures = collect_sorted_rows(
        spark.read.parquet(f"{output}/failures/run=third"), "http_status", "error"
    )
    assert Counter(failures) == {
        (None, "given up after 2 refusal(s)"): 40,
        (404, None): 1,
    }
    assert collect_sorted_rows(
        summarise_failed_links(spark, output), "n_failures", "n_refusals"
    ) == [(1, 1), (2, 2)]


def test_rejects_invalid_budgets():
    with pytest.raises(ValueError, match="negative"):
        RequestBudget(max_requests=-1)
    with pytest.raises(ValueError, match="first refusal"):
        RequestBudget(max_refusals=0)
