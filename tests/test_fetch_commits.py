"""Tests for batching fetch requests into commits, using fake hosts with no network access."""

import random
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pytest

from furrowcast.jobs.downloads import download_images, estimate_host_loads, read_store
from furrowcast.jobs.weather import fetch_weather
from furrowcast.sources.scratch import slice_id
from furrowcast.sources.transport import HttpTransport
from tests.hosts import logging_host, observations, count_logged_requests
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("cores", [2, 64, 1000, 50_000])
def test_each_commit_respects_per_task_request_limit_at_any_core_count(spark, cores):
    requests_df = spark.range(200_000).selectExpr(
        "format_string('https://host%d.example/%d', if(id % 3 = 0, id % 500, 0), id) AS url"
    )
    transport = HttpTransport(cores, requests_per_task=1000)
    n_commits = transport.commits_needed(requests_df)
    request_counts_df = requests_df.groupBy(
        transport.task_of(requests_df), slice_id(["url"], n_commits)
    ).count()
    assert 800 < request_counts_df.groupBy().max("count").first()[0] <= 1000


def test_commits_needed_sums_host_loads_per_task_and_is_at_least_one(spark):
    requests_df = spark.range(3000).selectExpr(
        "format_string('http://h%d.example/', id) AS url"
    )
    assert HttpTransport(3, requests_per_task=100).commits_needed(requests_df) >= 10
    assert HttpTransport(300, requests_per_task=100).commits_needed(requests_df) == 1
    assert HttpTransport(3).commits_needed(requests_df.limit(0)) == 1


def test_weather_fetch_repeats_at_most_one_batch_after_task_failure(spark, tmp_path):
    sites_df = spark.range(100).selectExpr(
        "id AS site_id",
        "id / 10 AS latitude",
        "0D AS longitude",
        "'UTC' AS timezone",
        "DATE '2024-07-01' AS start_date",
        "DATE '2024-07-02' AS end_date",
    )
    log_path = tmp_path / "log"
    output_dir = str(tmp_path / "out")
    transport = HttpTransport(
        16, get=logging_host(log_path), tasks_per_host=2, requests_per_task=20
    )
    with pytest.raises(Exception, match="the executor is lost"):
        fetch_weather(
            sites_df,
            output_dir,
            replace(transport, get=logging_host(log_path, fails_after=85)),
        )
    assert (
        collect_sorted_rows(fetch_weather(sites_df, output_dir, transport), "status")
        == [("fetched",)] * 100
    )
    assert (
        len(count_logged_requests(log_path)) == 100
        and count_logged_requests(log_path).total() <= 100 + 2 * 20
    )


def test_batched_downloads_match_sequential_loop_and_request_each_url_once(
    spark, tmp_path, tiny_blocks
):
    rng = random.Random(5)
    names = ["placeholder"] * 12 + [
        f"{kind}{n}" for kind in ("gone", "ok") for n in range(15)
    ]
    pairs = [
        (rng.choice([0, rng.randrange(50)]), rng.choice(names)) for _ in range(200)
    ]
    observations_df = observations(spark, pairs)
    expected = {}
    for line_no, id_, url in collect_sorted_rows(observations_df):
        if "gone" not in url:
            expected.setdefault(f"{id_}.png", (line_no, url.encode()))

    transport = HttpTransport(
        2, get=logging_host(tmp_path / "log"), requests_per_task=5
    )
    download_images(observations_df, str(tmp_path), transport=transport)
    stored_rows = collect_sorted_rows(
        read_store(spark, str(tmp_path)), "file_name", "line_no", "content"
    )
    assert stored_rows == sorted((name, *values) for name, values in expected.items())
    assert set(count_logged_requests(tmp_path / "log").values()) == {1}


def test_interrupted_run_preserves_committed_fallback_downloads(spark, tmp_path):
    observations_df = observations(
        spark, [(n, name) for n in range(12) for name in ("gone", f"spare{n}")]
    )
    log_path = tmp_path / "log"
    output_dir = str(tmp_path / "out")
    transport = HttpTransport(
        1, threads=1, get=logging_host(log_path), requests_per_task=5
    )
    with pytest.raises(Exception, match="the executor is lost"):
        download_images(
            observations_df,
            output_dir,
            transport=replace(transport, get=logging_host(log_path, 12)),
        )
    report_df = download_images(observations_df, output_dir, transport=transport)
    assert Counter(collect_sorted_rows(report_df, "status")) == {
        ("failed",): 12,
        ("saved",): 12,
    }
    assert (
        sum(n for url, n in count_logged_requests(log_path).items() if "spare" in url)
        < 12 + 5
    )


@dataclass
class MeteredTransport:
    """Transport wrapper that records Spark's cumulative file bytes read before each batch."""

    inner: HttpTransport
    readings: list[int]

    def commits_needed(self, requests):
        return self.inner.commits_needed(requests)

    def __call__(self, requests, timeout_s):
        fs_stats = (
            requests.sparkSession._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )
        self.readings.append(max(stats.getBytesRead() for stats in fs_stats))
        return self.inner(requests, timeout_s)


def test_each_batch_reads_only_its_own_responses(spark, tmp_path, request):
    # Hadoop does not count the bytes of vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("parquet.hadoop.vectored.io.enabled"))
    n_urls, n_bytes = 360, 50_000
    observations_df = observations(
        spark, [(n, f"shared{n % n_urls}") for n in range(3 * n_urls)]
    )
    fake_get = logging_host(tmp_path / "log", n_bytes=n_bytes)
    transport = MeteredTransport(
        HttpTransport(2, get=fake_get, requests_per_commit=n_urls // 6), []
    )
    download_images(observations_df, str(tmp_path), transport=transport)
    read_ratios = np.diff(transport.readings) / (n_urls // 6 * n_bytes)
    assert len(read_ratios) == 5 and 0.5 < read_ratios.min() and read_ratios.max() < 3


def test_host_load_estimate_counts_only_primary_urls_of_missing_files(spark, tmp_path):
    observations_df = observations(
        spark, [(1, "a"), (2, "b"), (2, "c"), (3, "b"), (4, "d"), (5, "e")]
    )
    transport = HttpTransport(
        2, get=logging_host(tmp_path / "log"), requests_per_task=1
    )
    download_images(observations_df, str(tmp_path), 1, transport)
    host_loads_df = estimate_host_loads(
        observations_df, str(tmp_path), transport=transport
    )
    assert collect_sorted_rows(host_loads_df) == [("photos.example", 3, 2, 2)]
    assert count_logged_requests(tmp_path / "log").total() == 1
