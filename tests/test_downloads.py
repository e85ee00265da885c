"""Tests for image downloads, using fake hosts with no network access."""

import hashlib
import http.client
import io
import urllib.error
import urllib.request
import uuid
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from furrowcast.jobs.downloads import download_images, export_downloads, read_store
from furrowcast.jobs.observation_dataset import (
    build_from_observations,
    prepare_downloads,
)
from furrowcast.sources.inputs import read_observations
from furrowcast.sources.transport import HttpTransport, http_get
from tests.pictures import noise, png
from tests.support import collect_sorted_rows

OBSERVATIONS_CSV = """\
description,id,image_url
"no link,
on two lines",1,
,2,https://photos.example/flaky.png
,3,https://photos.example/shared.png
"a ""second"" try",2,https://photos.example/spare.png
,2,https://photos.example/shared.png
,4,https://photos.example/shared.png
,3,https://photos.example/unneeded.png
,5,https://photos.example/flaky.png
,6,https://photos.example/gone
"""


def make_fake_transport(log_dir, flaky_is_down):
    """Return a fake transport that logs each request to a separate file in `log_dir`."""
    log_dir.mkdir()

    def fake_get(url, timeout_s):
        name = url.rsplit("/", 1)[1]
        (log_dir / uuid.uuid4().hex).write_text(f"{name} {timeout_s}")
        if name == "flaky.png" and flaky_is_down:
            raise TimeoutError("timed out")
        return (404, b"") if name == "gone" else (200, name.encode())

    return HttpTransport(tasks=2, get=fake_get)


def read_request_log(log_dir):
    return sorted(file.read_text() for file in log_dir.iterdir())


def collect_statuses(report_df):
    return [status for _, status in collect_sorted_rows(report_df, "line_no", "status")]


@pytest.fixture
def observations(spark, tmp_path):
    (tmp_path / "list.csv").write_text(OBSERVATIONS_CSV)
    return read_observations(spark, str(tmp_path / "list.csv"))


def test_resumed_run_requests_only_missing_files(spark, observations, tmp_path):
    store_dir = str(tmp_path / "store")
    initial_report_df = download_images(
        observations,
        store_dir,
        3,
        make_fake_transport(tmp_path / "first", flaky_is_down=True),
    )
    resumed_report_df = download_images(
        observations,
        store_dir,
        None,
        make_fake_transport(tmp_path / "second", flaky_is_down=False),
    )

    assert collect_statuses(initial_report_df) == ["failed", "saved", "saved"]
    assert collect_statuses(resumed_report_df) == [
        *["skipped"] * 4,
        "saved",
        "skipped",
        "saved",
        "failed",
    ]
    assert read_request_log(tmp_path / "second") == [
        "flaky.png 30",
        "gone 30",
        "shared.png 30",
    ]
    failures = collect_sorted_rows(
        spark.read.parquet(f"{store_dir}/failures"), "id", "http_status", "error"
    )
    assert failures == [("2", None, "TimeoutError: timed out"), ("6", 404, None)]

    export_downloads(spark, store_dir, str(tmp_path / "files"))
    assert {file.name: file.read_text() for file in (tmp_path / "files").iterdir()} == {
        "2.png": "spare.png",
        "3.png": "shared.png",
        "4.png": "shared.png",
        "5.png": "flaky.png",
    }


def test_deduplicates_urls_and_skips_unneeded_fallbacks(spark, observations, tmp_path):
    transport = make_fake_transport(tmp_path / "log", flaky_is_down=True)
    report_df = download_images(
        observations, str(tmp_path / "store"), transport=transport
    )
    assert collect_statuses(report_df) == [
        "failed",
        "saved",
        "saved",
        "skipped",
        "saved",
        "skipped",
        "failed",
        "failed",
    ]
    assert read_request_log(tmp_path / "log") == [
        "flaky.png 30",
        "gone 30",
        "shared.png 30",
        "spare.png 30",
    ]
    assert collect_sorted_rows(report_df.filter("id = 4"), "size_bytes", "sha256") == [
        (10, hashlib.sha256(b"shared.png").hexdigest())
    ]


def test_batched_commits_request_each_url_once(
    spark, observations, tmp_path, tiny_blocks
):
    store_dir = str(tmp_path / "store")
    transport = make_fake_transport(tmp_path / "log", flaky_is_down=True)
    download_images(
        observations, store_dir, transport=replace(transport, requests_per_commit=2)
    )
    stored_rows = collect_sorted_rows(read_store(spark, store_dir), "id", "content")
    assert stored_rows == [
        ("2", b"spare.png"),
        ("3", b"shared.png"),
        ("4", b"shared.png"),
    ]
    assert (
        len(read_request_log(tmp_path / "log"))
        == len(set(read_request_log(tmp_path / "log")))
        == 4
    )


def test_transport_limits_tasks_per_host(spark):
    urls_df = spark.range(200).selectExpr(
        "format_string('http://host%d.example/%d', id % 5, id) AS url"
    )
    transport = HttpTransport(
        12, get=lambda *_: (TaskContext.get().partitionId(), b""), tasks_per_host=2
    )
    host_task_pairs = {
        (url.split("/")[2], task)
        for url, task in collect_sorted_rows(
            transport(urls_df, 1), "url", "http_status"
        )
    }
    assert len(host_task_pairs) == 10 and len({task for _, task in host_task_pairs}) > 2


def test_builds_dataset_from_observations_with_string_ids(spark, tmp_path):
    photo = png(noise(5, 7))
    output_dir = str(tmp_path / "out")
    transport = HttpTransport(
        2, get=lambda url, _: (200, b"<html>" if "bad" in url else photo)
    )
    csv_rows_by_class = {"rye": "a-1,/x.PNG\na-1,/y.PNG\n007,/bad.png", "oat": "a-1,/z"}
    csv_paths = {name: str(tmp_path / f"{name}.csv") for name in csv_rows_by_class}
    for name, text in csv_rows_by_class.items():
        (tmp_path / f"{name}.csv").write_text(f"id,image_url\n{text}\n")
    manifest_df = build_from_observations(spark, csv_paths, output_dir, transport)
    assert collect_sorted_rows(
        manifest_df, "source_path", "observation_id", "image_url", "original_width"
    ) == [
        ("oat/a-1.jpg", "a-1", "/z", 7),
        ("rye/a-1.PNG", "a-1", "/x.PNG", 7),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/unreadable_files"), "path"
    ) == [("rye/007.png",)]
    with pytest.raises(FileNotFoundError, match="wheat"):
        prepare_downloads(spark, ["rye", "wheat"], output_dir, overwrite=True)


def test_rejects_csv_without_image_url_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text("id,url\n")
    with pytest.raises(ValueError, match="lacks .* image_url"):
        read_observations(spark, str(tmp_path / "list.csv"))


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a helper that stubs `urlopen` with raw response bytes and returns its URL log."""

    def patch_urlopen(raw_response):
        requested_urls = []

        def fake_urlopen(url, timeout):
            requested_urls.append(url)
            response = http.client.HTTPResponse(
                SimpleNamespace(makefile=lambda _: io.BytesIO(raw_response))
            )
            response.begin()
            if response.status >= 400:
                raise urllib.error.HTTPError(
                    url, response.status, "", response.headers, response
                )
            return response

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requested_urls

    return patch_urlopen


def test_http_get_percent_encodes_urls_and_returns_error_statuses(answer_with):
    requested_urls = answer_with(b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi")
    assert http_get("https://photos.example/a b%20ñ.png?x=1", 30) == (200, b"hi")
    assert requested_urls == ["https://photos.example/a%20b%20%C3%B1.png?x=1"]
    answer_with(b"HTTP/1.1 403 Forbidden\r\n\r\nno")
    assert http_get("https://photos.example/a.png", 30) == (403, b"")


def test_http_get_raises_on_truncated_response_timeout_and_file_url(answer_with):
    answer_with(b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nhi")
    with pytest.raises(ConnectionError):
        http_get("https://photos.example/a.png", 30)
    with pytest.raises(TimeoutError):
        http_get("https://photos.example/a.png", 0)
    with pytest.raises(ValueError, match="only http"):
        http_get("file:///notes.txt", 30)


@pytest.mark.parametrize("header", [b"Content-Length: 5\r\n", b""])
def test_http_get_rejects_oversized_response_instead_of_truncating(answer_with, header):
    answer_with(b"HTTP/1.1 200 OK\r\n" + header + b"\r\nphoto")
    assert http_get("https://photos.example/a.png", 30, max_bytes=5) == (200, b"photo")
    with pytest.raises(ValueError, match="more than 4 bytes"):
        http_get("https://photos.example/a.png", 30, max_bytes=4)
