"""Tests for successful HTTP responses with invalid bodies. All hosts and files are synthetic."""

import struct
from collections import Counter

from pyspark.sql.functions import array

from furrowcast.functions.photo_files import detect_photo_fault, detect_photo_format
from furrowcast.jobs.download_folders import import_existing_files
from furrowcast.jobs.downloads import (
    download_images,
    summarise_failed_links,
    read_store,
    enable_photo_validation,
)
from furrowcast.jobs.image_dataset import audit_image_files
from furrowcast.jobs.weather import (
    ValidatingTransport,
    build_weather_table,
    failed_requests,
    fetch_weather,
)
from furrowcast.operators.photos import decode_photos
from furrowcast.operators.request_budget import RequestBudget
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.tables import read_table
from furrowcast.sources.transport import HttpTransport
from tests.hosts import logging_host, observations, count_logged_requests
from tests.pictures import bmp, noise, make_photo_source, png, write_files
from tests.support import (
    physical_plan,
    collect_sorted_rows,
    evaluate_expression,
    make_weather_body,
)

PNG = png(noise(9, 7))
BMP = bmp(noise(30, 30))
PAGE = b"<html>Please sign in</html>"
# These stubs have only the container structure, with no real image data.
JPEG = b"\xff\xd8\xff\xe0" + bytes(40) + b"\xff\xd9"
WEBP = b"RIFF" + struct.pack("<I", 304) + b"WEBP" + bytes(300)
BODY = make_weather_body(["2024-07-01"]).encode()


def make_fake_transport(log, bodies):
    """Build a transport that logs requests and returns the body of the first key in the URL."""
    log_request = logging_host(log)

    def get(url, timeout_s):
        status, _ = log_request(url, timeout_s)
        return status, next((body for key, body in bodies.items() if key in url), b"")

    return HttpTransport(2, get=get, requests_per_commit=3)


def count_requests_by_name(log) -> dict[str, int]:
    return {
        url.rsplit("/", 1)[1][:-4]: count
        for url, count in count_logged_requests(log).items()
    }


def sites(spark, count):
    return spark.range(count).selectExpr(
        "id AS site_id",
        "double(id) AS latitude",
        "0D AS longitude",
        "'UTC' AS timezone",
        "DATE '2024-07-01' AS start_date",
        "DATE '2024-07-01' AS end_date",
    )


def test_detects_format_and_fault_from_file_content(spark):
    expected = {None: (None, "empty"), b"": (None, "empty")}
    expected |= dict.fromkeys(
        [PAGE, b"BMW parts for sale", PNG[:7], b"BM"], (None, "not_an_image")
    )
    expected |= {
        b"GIF89a;": ("gif", None),
        b"MM\0*": ("tiff", None),
        b"II*\0": ("tiff", None),
    }
    for name, content in {"png": PNG, "bmp": BMP, "jpeg": JPEG, "webp": WEBP}.items():
        expected |= dict.fromkeys(
            [content, content + b"the camera's own notes"], (name, None)
        )
        min_valid_size = len(content) - 4 * (name == "png")
        expected |= {
            content[:size]: (name, "cut_short") for size in range(18, min_valid_size)
        }
    actual = evaluate_expression(
        spark,
        [*expected],
        "binary",
        array(detect_photo_format("x"), detect_photo_fault("x")),
    )
    assert [*map(tuple, actual)] == [*expected.values()]


def test_detected_faults_match_decode_failures_on_sample_files(spark, data_dir):
    files = read_table(spark, data_dir, "raw_photos").select("content")
    files = files.union(
        read_table(spark, data_dir, "photo_responses").select("content")
    )
    decoded = decode_photos(files.withColumn("is_whole", detect_photo_fault().isNull()))
    assert {*collect_sorted_rows(decoded, "is_whole", "readable")} == {
        (True, True),
        (False, False),
    }


def test_audit_matches_for_directory_and_table_sources(spark, tmp_path):
    files = {"alfalfa/a.JPG": JPEG, "alfalfa/b/c.jpg": PNG, "alfalfa/notes.txt": PAGE}
    files |= {"chickpea/d.bmp": BMP[:99], "chickpea/e.png": PAGE, "chickpea/f.tif": b""}
    directory_source = PhotoSource.open(spark, write_files(tmp_path, files))
    audits = [
        *map(audit_image_files, (directory_source, make_photo_source(spark, files)))
    ]
    for audit in audits:
        assert collect_sorted_rows(audit, "path", "format", "fault", "is_misnamed") == [
            ("alfalfa/a.JPG", "jpeg", None, False),
            ("alfalfa/b/c.jpg", "png", None, True),
            ("chickpea/d.bmp", "bmp", "cut_short", False),
            ("chickpea/e.png", None, "not_an_image", None),
            ("chickpea/f.tif", None, "empty", None),
        ]
    assert "Exchange" not in physical_plan(audits[1])


def test_corrupt_downloads_are_retried_or_fall_back_to_next_url(spark, tmp_path):
    output = str(tmp_path / "out")
    pairs = [
        (1, "fine"),
        (2, "flaky"),
        (3, "page"),
        (3, "spare"),
        (4, "gone"),
        (4, "page"),
    ]
    observations_df = observations(spark, pairs)
    bodies = {"fine": PNG, "page": PAGE, "spare": BMP}
    download_images(
        observations_df,
        output,
        None,
        make_fake_transport(tmp_path / "1", {**bodies, "flaky": JPEG[:9]}),
    )
    assert collect_sorted_rows(read_store(spark, output), "id", "fault") == [
        ("1", None),
        ("2", "cut_short"),
        ("3", "not_an_image"),
        ("4", "not_an_image"),
    ]

    enable_photo_validation(spark, output)
    assert collect_sorted_rows(read_store(spark, output), "id") == [("1",)]
    retry_transport = make_fake_transport(tmp_path / "2", {**bodies, "flaky": JPEG})
    report = download_images(observations_df, output, None, retry_transport, "repair")
    statuses = [
        status for _, status in collect_sorted_rows(report, "line_no", "status")
    ]
    assert statuses == ["skipped", "saved", "failed", "saved", "failed", "failed"]
    assert count_requests_by_name(tmp_path / "2") == {
        "flaky": 1,
        "page": 1,
        "spare": 1,
        "gone": 1,
    }
    stored = collect_sorted_rows(read_store(spark, output), "id", "content")
    assert stored == [("1", PNG), ("2", JPEG), ("3", BMP)]
    failures = collect_sorted_rows(
        spark.read.parquet(f"{output}/failures/run=repair"), "http_status", "error"
    )
    assert Counter(failures) == {(200, "not_an_image"): 2, (404, None): 1}


def test_url_returning_html_is_not_retried_after_max_refusals(
    spark, tmp_path, tiny_blocks
):
    output = str(tmp_path / "out")
    transport = make_fake_transport(tmp_path / "log", {"page": PAGE})
    enable_photo_validation(spark, output)
    observations_df = observations(spark, [(n, "page") for n in range(40)])
    for _ in range(2):
        download_images(observations_df, output, None, transport, max_refusals=1)
    assert (
        count_requests_by_name(tmp_path / "log") == {"page": 1}
        and read_store(spark, output).isEmpty()
    )
    assert collect_sorted_rows(
        summarise_failed_links(spark, output), "n_failures", "n_refusals"
    ) == [(1, 1)]


def test_corrupt_file_is_imported_only_after_replacement(spark, tmp_path):
    output = str(tmp_path / "out")
    observations_df = observations(spark, [(1, "a"), (2, "b")])
    enable_photo_validation(spark, output)
    folder = write_files(tmp_path / "photos", {"1.png": PNG, "2.png": PNG[:50]})
    report = import_existing_files(observations_df, output, folder)
    assert collect_sorted_rows(report, "file_name", "status") == [
        ("1.png", "adopted"),
        ("2.png", "broken"),
    ]
    write_files(tmp_path / "photos", {"2.png": PNG})
    report = import_existing_files(observations_df, output, folder)
    assert collect_sorted_rows(report, "file_name", "status") == [
        ("1.png", "stored"),
        ("2.png", "adopted"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/files"), "content") == [
        (PNG,),
        (PNG,),
    ]


def test_invalid_response_body_is_retried_and_not_stored(spark, tmp_path):
    output = str(tmp_path / "out")
    ragged = make_weather_body(["2024-07-01"], precipitation_sum=[]).encode()

    def fetch_statuses(log, *bodies):
        transport = make_fake_transport(
            tmp_path / log, {f"latitude={n}.": b for n, b in enumerate(bodies)}
        )
        budget = RequestBudget(max_refusals=2)
        report = fetch_weather(
            sites(spark, 4), output, ValidatingTransport(transport), budget=budget
        )
        return " ".join(
            status for _, status in collect_sorted_rows(report, "site_id", "status")
        )

    assert (
        fetch_statuses("1", BODY, BODY[:-1], ragged, b"\xff")
        == "fetched" + " bad_answer" * 3
    )
    assert (
        fetch_statuses("2", PAGE, BODY, BODY, b"{}")
        == "fetched fetched fetched bad_answer"
    )
    assert fetch_statuses("3") == "fetched fetched fetched given_up"
    assert [count_logged_requests(tmp_path / log).total() for log in "123"] == [4, 3, 0]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/responses"), "body")
        == [(BODY.decode(),)] * 3
    )
    assert collect_sorted_rows(failed_requests(spark, output), "site_id", "error") == [
        (1, "bad_json"),
        (2, "ragged"),
        (3, "bad_json"),
        (3, "missing_field"),
    ]


def test_recheck_refetches_only_invalid_stored_responses(spark, tmp_path):
    output = str(tmp_path / "out")

    def run_fetch(log, *bodies, recheck):
        transport = make_fake_transport(
            tmp_path / log, {f"latitude={n}.": b for n, b in enumerate(bodies)}
        )
        report = fetch_weather(sites(spark, 3), output, transport, recheck=recheck)
        return [
            row[1:]
            for row in collect_sorted_rows(report, "site_id", "status", "body_bytes")
        ]

    valid = ("fetched", len(BODY))
    invalid = ("fetched", len(PAGE))
    assert run_fetch("1", BODY, PAGE, PAGE, recheck=False) == [valid, invalid, invalid]
    assert run_fetch("2", PAGE, BODY, PAGE, recheck=True) == [
        valid,
        valid,
        ("bad_answer", None),
    ]
    assert run_fetch("3", recheck=False) == [valid, valid, invalid]
    assert [count_logged_requests(tmp_path / log).total() for log in "123"] == [3, 2, 0]
    assert (
        len(
            {
                *collect_sorted_rows(
                    spark.read.parquet(f"{output}/responses"), "response_id"
                )
            }
        )
        == 4
    )
    weather_df = build_weather_table(
        spark, f"{output}/responses", str(tmp_path / "table")
    )
    assert collect_sorted_rows(weather_df, "site_id") == [(0,), (1,)]
