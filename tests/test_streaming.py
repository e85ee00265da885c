"""Tests that streaming matches batch despite late data, duplicates, restarts and batch replays."""

from functools import partial

import pytest

from furrowcast.columns import SITE_DAY
from furrowcast.jobs.downloads import read_store
from furrowcast.learning.backbones import PatchBackbone
from furrowcast.learning.classifier import CropClassifier
from furrowcast.learning.model import CLASSIFIER, IRRIGATION, Layer, Model
from furrowcast.learning.scoring import PREDICTED, predict
from furrowcast.operators.model_table import proxy_model_table
from furrowcast.sources.tables import create_local_df
from furrowcast.sources.transport import RecordedTransport
from furrowcast.streaming import dry_spells, irrigation, photos, weather
from furrowcast.streaming.feeds import FEED_SCHEMAS, run_available_now, read_feed
from tests.pictures import noise, png, random_backbone
from tests.support import (
    NAN,
    assert_same_table,
    day,
    parse_timestamp,
    nth_day,
    random_weather,
    make_records_df,
    collect_sorted_rows,
    make_weather_body,
    make_weather_df,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job once per input batch and returns its output directory.

    The second batch's checkpoint commit is deleted to simulate a crash just after writing its
    results, which forces the third run to replay it.
    """

    def run_batches(job, **batches_by_feed):
        output_dir = tmp_path / "out"
        for batch_id, batches in enumerate(zip(*batches_by_feed.values(), strict=True)):
            for feed, records in zip(batches_by_feed, batches):
                batch_df = make_records_df(spark, records, FEED_SCHEMAS[feed])
                batch_df.write.parquet(str(tmp_path / feed), "append")
            streams = [
                read_feed(spark, feed, str(tmp_path / feed)) for feed in batches_by_feed
            ]
            run_available_now(spark, job(*streams, str(output_dir)))
            if batch_id == 1:
                for name in ("1", ".1.crc"):
                    (output_dir / "progress" / "commits" / name).unlink()
        return str(output_dir)

    return run_batches


def test_rollup_includes_late_readings_and_ignores_duplicates(spark, run, tmp_path):
    def make_reading(reading_id, local_time, humidity):
        metadata = dict(
            reading_id=reading_id,
            received_at=parse_timestamp(f"2025-0{9 - reading_id}-01"),
        )
        return dict(
            metadata, site_id=1, local_time=local_time, relative_humidity_2m=humidity
        )

    july = parse_timestamp("2024-07-01T23:00")
    august = parse_timestamp("2024-08-20T01:00")
    output_dir = run(
        weather.daily_rollup_writer,
        hourly_readings=[
            [make_reading(1, july, 10), make_reading(2, None, 99)],
            [make_reading(3, august, NAN), make_reading(4, july, 20)],
            [make_reading(1, july, 10), make_reading(5, july, 60)],
        ],
    )
    assert collect_sorted_rows(weather.rollup_table(spark, output_dir).read()) == [
        (1, july.date(), 3, 30, None),
        (1, august.date(), 1, None, None),
    ]
    assert not (tmp_path / "out" / "progress" / "state").exists()


def test_older_response_does_not_overwrite_newer_response(spark, run):
    def make_response(response_id, fetch_day, body):
        fetched_at = parse_timestamp(f"2024-09-{fetch_day}")
        return dict(
            response_id=response_id,
            site_id=1,
            fetched_at=fetched_at,
            http_status=200,
            body=body,
        )

    dates = ["2024-07-30", "2024-07-31", "2024-08-01"]
    output_dir = run(
        weather.weather_ingest_writer,
        weather_responses=[
            [make_response(5, 20, make_weather_body(dates[:2]))],
            [
                make_response(9, 10, make_weather_body(dates, value=9)),
                make_response(8, 30, "cut {"),
            ],
            [make_response(6, 20, make_weather_body(dates[:1], value=None))],
        ],
    )
    ingested_df = weather.ingested_table(spark, output_dir).read()
    assert collect_sorted_rows(ingested_df, "date", "response_id", "et0_in") == [
        (day(dates[0]), 6, None),
        (day(dates[1]), 5, 1),
        (day(dates[2]), 9, 9),
    ]
    rejected_df = spark.read.parquet(f"{output_dir}/refused_responses")
    assert collect_sorted_rows(rejected_df, "response_id", "status") == [
        (8, "bad_json")
    ]


def test_dry_spells_count_distinct_dates_in_any_arrival_order(spark, run):
    def make_weather_rows(site_id, precip_by_day):
        return [
            dict(site_id=site_id, date=nth_day(n), precip_in=inches)
            for n, inches in precip_by_day.items()
        ]

    output_dir = run(
        dry_spells.dry_spell_writer,
        daily_weather=[
            make_weather_rows(1, {400: 0.0, 300: None, 20: 0.5})
            + make_weather_rows(2, {3: NAN}),
            make_weather_rows(1, {-20_000: 2.0, 300: None, 350: 0.005}) * 2
            + make_weather_rows(3, {7: 0.01}),
            make_weather_rows(1, {100: 0.25, 50: 0.0})
            + make_weather_rows(2, {1: None}),
        ],
    )
    assert collect_sorted_rows(
        dry_spells.dry_spell_table(spark, output_dir).read()
    ) == [
        (1, 7, nth_day(400), nth_day(100), 3, 0.255),
        (2, 2, nth_day(3), None, None, None),
        (3, 1, nth_day(7), nth_day(7), 0, 0.01),
    ]


def linear_model(*features):
    n_features = len(features)
    layer = Layer("linear", [[0.01] * n_features], [0.0])
    return Model(
        "linear",
        IRRIGATION,
        [layer],
        list(features),
        [0.0] * n_features,
        [1.0] * n_features,
    )


def test_late_data_updates_predictions_across_long_gaps(spark, run, site_buckets):
    # Site 2 is so sparse that a single window frame spans many months.
    rows = [
        r
        for r in random_weather(2, 400)
        if r["site_id"] == 1 or r["date"].toordinal() % 37 == 0
    ]
    sparse_dates = sorted({r["date"] for r in rows if r["site_id"] == 2})
    late_interior = [
        r for r in rows if r["date"] in (sparse_dates[5], nth_day(30), nth_day(31))
    ]
    late_boundary = [
        r for r in rows if r["date"] in (sparse_dates[0], sparse_dates[-1])
    ]
    model = linear_model("temp_5day_avg_f", "precip_3day_sum_in", "max_temp_f", "month")
    output_dir = run(
        partial(irrigation.irrigation_score_writer, model=model),
        daily_weather=[
            [r for r in rows if r not in late_interior + late_boundary],
            late_interior,
            late_boundary + rows[:3],
        ],
    )
    columns = [*SITE_DAY, "temp_3day_avg_f", PREDICTED]
    expected_df = predict(
        proxy_model_table(make_weather_df(spark, rows)), model
    ).select(columns)
    assert_same_table(
        irrigation.score_table(spark, output_dir).read().select(columns),
        expected_df,
        SITE_DAY,
    )


def test_streaming_rejects_model_with_counter_features(spark, tmp_path):
    weather_stream = read_feed(spark, "daily_weather", str(tmp_path))
    with pytest.raises(ValueError, match="days_since_rain"):
        irrigation.irrigation_score_writer(
            weather_stream, str(tmp_path), linear_model("days_since_rain")
        )


def test_log_entries_join_weather_exactly_once_in_any_arrival_order(spark, run):
    def make_log_entry(log_id, day_offset, amount=1.0):
        return dict(
            log_id=log_id,
            site_id=1,
            date=day_offset and nth_day(day_offset),
            irrigation_amount=amount,
        )

    def make_weather_row(day_offset, inches):
        return dict(site_id=1, date=nth_day(day_offset), precip_in=inches)

    output_dir = run(
        irrigation.label_join_writer,
        irrigation_logs=[
            [make_log_entry(1, 90), make_log_entry(2, None)],
            [make_log_entry(3, 200), make_log_entry(4, 91)],
            [make_log_entry(5, 1, NAN)],
        ],
        daily_weather=[
            [make_weather_row(1, NAN)],
            [make_weather_row(90, 0.5)] * 2,
            [make_weather_row(90, 0.5), make_weather_row(200, 0.1)],
        ],
    )
    labelled_df = irrigation.labelled_table(spark, output_dir).read()
    assert collect_sorted_rows(
        labelled_df, "log_id", "irrigation_amount", "precip_in"
    ) == [
        (1, 1.0, 0.5),
        (3, 1.0, 0.1),
        (5, None, None),
    ]
    assert collect_sorted_rows(
        irrigation.pending_table(spark, output_dir).read(), "log_id"
    ) == [(4,)]


def test_failed_download_does_not_reserve_file_name(spark, run):
    def make_observation(line_no, observation_id, url):
        return dict(line_no=line_no, id=observation_id, image_url=url)

    responses = [("/a.png", 200, b"a"), ("/b.png", 200, None), ("/gone.png", 404, b"")]
    transport = RecordedTransport(
        create_local_df(spark, responses, "url string, http_status int, content binary")
    )
    output_dir = run(
        partial(photos.download_writer, transport=transport),
        observations=[
            [make_observation(1, 7, "/gone.png")],
            [make_observation(2, 8, "/a.png"), make_observation(3, 9, None)],
            [make_observation(4, 8, "/b.png"), make_observation(5, 7, "/b.png")],
        ],
    )
    stored_rows = collect_sorted_rows(
        read_store(spark, output_dir), "file_name", "line_no", "content"
    )
    assert stored_rows == [("7.png", 5, b""), ("8.png", 2, b"a")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/failures"), "line_no"
    ) == [(1,)]


def test_keeps_latest_upload_even_if_unreadable(spark, run):
    def make_upload(upload_id, name, hour, content):
        uploaded_at = parse_timestamp(f"2024-07-01T{hour}:00")
        return dict(
            upload_id=upload_id,
            site_id=1,
            file_name=name,
            uploaded_at=uploaded_at,
            content=content,
        )

    head = Model(
        "head",
        CLASSIFIER,
        [Layer("sigmoid", [[0.0] * 12], [0.0])],
        class_names=["a", "b"],
    )
    photo = png(noise(3, 3))
    output_dir = run(
        partial(
            photos.photo_upload_writer,
            classifier=CropClassifier(PatchBackbone(random_backbone()), head),
        ),
        field_photos=[
            [make_upload(1, "x.png", 12, photo), make_upload(2, "X.png", 12, photo)],
            [make_upload(3, "x.png", 12, b"")],
            [make_upload(4, "x.png", 11, photo)],
        ],
    )
    uploads_df = photos.upload_table(spark, output_dir).read()
    assert collect_sorted_rows(
        uploads_df, "upload_id", "readable", "predicted_label"
    ) == [
        (2, True, "b"),
        (3, False, None),
    ]
