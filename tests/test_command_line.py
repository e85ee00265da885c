"""End-to-end CLI tests for the weather and image workflows."""

import pandas as pd
import pytest

from furrowcast.cli import main
from furrowcast.jobs.image_dataset import PreparedDataset
from furrowcast.learning.model import save_models
from tests.pictures import CROP_COLOURS, make_crop_photo, random_backbone, write_files
from tests.support import random_weather


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that uses the test Spark session and expands '@' to `tmp_path`."""
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    return lambda line: main(
        ["--conf", timezone_conf, *line.replace("@", f"{tmp_path}/").split()]
    )


def test_trains_and_predicts_from_single_site_weather_csv(command, tmp_path):
    weather_pdf = pd.DataFrame(random_weather(1, 200)).drop(columns="site_id")
    weather_pdf.to_csv(tmp_path / "weather.csv", index=False)
    command("model-dataset --weather @weather.csv --output @table")
    command(
        "train-network --dataset @table --output @model --features max_temp_f dice_roll"
    )
    command(
        "what-if --dataset @table --models @model/saved_models.parquet --output @."
        " --max-temp-f 60 95"
    )
    predictions = pd.read_parquet(tmp_path / "predictions.parquet")
    cool_day, hot_day = predictions.sort_values("max_temp_f").itertuples()
    assert (
        cool_day.uses_noise
        and cool_day.predicted_irrigation + 0.1 < hot_day.predicted_irrigation
    )


def test_trains_and_classifies_from_raw_photo_folders(spark, command, tmp_path):
    raw_files = {
        f"{crop}/{seed}.png": make_crop_photo(crop, seed)
        for crop in CROP_COLOURS
        for seed in range(12)
    }
    write_files(tmp_path / "raw", raw_files)
    write_files(
        tmp_path / "field", {crop: make_crop_photo(crop, 99) for crop in CROP_COLOURS}
    )
    save_models(spark, [random_backbone()], str(tmp_path / "backbone"))
    command("image-dataset --photos @raw --output @dataset --image-size 32")
    command(
        "train-classifier --dataset @dataset --models @backbone --output @model"
        " --learning-rate 0.05"
    )
    command(
        "classify-photos --photos @field --models @model/saved_models.parquet --output @."
    )
    predictions = pd.read_parquet(tmp_path / "verdicts.parquet")
    assert dict(zip(predictions.path, predictions.predicted_label)) == {
        crop: crop for crop in CROP_COLOURS
    }


def test_fetch_weather_defers_all_sites_when_quota_is_zero(command, tmp_path):
    sites_csv = (
        "latitude,longitude,start_date,end_date\n46.5,-119.2,2024-07-01,2024-07-31\n"
    )
    (tmp_path / "sites.csv").write_text(sites_csv)
    command(
        "fetch-weather --sites @sites.csv --output @out --max-requests 0 --attempts 3"
    )
    command("fetch-weather --sites @sites.csv --output @out --max-requests 0 --recheck")
    assert pd.read_parquet(tmp_path / "out" / "failed_sites").status.tolist() == [
        "deferred"
    ]


def test_grid_weather_deduplicates_requests_for_sites_in_same_cell(command, tmp_path):
    site_rows = "".join(f"{n},46.{n},-119.2,2024-07-01,2024-08-31\n" for n in (4, 6))
    (tmp_path / "sites.csv").write_text(
        f"site_id,latitude,longitude,start_date,end_date\n{site_rows}"
    )
    command(
        "grid-weather --sites @sites.csv --output @out --cells-per-degree 2 --period year"
        " --max-requests 0 --check-answers"
    )
    assert pd.read_parquet(tmp_path / "out/cells/failed_sites").status.tolist() == [
        "deferred"
    ]


def test_download_images_imports_existing_file_without_request(command, tmp_path):
    (tmp_path / "list.csv").write_text(
        "id,image_url\n1,ftp://a/1.png\n2,ftp://a/2.png\n"
    )
    write_files(tmp_path / "photos", {"1.png": b"mine"})
    command("download-images --observations @list.csv --output @out --files @photos")
    assert pd.read_parquet(tmp_path / "out" / "files").content.tolist() == [b"mine"]
    assert pd.read_parquet(tmp_path / "out" / "failures").file_name.tolist() == [
        "2.png"
    ]


def test_corrupt_files_are_reported_and_excluded_from_store(command, tmp_path):
    (tmp_path / "list.csv").write_text(
        "id,image_url\n1,ftp://a/1.png\n2,ftp://a/2.png\n"
    )
    valid_photo = make_crop_photo("alfalfa", 1)
    write_files(
        tmp_path / "raw",
        {"alfalfa/1.png": valid_photo, "alfalfa/2.png": valid_photo[:40]},
    )
    write_files(tmp_path / "raw", {"garbanzo/3.png": valid_photo})
    command("image-dataset --photos @raw --output @audit --dry-run")
    audit = pd.read_parquet(tmp_path / "audit" / "file_audit.parquet")
    assert audit.dropna().path.tolist() == ["alfalfa/2.png"] and len(audit) == 3
    command(
        "download-images --observations @list.csv --output @out --files @raw/alfalfa --whole-photos"
    )
    assert pd.read_parquet(tmp_path / "out" / "files").file_name.tolist() == ["1.png"]


def test_image_dataset_can_be_updated_and_rolled_back(spark, command, tmp_path):
    def count_photos():
        return PreparedDataset.read(spark, str(tmp_path / "dataset")).manifest.count()

    write_files(
        tmp_path / "raw",
        {f"{crop}/1.png": make_crop_photo(crop, 1) for crop in CROP_COLOURS},
    )
    command("image-dataset --photos @raw --output @dataset")
    write_files(tmp_path / "raw", {"alfalfa/2.png": make_crop_photo("alfalfa", 2)})
    command("image-dataset --photos @raw --output @dataset --update")
    assert count_photos() == 3
    command("dataset-versions --output @dataset --restore base")
    assert count_photos() == 2


def test_streaming_day_counts_match_batch_query(command, farm_dir, tmp_path):
    command(
        f"stream-dry-spells --daily-weather {farm_dir}/daily_weather.parquet --output @spells"
    )
    command(f"query model_tables.label_coverage --data {farm_dir} --output @.")
    dry_spells = pd.read_parquet(tmp_path / "spells" / "rows").sort_values("site_id")
    coverage = pd.read_parquet(tmp_path / "label_coverage.parquet").sort_values(
        "site_id"
    )
    assert dry_spells.n_days.tolist() == coverage.weather_days.tolist()


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("search-features --dataset @nothing --output @out", "no model table metadata"),
        ("image-dataset --photos @raw --val-frac 0.3 --output @out", "sum to 1"),
        ("query weather.tomorrow --data @. --output @out", "no query"),
    ],
)
def test_invalid_input_exits_with_error_message(command, capsys, line, message):
    with pytest.raises(SystemExit) as exc_info:
        command(line)
    assert exc_info.value.code == 1 and message in capsys.readouterr().err
