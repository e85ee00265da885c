"""Tests for incremental updates of a prepared image dataset, using synthetic photos."""

import os
from collections import Counter

import pytest

from furrowcast.jobs import image_dataset as jobs
from furrowcast.operators.photo_classes import SplitFractions
from furrowcast.sources.file_tree import diff_listings
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.tables import create_local_df
from furrowcast.sources.versions import BASE
from tests.pictures import CROP_COLOURS, make_crop_photo, make_photo_source, write_files
from tests.support import collect_sorted_rows

SMALL_SETTINGS = jobs.DatasetSettings(8)
# The empty file simulates an incomplete upload.
FILES = {
    f"{crop}/{n}.png": make_crop_photo(crop, n)
    for crop in CROP_COLOURS
    for n in range(8)
}
FILES["alfalfa/upload.png"] = b""


def collect_dataset_rows(dataset):
    return collect_sorted_rows(dataset.files.drop("stamp")), collect_sorted_rows(
        dataset.manifest
    )


def test_diff_listings_detects_changes_by_file_stamp(spark):
    def make_listing(**stamps):
        return create_local_df(spark, stamps.items(), "path string, stamp string")

    previous_df = make_listing(a="1", b="1", c="1", d=None)
    current_df = make_listing(b="1", c="2", d=None, e="")
    changes = [
        change
        for _, change in collect_sorted_rows(
            diff_listings(previous_df, current_df), "path", "change"
        )
    ]
    assert changes == ["removed", "unchanged", "changed", "changed", "added"]


def test_update_matches_full_rebuild_without_reading_unchanged_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_dir = write_files(tmp_path / "first", FILES)
    base_rows = collect_dataset_rows(
        jobs.build_image_dataset(
            PhotoSource.open(spark, initial_dir), output_dir, SMALL_SETTINGS
        )
    )

    unchanged_paths = [
        path for path in FILES if path not in ("garbanzo/0.png", "alfalfa/upload.png")
    ]
    upserted_files = {
        f"alfalfa/{name}.png": make_crop_photo("alfalfa", 20)
        for name in ("upload", *"abcde")
    }
    # Zero-fill unchanged files but keep their size and mtime, so decoding fails if they are read.
    updated_dir = write_files(
        tmp_path / "later",
        upserted_files | {p: bytes(len(FILES[p])) for p in unchanged_paths},
    )
    for path in unchanged_paths:
        os.utime(
            f"{updated_dir}/{path}",
            ns=(0, os.stat(f"{initial_dir}/{path}").st_mtime_ns),
        )
    changes_df = jobs.update_image_dataset(
        PhotoSource.open(spark, updated_dir), output_dir, SMALL_SETTINGS
    )

    updated_source = make_photo_source(
        spark, upserted_files | {path: FILES[path] for path in unchanged_paths}
    )
    rebuilt = jobs.build_image_dataset(
        updated_source, str(tmp_path / "full"), SMALL_SETTINGS
    )
    assert collect_dataset_rows(
        jobs.PreparedDataset.read(spark, output_dir)
    ) == collect_dataset_rows(rebuilt)
    assert (
        collect_dataset_rows(jobs.PreparedDataset.read(spark, output_dir, BASE))
        == base_rows
    )
    counts = Counter(change for (change,) in collect_sorted_rows(changes_df, "change"))
    assert counts == {"unchanged": 15, "added": 5, "changed": 1, "removed": 1}


@pytest.mark.parametrize(
    "settings",
    [
        jobs.DatasetSettings(8, SplitFractions(0.2, 0.4, 0.4), 1, 7),
        jobs.DatasetSettings(4),
    ],
    ids=["other splits", "other size"],
)
def test_update_applies_new_settings(spark, tmp_path, settings):
    source = make_photo_source(spark, FILES)
    output_dir = str(tmp_path / "out")
    jobs.build_image_dataset(source, output_dir, SMALL_SETTINGS)
    jobs.update_image_dataset(source, output_dir, settings)
    rebuilt = jobs.build_image_dataset(source, str(tmp_path / "full"), settings)
    assert collect_dataset_rows(
        jobs.PreparedDataset.read(spark, output_dir)
    ) == collect_dataset_rows(rebuilt)


def test_update_requires_existing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="manifest"):
        jobs.update_image_dataset(make_photo_source(spark, FILES), str(tmp_path))
