"""Tests for listing, splitting, preprocessing and exporting photos."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from furrowcast.imaging.jpeg import encode_jpeg
from furrowcast.jobs import image_dataset as jobs
from furrowcast.operators import photo_classes, photos
from furrowcast.operators.photo_classes import SplitFractions
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.tables import create_local_df
from furrowcast.sources.versions import BASE
from tests.pictures import (
    bmp,
    make_crop_photo,
    exif,
    noise,
    make_photo_source,
    png,
    reference_lanczos,
    reference_bilinear_resize,
    reference_warp,
    write_files,
)
from tests.support import collect_sorted_rows

# Synthetic directory tree with unusual names, empty and truncated files, and folders to ignore.
RAW_FILES = {
    **{f"alfafa/img/{n}.png": make_crop_photo("alfalfa", n) for n in range(7)},
    "alfafa/_DSC 1 ñ.JPG": bmp(noise(9, 30)),
    "alfafa/.hidden/empty.png": b"",
    "alfafa/cut.png": png(noise(5, 5))[:60],
    "alfafa/notes.txt": b"blurred",
    "alfafa/.png": png(noise(5, 5)),
    "alfafa/old.png/no suffix": png(noise(5, 5)),
    "Garbanzo-Beans/turned.tiff": png(noise(4, 6), chunks={b"eXIf": exif(6)}),
    "Lucerne/1.png": png(noise(5, 5)),
    "_alfalfa/1.png": png(noise(5, 5)),
    "alfalfa.png": png(noise(5, 5)),
}


def listing(spark, *paths):
    return make_photo_source(spark, dict.fromkeys(paths, b"")).listing


def test_resolves_class_folders_by_alias_priority_then_name(spark):
    folders = [
        "Lucerne",
        "alfafa",
        "chickpeas",
        "garbanzo_beans",
        "Garbanzo-Beans",
        "wheat",
    ]
    files = listing(spark, "garbanzo", *[f"{folder}/1" for folder in folders])
    chosen = collect_sorted_rows(
        photo_classes.resolve_classes(files).where("chosen"), "class_name", "folder"
    )
    assert chosen == [("alfalfa", "alfafa"), ("garbanzo", "Garbanzo-Beans")]


def test_raises_when_class_folder_is_missing_or_has_no_images(spark):
    with pytest.raises(FileNotFoundError, match="garbanzo.*alfalfa.*wheat"):
        photo_classes.class_images(listing(spark, "alfalfa/1.png", "wheat/1.png"))
    with pytest.raises(ValueError, match="no image files.*garbanzo"):
        photo_classes.class_images(
            listing(spark, "alfalfa/1.png", "garbanzo/1.txt", "chickpea/1.png")
        )


def test_split_sizes_use_double_precision_arithmetic(spark):
    expected = {
        1: (0, 0, 1),
        7: (4, 1, 2),
        10: (7, 1, 2),
        90: (62, 13, 15),
        100: (70, 15, 15),
    }
    rows = [(f"{size}/{n}", str(size)) for size in expected for n in range(size)]
    images = create_local_df(spark, rows, "path string, class_name string")
    assignments = photo_classes.StratifiedSplit(images).places()
    assert collect_sorted_rows(assignments, "class_name", "split", "number") == sorted(
        (str(size), split, number)
        for size, counts in expected.items()
        for split, count in zip(("train", "val", "test"), counts)
        for number in range(count)
    )


def test_infers_classes_from_sorted_train_folders(spark):
    paths = [
        "train/b/x/1.JPG",
        "train/b/.gif",
        "train/B /notes.txt",
        "train/1.png",
        "val/c/1.png",
    ]
    files = listing(spark, *paths, "Train/d/1.png", "test/b/png")
    assert list(photo_classes.train_classes(files).items()) == [("B ", 0), ("b", 2)]
    images = photo_classes.sorted_images(files)
    labels = images.select("split", photo_classes.class_label(["B ", "b"]))
    assert collect_sorted_rows(labels) == [("train", 1), ("train", 1), ("val", None)]
    with pytest.raises(FileNotFoundError, match="train"):
        photo_classes.train_classes(listing(spark, "val/c/1.png"))


@pytest.fixture(scope="module")
def two_files(spark):
    return make_photo_source(
        spark, {"bad": b"text", "good": png(noise(7, 12), chunks={b"eXIf": exif(8)})}
    ).listing


def decode_row_pixels(row, dtype):
    return np.frombuffer(row.pixels, dtype).reshape(8, 8, 3)


def test_decode_returns_oriented_pixels_or_error(two_files):
    invalid_row, valid_row = photos.decode_photos(two_files).orderBy("path").collect()
    assert (invalid_row.readable, invalid_row.width, invalid_row.pixels) == (
        False,
        None,
        None,
    ) and invalid_row.error
    assert (valid_row.orientation, valid_row.width, valid_row.height) == (8, 7, 12)
    assert valid_row.pixels == np.rot90(noise(7, 12)).tobytes()


def test_crop_resize_applies_exif_orientation(two_files):
    row = photos.crop_resize(two_files, 8, blocks=4).where("readable").first()
    expected = reference_lanczos(np.rot90(noise(7, 12))[2:9], 8)
    assert (row.crop_left, row.crop_top, row.crop_side) == (0, 2, 7)
    np.testing.assert_allclose(decode_row_pixels(row, np.uint8), expected, atol=0.501)
    np.testing.assert_allclose(
        row.block_means[3:6], expected[:2, 2:4].mean(axis=(0, 1)), atol=0.5
    )


def test_model_inputs_ignore_exif_orientation(two_files):
    row = photos.model_inputs(two_files, 8).where("readable").first()
    expected = reference_bilinear_resize(noise(7, 12), 8) / 127.5 - 1
    np.testing.assert_allclose(decode_row_pixels(row, np.float32), expected, atol=1e-5)
    assert (row.width, row.mean_blue) == (
        12,
        pytest.approx(expected[:, :, 2].mean(), abs=1e-6),
    )


def test_augmentation_is_deterministic_and_matches_sampled_params(spark):
    files = make_photo_source(
        spark, {str(n): png(noise(7, 12)) for n in range(100)}
    ).listing
    augmented = (
        photos.augment_photos(files, size=8).orderBy("path", "copy_no").collect()
    )
    assert (
        augmented
        == photos.augment_photos(files.repartition(3), size=8)
        .orderBy("path", "copy_no")
        .collect()
    )
    flipped, angles, zooms = sampled_params = np.array(
        [(r.flipped, r.angle_deg, r.zoom) for r in augmented]
    ).T
    assert 70 < flipped.sum() < 130 and len(set(angles)) == 200
    assert 27 < np.abs(angles).max() <= 28.8 and 0.09 < np.abs(zooms - 1).max() <= 0.1
    for row, params in zip(augmented[:10], sampled_params.T):
        expected = reference_warp(reference_bilinear_resize(noise(7, 12), 8), *params)
        np.testing.assert_allclose(
            decode_row_pixels(row, np.float32), expected, atol=0.01
        )
        np.testing.assert_allclose(
            row.quadrant_means[6:9], expected[4:, :4].mean(axis=(0, 1)), atol=0.01
        )


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    raw_dir = write_files(tmp_path_factory.mktemp("raw"), RAW_FILES)
    return jobs.build_image_dataset(
        PhotoSource.open(spark, raw_dir), str(tmp_path_factory.mktemp("out"))
    )


def test_unreadable_files_are_dropped_after_split_assignment(spark, dataset):
    images = photo_classes.class_images(make_photo_source(spark, RAW_FILES).listing)
    assignments = collect_sorted_rows(
        photo_classes.StratifiedSplit(images).places(), "path", "split", "output_path"
    )
    unreadable = {"alfafa/.hidden/empty.png", "alfafa/cut.png"}
    expected = [row for row in assignments if row[0] not in unreadable]
    assert (
        collect_sorted_rows(dataset.manifest, "source_path", "split", "output_path")
        == expected
    )
    assert len(expected) == 9
    split_counts = Counter(
        split for path, split, _ in expected if path.startswith("alfafa")
    )
    assert collect_sorted_rows(dataset.counts()) == [
        (
            "alfalfa",
            10,
            2,
            split_counts["train"],
            split_counts["val"],
            split_counts["test"],
        ),
        ("garbanzo", 1, 0, 0, 0, 1),
    ]
    rotated_row = dataset.manifest.where("class_name = 'garbanzo'").first()
    assert rotated_row[3:] == ("test/garbanzo/garbanzo_0000.jpg", 4, 6, 160, 160)


def test_overwrite_replaces_dataset_only_after_validation(spark, tmp_path):
    source = make_photo_source(spark, RAW_FILES)
    output = str(tmp_path)
    jobs.build_image_dataset(source, output)
    with pytest.raises(FileExistsError):
        jobs.build_image_dataset(source, output)
    settings = jobs.DatasetSettings(24, SplitFractions(1, 0, 0), max_per_class=4)
    jobs.build_image_dataset(source, output, settings, overwrite=True)
    with pytest.raises(ValueError, match="sum to 1"):
        SplitFractions(0.7, 0.2, 0.2)
    with pytest.raises(FileNotFoundError):
        jobs.build_image_dataset(
            make_photo_source(spark, {"wheat/1.png": b""}), output, overwrite=True
        )

    stored = jobs.PreparedDataset.read(spark, output)
    assert collect_sorted_rows(stored.counts(), "n_listed", "n_val", "n_test") == [
        (1, 0, 0),
        (4, 0, 0),
    ]
    assert {
        len(pixels) for (pixels,) in collect_sorted_rows(stored.images, "pixels")
    } == {24 * 24 * 3}
    manifest = pd.concat(
        map(pd.read_csv, (tmp_path / "dataset_manifest.csv").glob("*.csv"))
    )
    assert sorted(zip(manifest.source_path)) == collect_sorted_rows(
        stored.images, "path"
    )
    assert not list(tmp_path.glob("versions/*"))


def test_interrupted_overwrite_leaves_dataset_consistent(spark, tmp_path, monkeypatch):
    source = make_photo_source(spark, RAW_FILES)
    output = str(tmp_path)
    jobs.build_image_dataset(source, output, jobs.DatasetSettings(16))
    original_publish = jobs.publish

    def run_interrupted_overwrite(should_fail):
        def publish_or_fail(manifest, folder, name):
            if should_fail(folder):
                raise InterruptedError
            return original_publish(manifest, folder, name)

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(jobs, "publish", publish_or_fail)
            jobs.build_image_dataset(
                source, output, jobs.DatasetSettings(8), overwrite=True
            )

    run_interrupted_overwrite(lambda folder: folder != output)
    assert (
        collect_image_widths(jobs.PreparedDataset.read(spark, output)) == [(16, 16)] * 9
    )
    run_interrupted_overwrite(lambda folder: folder == output)
    assert (
        collect_image_widths(jobs.PreparedDataset.read(spark, output)) == [(8, 8)] * 9
    )
    with pytest.raises(ValueError, match="keeps no version base"):
        jobs.restore_version(spark, output, BASE)


def test_new_version_writes_pixels_once_and_supports_rollback(
    spark, tmp_path, monkeypatch
):
    source = make_photo_source(spark, RAW_FILES)
    output = str(tmp_path)
    original_dataset = jobs.build_image_dataset(
        source, output, jobs.DatasetSettings(16)
    )
    monkeypatch.setattr(
        jobs, "write_parquet", write_spy := Mock(wraps=jobs.write_parquet)
    )
    jobs.build_image_dataset(
        source, output, jobs.DatasetSettings(8), overwrite=True, keep_old=True
    )
    assert write_spy.call_count == 1
    assert collect_image_widths(original_dataset) == [(16, 16)] * 9

    # Simulate a truncated version pointer left by a writer that was killed mid-write.
    (tmp_path / "current" / "000001.json").write_text('{"current": "v')
    assert (
        collect_image_widths(jobs.PreparedDataset.read(spark, output)) == [(8, 8)] * 9
    )
    jobs.restore_version(spark, output, BASE)
    assert (
        collect_image_widths(jobs.PreparedDataset.read(spark, output)) == [(16, 16)] * 9
    )
    totals = (
        jobs.count_files_by_version(spark, output)
        .groupBy("number", "is_current")
        .sum("n_files")
    )
    assert collect_sorted_rows(totals) == [(1, True, 11), (2, False, 11)]


def collect_image_widths(dataset):
    """Return each image's stored width and the width recorded in the manifest."""
    images = dataset.images.withColumnRenamed("path", "source_path")
    return collect_sorted_rows(
        images.join(dataset.manifest, "source_path", "full"), "width", "processed_width"
    )


def test_exported_files_match_manifest(dataset, tmp_path):
    for _ in range(2):
        jobs.export_jpeg_folders(dataset, str(tmp_path))
    exported_paths = {
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*/*")
    }
    assert exported_paths == {
        path for (path,) in collect_sorted_rows(dataset.manifest, "output_path")
    }
    pixels_by_path = dict(collect_sorted_rows(dataset.images, "path", "pixels"))
    for file in jobs.verify_export(dataset, str(tmp_path)).collect():
        means = (
            np.frombuffer(pixels_by_path.pop(file.source_path), np.uint8)
            .reshape(-1, 3)
            .mean(axis=0)
        )
        size = (tmp_path / file.output_path).stat().st_size
        assert file[3:] == pytest.approx((size, 160, 160, *means), abs=1)
    assert not pixels_by_path

    write_files(tmp_path, {"train/alfalfa/alfalfa_0099.jpg": b""})
    with pytest.raises(FileExistsError):
        jobs.export_jpeg_folders(dataset, str(tmp_path))


def test_jpeg_round_trips_through_spark_image_reader(spark, tmp_path):
    highest_dct_basis = np.cos(np.pi * 7 * (np.arange(8) + 0.5) / 8)
    cases = {
        "noise": (noise(21, 34), 100, 4),
        "dot": (noise(1, 1), 95, 2),
        "extremes": (np.kron(noise(3, 3) > 127, np.full((8, 8, 1), 255)), 100, 2),
        "long zero runs": (
            np.dstack([128 + 100 * np.outer(highest_dct_basis, highest_dct_basis)] * 3),
            50,
            12,
        ),
        "smooth": (reference_bilinear_resize(noise(3, 3), 64), 95, 8),
        "coarse": (noise(40, 40), 1, 255),
    }
    files = {
        f"{name}.jpg": encode_jpeg(np.uint8(p), quality)
        for name, (p, quality, _) in cases.items()
    }
    write_files(tmp_path, files)
    for name, (pixels, _, tolerance) in cases.items():
        image = (
            spark.read.format("image").load(str(tmp_path / f"{name}.jpg")).first().image
        )
        decoded = np.frombuffer(image.data, np.uint8).reshape(pixels.shape)[:, :, ::-1]
        np.testing.assert_allclose(
            decoded.astype(int), pixels, atol=tolerance, err_msg=name
        )
