"""Check that preprocessed pixels are stored compactly and never sorted, using synthetic photos."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from furrowcast.imaging.packing import pack, unpack
from furrowcast.jobs import image_dataset as jobs
from furrowcast.jobs.crop_classifier import LabelledPhotos
from furrowcast.learning.backbones import PatchBackbone
from furrowcast.learning.classifier import embed_photos
from furrowcast.operators.photos import crop_resize, load_cropped
from furrowcast.session import session_setting
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.tables import create_local_df, write_parquet
from tests.pictures import CROP_COLOURS, make_crop_photo, random_backbone, write_files
from tests.support import (
    physical_plan,
    collect_sorted_rows,
    find_operators_on_column,
    written_plans,
)

SMALL_SETTINGS = jobs.DatasetSettings(8)
FILES = {
    f"{crop}/{n}.png": make_crop_photo(crop, n)
    for crop in CROP_COLOURS
    for n in range(8)
}


@pytest.fixture
def source(spark, tmp_path):
    return PhotoSource.open(spark, write_files(tmp_path / "raw", FILES))


@pytest.fixture
def no_small_tables(spark):
    """Disable automatic broadcast joins so Spark plans joins as it would for large tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (7, 1), (40, 31)])
def test_packing_is_lossless(shape):
    pixels = np.random.default_rng(0).integers(0, 256, (*shape, 3), np.uint8)
    np.testing.assert_array_equal(unpack(pack(pixels), shape[1]), pixels)


def test_dataset_compresses_pixels_losslessly(source, tmp_path):
    def get_size_bytes(folder):
        return sum(file.stat().st_size for file in (tmp_path / folder).rglob("part-*"))

    dataset = jobs.build_image_dataset(source, str(tmp_path / "out"))
    resized_df = crop_resize(source.read(source.listing)).select("path", "pixels")
    unpacked_df = write_parquet(resized_df, str(tmp_path / "plain"))
    assert collect_sorted_rows(dataset.images, "path", "pixels") == collect_sorted_rows(
        unpacked_df
    )
    assert get_size_bytes("out/images.parquet") < 0.7 * get_size_bytes("plain")
    assert "pixels" not in physical_plan(dataset.images.select("path", "width"))


def test_reads_and_updates_legacy_unpacked_dataset(spark, source, tmp_path):
    packed = jobs.build_image_dataset(source, str(tmp_path / "packed"), SMALL_SETTINGS)
    output = str(tmp_path / "plain")
    metadata_df = packed.files.drop("pixels", "packed_pixels")
    unpacked_df = metadata_df.join(packed.images.select("path", "pixels"), "path")
    write_parquet(unpacked_df, f"{output}/images.parquet", ["split", "class_name"])
    write_parquet(packed.manifest, f"{output}/dataset_manifest.parquet")
    assert collect_sorted_rows(
        jobs.PreparedDataset.read(spark, output).images
    ) == collect_sorted_rows(packed.images)
    jobs.update_image_dataset(source, output, SMALL_SETTINGS)
    assert collect_sorted_rows(
        jobs.PreparedDataset.read(spark, output).images
    ) == collect_sorted_rows(packed.images)


@pytest.mark.parametrize(("limit", "moves"), [(1 << 20, set()), (0, {"Exchange"})])
def test_update_does_not_sort_reused_images(
    spark, source, tmp_path, monkeypatch, no_small_tables, limit, moves
):
    monkeypatch.setattr(jobs, "_MAX_BROADCAST_BYTES", limit)
    output = str(tmp_path / "out")
    original = jobs.build_image_dataset(source, output, SMALL_SETTINGS)
    with written_plans(spark) as plans:
        jobs.update_image_dataset(source, output, jobs.DatasetSettings(8, seed=1))
    operators = set(find_operators_on_column(plans, "pixels"))
    assert operators and operators & {"Sort", "Exchange"} == moves
    updated = jobs.PreparedDataset.read(spark, output)
    assert collect_sorted_rows(updated.images, "path", "pixels") == collect_sorted_rows(
        original.images, "path", "pixels"
    )


def test_all_retained_versions_are_packed(spark, source, tmp_path):
    output = str(tmp_path / "out")
    first = jobs.build_image_dataset(source, output, SMALL_SETTINGS)
    second = jobs.build_image_dataset(
        source, output, SMALL_SETTINGS, overwrite=True, keep_old=True
    )
    counts_df = first.files.union(second.files).selectExpr(
        "count(pixels)", "count(packed_pixels)"
    )
    assert collect_sorted_rows(counts_df) == [(0, 2 * len(FILES))]


def test_images_are_unpacked_only_in_embedding_task(source, tmp_path):
    labelled = LabelledPhotos.of_dataset(
        jobs.build_image_dataset(source, str(tmp_path / "out"))
    )
    assert labelled.photos.filter("pixels IS NOT NULL").isEmpty()
    backbone = PatchBackbone(random_backbone())
    actual_df = embed_photos(labelled.photos, backbone, labelled.load)
    expected_df = embed_photos(source.read(source.listing), backbone, load_cropped)
    assert "packed_pixels" not in actual_df.columns
    actual, expected = (
        dict(collect_sorted_rows(df, "path", "embedding"))
        for df in (actual_df, expected_df)
    )
    assert actual == {path: pytest.approx(expected[path], abs=1e-6) for path in FILES}


def test_build_enables_concurrent_writers_and_restores_session_config(
    spark, source, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []

    def write_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(config_key)))
        return write_parquet(*args, **kwargs)

    monkeypatch.setattr(jobs, "write_parquet", write_spy)
    jobs.build_image_dataset(source, str(tmp_path / "out"), SMALL_SETTINGS)
    assert (
        min(writer_limits)
        > len(list(tmp_path.glob("out/images.parquet/*/class_name=*")))
        == 6
    )
    assert spark.conf.get(config_key, None) is None


def test_export_does_not_shuffle_or_sort_file_content(
    spark, source, tmp_path, no_small_tables
):
    dataset = jobs.build_image_dataset(source, str(tmp_path / "out"), SMALL_SETTINGS)
    with written_plans(spark) as plans:
        jobs.export_jpeg_folders(dataset, str(tmp_path / "export"))
    operators = set(find_operators_on_column(plans, "content"))
    assert operators and not operators & {"Sort", "Exchange"}
    assert len(list(tmp_path.glob("export/*/*/*.jpg"))) == len(FILES)


def test_counts_match_packed_images_without_scanning_pixels(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", FILES | {"alfalfa/empty.png": b""})
    dataset = jobs.build_image_dataset(
        PhotoSource.open(spark, raw_dir), str(tmp_path / "out"), SMALL_SETTINGS
    )
    packed_counts_df = (
        dataset.files.filter("packed_pixels IS NOT NULL").groupBy("class_name").count()
    )
    counts_df = dataset.counts().selectExpr("class_name", "n_train + n_val + n_test")
    assert (
        collect_sorted_rows(counts_df)
        == collect_sorted_rows(packed_counts_df)
        == [("alfalfa", 8), ("garbanzo", 8)]
    )
    assert "pixels" not in physical_plan(counts_df)


def test_large_write_keeps_row_group_size_bounded(spark, tmp_path):
    empty_df = create_local_df(spark, [], jobs._IMAGES_SCHEMA)
    digests_expr = "transform(sequence(1, 512), n -> sha2(concat(id, ':', n), 512))"
    images = spark.range(0, 800, 1, 1).selectExpr(
        f"unhex(array_join({digests_expr}, '')) AS packed_pixels",
        "'train' AS split",
        "'alfalfa' AS class_name",
    )
    jobs._write_files(
        images.unionByName(empty_df, allowMissingColumns=True), str(tmp_path)
    )
    (metadata,) = map(pq.read_metadata, tmp_path.rglob("part-*"))
    row_group_sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert sum(row_group_sizes) > 25 << 20 and max(row_group_sizes) < 10 << 20
