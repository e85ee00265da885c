"""Compare photo queries on a small dataset with slow, per-pixel reference implementations."""

import hashlib

import numpy as np
import pytest

from furrowcast.learning.classifier import PROBABILITY
from furrowcast.learning.matrices import sigmoid
from furrowcast.learning.model import CLASSIFIER, Layer, Model, save_models
from furrowcast.plans import crop_classifier, downloads, photos, streams
from furrowcast.sources.schemas import OBSERVATION_SCHEMA, UPLOAD_SCHEMA
from furrowcast.sources.tables import create_local_df
from tests.pictures import (
    CROP_COLOURS,
    bmp,
    exif,
    noise,
    png,
    random_backbone,
    reference_embedding,
    reference_lanczos,
    reference_bilinear_resize,
    reference_warp,
)
from tests.support import parse_timestamp, collect_sorted_rows

# One synthetic image per crop (height 6, width 10), plus a truncated file.
PIXELS = {
    crop: np.uint8(noise(6, 10) // 4 + colour) for crop, colour in CROP_COLOURS.items()
}
FILES = {"alfalfa": png(PIXELS["alfalfa"], [4]), "garbanzo": bmp(PIXELS["garbanzo"])}
ROTATED_ALFALFA = png(np.rot90(PIXELS["alfalfa"]), chunks={b"eXIf": exif(6)})
TRUNCATED_PNG = FILES["alfalfa"][:-20]
HEAD_WEIGHTS = np.linspace(-2, 2, 12)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    noon = parse_timestamp("2024-07-01T12:00")
    evening = parse_timestamp("2024-07-01T19:00")
    raw_files = {f"lucerne/{n}.jpg": ROTATED_ALFALFA for n in range(9)} | {
        "lucerne/cut.png": TRUNCATED_PNG
    }
    raw_files |= {f"Chickpea/a/{n}.PNG": FILES["garbanzo"] for n in range(10)}
    presplit_files = {
        f"{s}/{crop}/1.png": FILES[crop]
        for s in ("train", "val", "test")
        for crop in FILES
    }
    tables = {
        "raw_photos": ("path string, content binary", raw_files.items()),
        "sorted_photos": (
            "path string, content binary",
            [
                *presplit_files.items(),
                ("train/alfalfa/cut.png", TRUNCATED_PNG),
                ("val/1.png", FILES["alfalfa"]),
            ],
        ),
        "field_photos": (
            UPLOAD_SCHEMA,
            [
                (1, 7, evening, "a", ROTATED_ALFALFA),
                (2, 7, noon, "a", TRUNCATED_PNG),
                (3, 7, noon, "b", b""),
            ],
        ),
        "observations": (
            OBSERVATION_SCHEMA,
            [(1, 5, "/a"), (2, 6, "/page"), (3, 7, "/none")],
        ),
        "photo_responses": (
            "url string, http_status int, content binary",
            [("/a", 200, ROTATED_ALFALFA), ("/page", 200, b"<html>")],
        ),
    }
    path = tmp_path_factory.mktemp("photo-tables")
    for name, (schema, rows) in tables.items():
        create_local_df(spark, rows, schema).write.parquet(
            str(path / f"{name}.parquet")
        )
    layer = Layer("sigmoid", [HEAD_WEIGHTS.tolist()], [0.0])
    head = Model("crop_head", CLASSIFIER, [layer], class_names=list(FILES))
    save_models(spark, [random_backbone(), head], str(path / "saved_models.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def cropped():
    return {
        crop: reference_lanczos(pixels[:, 2:8], 160).round()
        for crop, pixels in PIXELS.items()
    }


@pytest.fixture(scope="module")
def stretched():
    return {
        crop: reference_bilinear_resize(pixels, 160) for crop, pixels in PIXELS.items()
    }


def probability(image):
    return sigmoid(HEAD_WEIGHTS @ reference_embedding(image, random_backbone()))


def test_decode_and_crop_match_reference(spark, folder, cropped):
    decoded = {
        path: rest
        for path, *rest in collect_sorted_rows(photos.decode_images(spark, folder))
    }
    checksum = hashlib.sha256(PIXELS["alfalfa"].tobytes()).hexdigest()
    assert decoded["lucerne/0.jpg"] == [True, 6, 10, 6, checksum]
    assert decoded["lucerne/cut.png"] == [False, None, None, None, None]

    *other_rows, (_, *box, means) = collect_sorted_rows(
        photos.crop_resize(spark, folder)
    )
    assert len(other_rows) == 18 and box == [2, 0, 6, 76_800]
    expected = cropped["alfalfa"].reshape(4, 40, 4, 40, 3).mean(axis=(1, 3))
    np.testing.assert_allclose(means, expected.ravel(), atol=0.01)


def test_split_counts_match_manifest(spark, folder):
    manifest = collect_sorted_rows(
        photos.image_dataset(spark, folder), "class_name", "split"
    )
    alfalfa_counts = [
        manifest.count(("alfalfa", split)) for split in ("train", "val", "test")
    ]
    assert collect_sorted_rows(photos.split_counts(spark, folder)) == [
        ("alfalfa", 10, 1, *alfalfa_counts),
        ("garbanzo", 10, 0, 7, 1, 2),
    ]


def test_overwrite_keeps_only_rebuilt_dataset(spark, folder):
    stored_df = photos.image_dataset_overwrite(spark, folder)
    assert collect_sorted_rows(stored_df, "width", "height") == [(96, 96)] * 19
    garbanzo_splits = collect_sorted_rows(
        stored_df.filter("class_name = 'garbanzo'"), "split"
    )
    assert garbanzo_splits == [("test",), *[("train",)] * 8, ("val",)]


def test_export_preserves_channel_means(spark, folder, cropped):
    files = photos.export_jpeg_folders(spark, folder).collect()
    assert len(files) == 19
    for file in files:
        np.testing.assert_allclose(
            file[-3:], cropped[file.class_name].mean(axis=(0, 1)), atol=1
        )


def test_labelled_inputs_augmentations_and_embeddings_match_reference(
    spark, folder, stretched
):
    inputs = photos.scan_labeled_images(spark, folder).collect()
    assert sorted(row.label for row in inputs) == [0, 0, 0, 1, 1, 1]
    for row in inputs:
        means = stretched[row.class_name].mean(axis=(0, 1)) / 127.5 - 1
        np.testing.assert_allclose(row[-5:], [10, 6, *means], atol=1e-5)

    *other_rows, (_, _, crop, *params, means) = collect_sorted_rows(
        photos.augment_images(spark, folder)
    )
    expected = (
        reference_warp(stretched[crop], *params)
        .reshape(2, 80, 2, 80, 3)
        .mean(axis=(1, 3))
    )
    assert len(other_rows) == 3
    np.testing.assert_allclose(means, expected.ravel(), atol=0.01)

    for row in crop_classifier.embed_images(spark, folder).collect():
        expected_embedding = reference_embedding(
            stretched[row.class_name], random_backbone()
        )
        np.testing.assert_allclose(row.embedding, expected_embedding, atol=1e-5)
        assert row.embedding_norm == pytest.approx(
            np.linalg.norm(expected_embedding), abs=1e-5
        )


def test_evaluates_saved_classifier_on_every_split(spark, folder, stretched):
    alfalfa_score, garbanzo_score = (
        probability(stretched[crop]) for crop in ("alfalfa", "garbanzo")
    )
    errors = int(alfalfa_score >= 0.5), int(garbanzo_score < 0.5)
    expected = (
        2,
        *errors,
        1 - sum(errors) / 2,
        -np.log((1 - alfalfa_score) * garbanzo_score) / 2,
    )
    metrics = collect_sorted_rows(
        crop_classifier.classification_metrics(spark, folder).drop("split")
    )
    assert metrics == [pytest.approx(expected, abs=1e-4)] * 3


def test_predictions_match_across_uploads_downloads_and_streaming(
    spark, folder, cropped
):
    expected = pytest.approx(probability(cropped["alfalfa"]), abs=1e-4)
    uploads_df = crop_classifier.classify_field_photos(spark, folder)
    assert collect_sorted_rows(uploads_df, "upload_id", PROBABILITY) == [
        (1, expected),
        (2, None),
        (3, None),
    ]
    latest_uploads_df = streams.stream_photo_uploads(spark, folder)
    assert collect_sorted_rows(latest_uploads_df, "upload_id", PROBABILITY) == [
        (1, expected),
        (3, None),
    ]
    downloads_df = downloads.download_and_classify(spark, folder)
    assert collect_sorted_rows(downloads_df, "file_name", PROBABILITY) == [
        ("5.jpg", expected),
        ("6.jpg", None),
    ]


@pytest.mark.parametrize(
    "query",
    [crop_classifier.train_crop_classifier, crop_classifier.raw_photos_to_classifier],
)
def test_trained_classifiers_predict_both_classes_correctly(spark, folder, query):
    predictions = collect_sorted_rows(
        query(spark, folder), "class_name", "predicted_label"
    )
    assert set(predictions) == {(crop, crop) for crop in FILES}


def test_hyperparameter_sweep_losses_match_learning_curve(spark, folder):
    curve = crop_classifier.classifier_learning_curve(spark, folder).filter(
        "split = 'val'"
    )
    losses = dict(collect_sorted_rows(curve, "epoch", "log_loss"))
    sweep = crop_classifier.classifier_settings_sweep(spark, folder).filter(
        "learning_rate = 0.001"
    )
    assert dict(collect_sorted_rows(sweep, "epochs", "val_log_loss")) == pytest.approx(
        {epochs: losses[epochs] for epochs in (2, 50)}
    )
