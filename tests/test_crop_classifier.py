"""Tests for photo embeddings and crop classifier training and inference."""

import json
from dataclasses import replace

import numpy as np
import pytest

from furrowcast.jobs import crop_classifier as jobs
from furrowcast.learning import classifier
from furrowcast.learning.backbones import OnnxBackbone, PatchBackbone
from furrowcast.learning.classifier import PROBABILITY, CropClassifier
from furrowcast.learning.matrices import sigmoid
from furrowcast.learning.model import CLASSIFIER, Layer, Model, read_catalogue
from furrowcast.plans.crop_classifier import train_on_pretrained_backbone
from furrowcast.sources.tables import read_table
from tests.pictures import (
    CROP_COLOURS,
    make_crop_photo,
    exif,
    noise,
    make_photo_source,
    png,
    random_backbone,
    reference_embedding,
    reference_lanczos,
    reference_bilinear_resize,
)
from tests.support import collect_sorted_rows, to_pandas

BACKBONE = PatchBackbone(random_backbone())

# Synthetic photos, plus one corrupt file and one photo whose class is not in the train split.
PRESPLIT_FILES = {
    f"{split}/{crop}/{seed}.png": make_crop_photo(crop, seed)
    for split, seeds in {
        "train": range(30),
        "val": range(30, 36),
        "test": range(36, 42),
    }.items()
    for crop in CROP_COLOURS
    for seed in seeds
} | {"train/alfalfa/cut.png": b"\x89PNG", "test/wheat/1.png": png(noise(4, 4))}


def make_labelled_photos(spark, files):
    return jobs.LabelledPhotos.of_folders(make_photo_source(spark, files))


def test_embedding_is_mean_pooled_over_patches(spark):
    files_df = make_photo_source(spark, {"a": png(noise(5, 9))}).listing
    expected = reference_embedding(
        reference_bilinear_resize(noise(5, 9), 160), BACKBONE.model
    )
    np.testing.assert_allclose(
        classifier.embed_photos(files_df, BACKBONE).first().embedding,
        expected,
        atol=1e-5,
    )


def test_classify_applies_dataset_preprocessing_and_flags_unreadable_uploads(spark):
    weights = np.linspace(-1, 1, 12)
    head = Model(
        "head",
        CLASSIFIER,
        [Layer("sigmoid", [weights.tolist()], [0.2])],
        class_names=["a", "b"],
    )
    rotated_png = png(noise(6, 10), chunks={b"eXIf": exif(3)})
    uploads_df = make_photo_source(
        spark, {"bad": b"<html>", "good": rotated_png}
    ).listing.drop("size_bytes")

    preprocessed = reference_lanczos(np.rot90(noise(6, 10), 2)[:, 2:8], 160).round()
    p = sigmoid(weights @ reference_embedding(preprocessed, BACKBONE.model) + 0.2)
    invalid_row, valid_row = collect_sorted_rows(
        CropClassifier(BACKBONE, head).classify(uploads_df)
    )
    assert invalid_row == ("bad", False, None, None, None)
    assert valid_row == pytest.approx(
        ("good", True, "ab"[int(p >= 0.5)], max(p, 1 - p), p), abs=1e-4
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("classifier")


@pytest.fixture(scope="module")
def trained(spark, output):
    return jobs.train_crop_classifier(
        make_labelled_photos(spark, PRESPLIT_FILES), BACKBONE, str(output)
    )


def test_classifier_is_accurate_on_held_out_photos(spark, trained, output):
    assert (
        trained.test_metrics["n_photos"] == 12
        and trained.test_metrics["accuracy"] > 0.9
    )
    assert (
        trained.verdicts.where(f"{PROBABILITY} BETWEEN 0 AND 1").count()
        == len(PRESPLIT_FILES) - 1
    )
    assert json.loads((output / "class_names.json").read_text()) == [
        "alfalfa",
        "garbanzo",
    ]
    unreadable_df = spark.read.parquet(str(output / "unreadable_files"))
    assert collect_sorted_rows(unreadable_df, "path") == [("train/alfalfa/cut.png",)]
    catalogue = read_catalogue(spark, str(output / "saved_models.parquet"))
    assert CropClassifier.load(catalogue) == trained.classifier


def test_final_epoch_metrics_match_saved_model(trained):
    curve = to_pandas(trained.learning_curve, "split", "epoch").set_index(
        ["split", "epoch"]
    )
    assert len(curve) == 100 and curve.log_loss["train"].is_monotonic_decreasing
    final_metrics_df = classifier.metrics_by_split(
        trained.verdicts.where("split != 'test'"), list(CROP_COLOURS)
    )
    for split, *metrics in collect_sorted_rows(
        final_metrics_df, "split", "n_photos", "accuracy", "log_loss"
    ):
        assert curve.loc[split, 50].tolist() == pytest.approx(metrics)


def test_weights_depend_only_on_train_split(spark, trained, tmp_path):
    train_files = {
        path: PRESPLIT_FILES[path]
        for path in reversed(PRESPLIT_FILES)
        if "train/" in path
    }
    retrained = jobs.train_crop_classifier(
        make_labelled_photos(spark, train_files), BACKBONE, str(tmp_path)
    )
    assert retrained.classifier.head == trained.classifier.head
    assert retrained.test_metrics is None


def test_per_epoch_augmentation_produces_distinct_embeddings(spark, tmp_path):
    settings = jobs.TrainingSettings(epochs=5, fresh_alterations=True)
    photos = make_labelled_photos(spark, PRESPLIT_FILES)
    result = jobs.train_crop_classifier(photos, BACKBONE, str(tmp_path), settings)
    assert result.test_metrics["accuracy"] > 0.9
    augmented_df = spark.read.parquet(str(tmp_path / "embeddings.parquet")).where(
        "copy_no > 0"
    )
    assert collect_sorted_rows(augmented_df.groupBy("copy_no").count()) == [
        (n, 60) for n in range(1, 6)
    ]
    assert augmented_df.select("embedding").distinct().count() == 5 * 60


def test_training_rejects_more_than_two_classes(spark, tmp_path):
    three_class_photos = make_labelled_photos(
        spark, {f"train/{name}/1.png": png(noise(2, 2)) for name in "abc"}
    )
    with pytest.raises(ValueError, match="two classes"):
        jobs.train_crop_classifier(three_class_photos, BACKBONE, str(tmp_path))


def test_hyperparameter_sweep_selects_lowest_validation_loss(spark, tmp_path):
    embeddings = jobs.store_embeddings(
        make_labelled_photos(spark, PRESPLIT_FILES), BACKBONE, str(tmp_path)
    )
    sweep = to_pandas(
        jobs.sweep_classifier_settings(embeddings, list(CROP_COLOURS)), "val_log_loss"
    )
    assert sweep.best.tolist() == [True] + [False] * 5
    assert sweep.iloc[0, :5].tolist() == [0.01, 50, 60, 12, 1.0]


def test_trains_classifier_from_raw_photos_in_one_run(spark, tmp_path):
    raw_files = {
        path.split("/", 1)[1]: content for path, content in PRESPLIT_FILES.items()
    }
    result = jobs.train_from_raw_photos(
        make_photo_source(spark, raw_files), BACKBONE, str(tmp_path)
    )
    assert result.verdicts.count() == 84 and result.test_metrics["accuracy"] > 0.9


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protocol buffer message."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def make_onnx_model(operator, input_shape, weights):
    """Build a single-operator ONNX model, encoded manually to avoid a builder dependency."""
    shape = encode_protobuf(*[(1, encode_protobuf((1, size))) for size in input_shape])
    graph = encode_protobuf(
        (1, encode_protobuf((1, b"x"), (1, b"w"), (2, b"y"), (4, operator))),
        (2, b"network"),
        (
            5,
            encode_protobuf(
                *[(1, size) for size in weights.shape],
                (2, 1),
                (8, b"w"),
                (9, weights.tobytes()),
            ),
        ),
        (
            11,
            encode_protobuf(
                (1, b"x"),
                (2, encode_protobuf((1, encode_protobuf((1, 1), (2, shape))))),
            ),
        ),
        (
            12,
            encode_protobuf(
                (1, b"y"), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
            ),
        ),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.mark.parametrize("channels_first", [True, False])
def test_onnx_backbone_pools_channels_first_and_channels_last(
    spark, tmp_path, channels_first
):
    pytest.importorskip("onnxruntime")
    weights = np.random.default_rng(0).normal(size=(1280, 3)).astype(np.float32)
    if channels_first:
        model_bytes = make_onnx_model(
            b"Conv", (1, 3, 16, 16), weights[:, :, None, None]
        )
    else:
        model_bytes = make_onnx_model(b"MatMul", (1, 16, 16, 3), weights.T)
    (tmp_path / "network.onnx").write_bytes(model_bytes)

    files_df = make_photo_source(spark, {"a": png(noise(16, 16))}).listing
    embeddings_df = classifier.embed_photos(
        files_df, OnnxBackbone.from_file(f"{tmp_path}/network.onnx", 16)
    )
    expected = weights @ (noise(16, 16).mean(axis=(0, 1)) / 127.5 - 1)
    np.testing.assert_allclose(embeddings_df.first().embedding, expected, atol=1e-5)


def test_saved_classifier_restores_backbone_and_rejects_mismatches(
    spark, data_dir, tmp_path
):
    backbones_df = read_table(spark, data_dir, "pretrained_backbones")
    narrow, wide = (
        OnnxBackbone.from_table(backbones_df, f"{n}_backbone")
        for n in ("narrow", "wide")
    )
    settings = jobs.TrainingSettings(epochs=2)
    jobs.train_crop_classifier(
        make_labelled_photos(spark, PRESPLIT_FILES), narrow, str(tmp_path), settings
    )
    catalogue = read_catalogue(spark, str(tmp_path / "saved_models.parquet"))
    loaded = CropClassifier.load(catalogue)
    assert loaded.backbone == narrow and loaded.backbone.image_size == 96
    for mismatched_backbone in (
        replace(wide, image_size=96),
        replace(narrow, image_size=160),
    ):
        with pytest.raises(ValueError, match="another backbone"):
            CropClassifier.load(catalogue, mismatched_backbone)

    head_without_metadata = replace(loaded.head, backbone_sha256=None, image_size=None)
    photos_df = make_photo_source(spark, {"a": png(noise(4, 4))}).listing
    with pytest.raises(Exception, match="takes 64 values"):
        CropClassifier(wide, head_without_metadata).classify(photos_df).collect()


def test_pretrained_backbone_classifier_is_accurate_and_labels_all_uploads(
    spark, data_dir
):
    predictions = to_pandas(train_on_pretrained_backbone(spark, data_dir), "path")
    held_out = predictions[predictions.split.isin(["val", "test"])]
    assert (held_out.class_name == held_out.predicted_label).mean() >= 0.75
    n_uploads = read_table(spark, data_dir, "field_photos").count()
    assert (
        predictions.path.is_unique and (predictions.split == "field").sum() == n_uploads
    )
