"""Queries that embed photos, train the crop classifier or apply the saved one."""

from pyspark.sql import DataFrame, SparkSession

from furrowcast.jobs import crop_classifier as jobs
from furrowcast.learning import classifier
from furrowcast.learning.backbones import OnnxBackbone, PatchBackbone
from furrowcast.learning.classifier import (
    BACKBONE_MODEL,
    PROBABILITY,
    PREDICTION_COLUMNS,
    CropClassifier,
)
from furrowcast.learning.learners import SigmoidUnit
from furrowcast.learning.model import load_model
from furrowcast.plans.irrigation_models import saved_models
from furrowcast.plans.photos import load_labelled_photos, raw_photos
from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.tables import read_table, repartition_small_scan

PRETRAINED_BACKBONE = "wide_backbone"


def _backbone(spark: SparkSession, data_dir: str) -> PatchBackbone:
    return PatchBackbone(load_model(saved_models(spark, data_dir), BACKBONE_MODEL))


def _embeddings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    dataset = load_labelled_photos(spark, data_dir)
    output = scratch_path(spark, "embeddings")
    return (
        jobs.store_embeddings(dataset, _backbone(spark, data_dir), output),
        dataset.class_names,
    )


def embed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store an embedding for each labelled photo using the saved backbone."""
    embeddings, _ = _embeddings(spark, data_dir)
    norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS embedding_norm"
    return embeddings.selectExpr("path", "split", "class_name", "embedding", norm)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's accuracy, loss and error breakdown per split."""
    model = CropClassifier.load(saved_models(spark, data_dir))
    embeddings = classifier.embed_photos(
        load_labelled_photos(spark, data_dir).photos, model.backbone
    )
    predictions = classifier.with_class_predictions(
        embeddings.filter("readable"), model.head
    )
    return classifier.metrics_by_split(predictions, model.head.class_names)


def classify_field_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each uploaded field photo with the saved classifier."""
    uploads = read_table(spark, data_dir, "field_photos")
    photos = uploads.selectExpr("upload_id", "site_id", "file_name AS image", "content")
    return CropClassifier.load(saved_models(spark, data_dir)).classify(
        repartition_small_scan(photos)
    )


def train_crop_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the train split and return predictions for all labelled photos."""
    dataset = load_labelled_photos(spark, data_dir)
    output = scratch_path(spark, "classifier")
    result = jobs.train_crop_classifier(dataset, _backbone(spark, data_dir), output)
    return result.verdicts.select(
        "path", "split", "class_name", PROBABILITY, "predicted_label"
    )


def train_on_pretrained_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a classifier with an ONNX backbone, and return its predictions.

    The result covers every labelled photo and every field upload; uploads get the split 'field'.
    """
    backbones = read_table(spark, data_dir, "pretrained_backbones")
    backbone = OnnxBackbone.from_table(backbones, PRETRAINED_BACKBONE)
    output = scratch_path(spark, "classifier")
    result = jobs.train_crop_classifier(
        load_labelled_photos(spark, data_dir), backbone, output
    )
    uploads = read_table(spark, data_dir, "field_photos").selectExpr(
        "concat_ws('/', 'field', upload_id, file_name) AS path",
        "'field' AS split",
        "string(NULL) AS class_name",
        "content",
    )
    field_predictions = CropClassifier.load(saved_models(spark, output)).classify(
        repartition_small_scan(uploads)
    )
    dataset_predictions = result.verdicts.select(
        "path", "split", "class_name", *PREDICTION_COLUMNS
    )
    return dataset_predictions.unionByName(field_predictions)


def raw_photos_to_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a dataset from raw photos, train a classifier and return per-photo predictions."""
    source = raw_photos(spark, data_dir)
    output = scratch_path(spark, "classifier")
    result = jobs.train_from_raw_photos(source, _backbone(spark, data_dir), output)
    return result.verdicts.selectExpr(
        "path AS source_path", "class_name", "split", PROBABILITY, "predicted_label"
    )


def classifier_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and validation accuracy and loss per epoch on the unaugmented photos."""
    embeddings, class_names = _embeddings(spark, data_dir)
    (history,) = classifier.train_units(
        embeddings, class_names, [SigmoidUnit()], classifier.EPOCHS
    )
    return classifier.learning_curve(embeddings, class_names, history)


def classifier_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare learning rates and epoch counts on the validation split."""
    return jobs.sweep_classifier_settings(*_embeddings(spark, data_dir))
