"""Train, evaluate and save the crop classifier."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from furrowcast.columns import DEFAULT_SEED
from furrowcast.jobs.image_dataset import (
    DatasetSettings,
    PreparedDataset,
    build_image_dataset,
    quarantine_unreadable,
)
from furrowcast.learning.backbones import Backbone
from furrowcast.learning.classifier import (
    EPOCHS,
    HEAD_MODEL,
    CropClassifier,
    embed_photos,
    evaluate_units,
    learning_curve,
    metrics_by_split,
    require_two_classes,
    train_units,
    with_class_predictions,
)
from furrowcast.learning.learners import SigmoidUnit
from furrowcast.learning.model import CLASSIFIER, Model, read_catalogue, save_models
from furrowcast.learning.sharded_training import SHARD_ROWS
from furrowcast.operators.photo_classes import sorted_images, train_classes
from furrowcast.operators.photos import (
    AUGMENTED_COPIES,
    Loader,
    load_prepared,
    load_stretched,
)
from furrowcast.sources.files import join_path, write_json
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.tables import (
    create_local_df,
    repartition_small_scan,
    table_path,
    write_parquet,
)

log = logging.getLogger(__name__)

CLASS_NAMES_FILE = "class_names.json"


@dataclass(frozen=True)
class LabelledPhotos:
    """Photos with `path`, `split` and `class_name` columns, plus a loader for their pixels."""

    photos: DataFrame
    class_names: list[str]
    load: Loader

    @classmethod
    def of_folders(cls, source: PhotoSource) -> "LabelledPhotos":
        """Load photos from a split/class directory tree, which must include a train folder."""
        class_names = list(train_classes(source.listing))
        photos = source.read(sorted_images(source.listing).drop("size_bytes"))
        return cls(photos, class_names, load_stretched)

    @classmethod
    def of_dataset(cls, dataset: PreparedDataset) -> "LabelledPhotos":
        """Load photos from a prepared dataset."""
        class_names = list(
            train_classes(dataset.manifest.selectExpr("output_path AS path"))
        )
        return cls(
            repartition_small_scan(dataset.stored_images), class_names, load_prepared
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration: the sigmoid unit, epoch count and data augmentation.

    By default, every epoch reuses the same `altered_copies` augmentations of each training photo.
    With `fresh_alterations`, each epoch uses one new augmentation per photo, so the backbone runs
    once per photo per epoch. See `train_units` and `train_sharded` for `standardise` and
    `shard_rows`.
    """

    unit: SigmoidUnit = SigmoidUnit()
    epochs: int = EPOCHS
    altered_copies: int = AUGMENTED_COPIES
    standardise: bool = True
    shard_rows: int = SHARD_ROWS
    fresh_alterations: bool = False


@dataclass(frozen=True)
class TrainedClassifier:
    """The classifier reloaded from storage, with its predictions for all unaugmented photos."""

    classifier: CropClassifier
    verdicts: DataFrame
    learning_curve: DataFrame
    test_metrics: dict[str, float] | None


def store_embeddings(
    labelled: LabelledPhotos,
    backbone: Backbone,
    output: str,
    train_copies: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write and return embeddings for the readable photos and augmented training copies."""
    embeddings = embed_photos(
        labelled.photos, backbone, labelled.load, train_copies=train_copies, seed=seed
    )
    columns = [
        "path",
        "split",
        "class_name",
        "readable",
        "error",
        "copy_no",
        "embedding",
    ]
    stored_embeddings = write_parquet(
        embeddings.select(*columns), table_path(output, "embeddings")
    )
    quarantine_unreadable(stored_embeddings, output)
    return stored_embeddings.filter("readable")


def train_crop_classifier(
    labelled: LabelledPhotos,
    backbone: Backbone,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainedClassifier:
    """Fit a head on the train split; save it with class names, learning curve and test metrics."""
    spark = labelled.photos.sparkSession
    class_names = labelled.class_names
    unit = settings.unit
    augment_per_epoch = settings.fresh_alterations
    n_copies = settings.epochs if augment_per_epoch else settings.altered_copies
    require_two_classes(class_names)
    embeddings = store_embeddings(labelled, backbone, output, n_copies, unit.seed)
    training_input = embeddings.filter("copy_no > 0") if n_copies else embeddings
    (history,) = train_units(
        training_input,
        class_names,
        [unit],
        settings.epochs,
        settings.standardise,
        settings.shard_rows,
        augment_per_epoch,
    )

    head = Model(
        HEAD_MODEL, CLASSIFIER, unit.layers(history[-1]), class_names=class_names
    )
    models_path = table_path(output, "saved_models")
    save_models(spark, CropClassifier(backbone, head).models(), models_path)
    write_json(spark, class_names, join_path(output, CLASS_NAMES_FILE))
    curve = learning_curve(embeddings, class_names, history)
    curve = write_parquet(curve, table_path(output, "learning_curve"))

    classifier = CropClassifier.load(read_catalogue(spark, models_path), backbone)
    predictions = with_class_predictions(
        embeddings.filter("copy_no = 0"), classifier.head
    )
    metrics_row = (
        metrics_by_split(predictions.filter("split = 'test'"), class_names)
        .drop("split")
        .first()
    )
    test_metrics = metrics_row.asDict() if metrics_row else None
    write_json(spark, test_metrics, join_path(output, "test_metrics.json"))
    log.info("Test result: %s", test_metrics or "there are no test photos")
    return TrainedClassifier(classifier, predictions, curve, test_metrics)


def train_from_raw_photos(
    source: PhotoSource,
    backbone: Backbone,
    output: str,
    training_settings: TrainingSettings = TrainingSettings(),
    dataset_settings: DatasetSettings = DatasetSettings(),
    overwrite: bool = False,
) -> TrainedClassifier:
    """Prepare the dataset in `output`, then train on it.

    To retrain without rebuilding the dataset, pass `PreparedDataset.read(spark, output)` through
    `LabelledPhotos.of_dataset` to `train_crop_classifier`.
    """
    dataset = build_image_dataset(source, output, dataset_settings, overwrite)
    labelled = LabelledPhotos.of_dataset(dataset)
    return train_crop_classifier(labelled, backbone, output, training_settings)


def sweep_classifier_settings(
    embeddings: DataFrame,
    class_names: Sequence[str],
    learning_rates: Sequence[float] = (0.0001, 0.001, 0.01),
    epoch_counts: Sequence[int] = (2, 50),
) -> DataFrame:
    """Grid-search learning rates and epoch counts, returning validation accuracy and loss.

    `best` marks the lowest loss, with ties broken by fewer epochs, then the lower learning rate.
    All rates are trained together, and shorter runs reuse checkpoints from the longest run.
    """
    units = [SigmoidUnit(learning_rate=rate) for rate in learning_rates]
    histories = train_units(embeddings, class_names, units, max(epoch_counts))
    candidates = {
        (rate, epochs): history[epochs - 1]
        for rate, history in zip(learning_rates, histories)
        for epochs in epoch_counts
    }
    train_val_df = embeddings.filter("split != 'test'")
    metrics = evaluate_units(
        train_val_df, class_names, np.array([*candidates.values()])
    ).collect()
    results = {(row.candidate, row.split): row for row in metrics}
    if (0, "val") not in results:
        raise ValueError(
            "Settings cannot be compared without labelled validation photos"
        )

    records = []
    for index, (rate, epochs) in enumerate(candidates):
        train = results[index, "train"]
        val = results[index, "val"]
        records.append(
            (rate, epochs, train.n_photos, val.n_photos, val.accuracy, val.log_loss)
        )
    best = min(records, key=lambda record: (record[-1], record[1], record[0]))
    return create_local_df(
        embeddings.sparkSession,
        [(*record, record is best) for record in records],
        """learning_rate double, epochs int, n_train long, n_val long,
        val_accuracy double, val_log_loss double, best boolean""",
    )
