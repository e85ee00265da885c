"""A binary photo classifier: one sigmoid unit trained on embeddings from a frozen backbone."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, posexplode, raise_error, when

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.draws import random_bits
from furrowcast.functions.metrics import binary_decision, classification_metrics, named
from furrowcast.imaging.geometry import normalise_pixels
from furrowcast.learning.backbones import (
    Backbone,
    Embedder,
    OnnxBackbone,
    PatchBackbone,
)
from furrowcast.learning.learners import SigmoidUnit
from furrowcast.learning.matrices import matrix_to_arrow, arrow_to_matrix, sigmoid
from furrowcast.learning.model import Model, load_model
from furrowcast.learning.scaling import VectorScaling
from furrowcast.learning.scoring import apply_layers
from furrowcast.learning.sharded_training import SHARD_ROWS, train_sharded
from furrowcast.operators.photo_classes import class_label
from furrowcast.operators.photos import (
    IMAGE_SIZE,
    Loader,
    Photo,
    alterations,
    apply_augmentation,
    load_cropped,
    load_stretched,
    map_photos,
)

BACKBONE_MODEL = "photo_backbone"
HEAD_MODEL = "crop_head"
PROBABILITY = "raw_probability_class_1"
PREDICTION_COLUMNS = ["readable", "predicted_label", "confidence", PROBABILITY]
EPOCHS = 50

_EMBEDDING_BATCH_SIZE = 16


def require_two_classes(class_names: Sequence[str]) -> None:
    """Raise ValueError unless there are exactly two classes, as a sigmoid head requires."""
    if len(class_names) != 2:
        raise ValueError(
            f"The classifier needs exactly two classes, but there are {class_names}"
        )


def embed_photos(
    photos_df: DataFrame,
    backbone: Backbone,
    loader: Loader = load_stretched,
    train_copies: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute an `embedding` for each photo, with `copy_no` 0 marking the original.

    Photos whose `split` is 'train' also get a row for each of `train_copies` augmented copies.
    Materializing these embeddings avoids rerunning the backbone in every epoch.
    """
    embedder_cache: list[Embedder] = []

    def generate_copies(photo: Photo) -> Iterator[dict[str, Any]]:
        image = loader(photo, backbone.image_size)
        for copy_no, augmentation in enumerate(
            [None, *(photo.get("alterations") or [])]
        ):
            yield dict(copy_no=copy_no, square=image, alteration=augmentation)

    def preprocess(record: dict[str, Any]) -> np.ndarray:
        """Augment and normalise an image. Deferred until its batch runs to limit memory use."""
        image = record.pop("square")
        augmentation = record.pop("alteration")
        return normalise_pixels(
            apply_augmentation(image, augmentation) if augmentation else image
        )

    def add_embeddings(records: list[dict[str, Any]]) -> None:
        if not embedder_cache:
            embedder_cache.append(backbone.load())
        for batch in batched(records, _EMBEDDING_BATCH_SIZE):
            embeddings = embedder_cache[0](np.stack([*map(preprocess, batch)]))
            for record, embedding in zip(batch, np.float32(embeddings)):
                record["embedding"] = embedding

    if train_copies:
        augmentations = when(col("split") == "train", alterations(train_copies, seed))
        photos_df = photos_df.withColumn("alterations", augmentations)
    drop_cols = ["content", "pixels", "packed_pixels", "alterations"]
    return map_photos(
        photos_df,
        generate_copies,
        "copy_no int, embedding array<float>",
        drop_cols,
        add_embeddings,
    )


def with_class_predictions(embeddings_df: DataFrame, head: Model) -> DataFrame:
    """Add the head's class 1 probability, the predicted label and its confidence."""
    probability = apply_layers(col("embedding"), head.layers)[0]
    input_dim = len(head.layers[0].weights[0])
    dim_error = raise_error(
        f"The head takes {input_dim} values, and the backbone gives another number"
    )
    validated = when(array_size("embedding") == input_dim, probability).otherwise(
        dim_error
    )
    scored_df = embeddings_df.withColumn(
        PROBABILITY, when(col("embedding").isNotNull(), validated)
    )
    return scored_df.withColumns(binary_decision(col(PROBABILITY), head.class_names))


def metrics_by_split(scored_df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Compute misclassifications, accuracy and loss per `split`, ignoring unknown classes."""
    labelled_df = scored_df.withColumn("label", class_label(class_names)).filter(
        "label IS NOT NULL"
    )
    metrics = classification_metrics(col("label"), col(PROBABILITY))
    return labelled_df.groupBy("split").agg(*named(metrics))


@dataclass(frozen=True)
class CropClassifier:
    """A backbone and the classification head trained on its embeddings."""

    backbone: Backbone
    head: Model

    def __post_init__(self) -> None:
        trained_on = (self.head.backbone_sha256, self.head.image_size)
        if trained_on not in [
            (None, None),
            (self.backbone.sha256, self.backbone.image_size),
        ]:
            raise ValueError(
                "The classifier was trained on another backbone or image size"
            )

    @classmethod
    def load(
        cls, catalogue_df: DataFrame, backbone: Backbone | None = None
    ) -> "CropClassifier":
        """Load the classifier from a catalogue. Pass `backbone` if it is not stored there."""
        head = load_model(catalogue_df, HEAD_MODEL)
        require_two_classes(head.class_names)
        size = head.image_size or IMAGE_SIZE
        if backbone is None and head.onnx_backbone:
            backbone = OnnxBackbone(bytes(head.onnx_backbone), size)
        return cls(
            backbone or PatchBackbone(load_model(catalogue_df, BACKBONE_MODEL), size),
            head,
        )

    def models(self) -> list[Model]:
        """Return the catalogue entries that `load` needs to restore this classifier."""
        backbone = self.backbone
        head = replace(
            self.head, backbone_sha256=backbone.sha256, image_size=backbone.image_size
        )
        if isinstance(backbone, OnnxBackbone):
            return [replace(head, onnx_backbone=backbone.content)]
        if isinstance(backbone, PatchBackbone):
            return [head, replace(backbone.model, name=BACKBONE_MODEL)]
        return [head]

    def classify(self, photos_df: DataFrame) -> DataFrame:
        """Classify photos, replacing `content` with PREDICTION_COLUMNS.

        Preprocessing matches the dataset builder. Unreadable photos keep their rows, with nulls
        for the label and probabilities.
        """
        embeddings_df = embed_photos(photos_df, self.backbone, load_cropped)
        return with_class_predictions(embeddings_df, self.head).select(
            *photos_df.drop("content").columns, *PREDICTION_COLUMNS
        )


def _select_labelled_rows(
    embeddings_df: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    require_two_classes(class_names)
    return embeddings_df.withColumn("y", class_label(class_names)).filter(
        "y IS NOT NULL AND readable"
    )


def train_units(
    embeddings_df: DataFrame,
    class_names: Sequence[str],
    units: Sequence[SigmoidUnit],
    epochs: int,
    standardise: bool = True,
    shard_rows: int = SHARD_ROWS,
    copy_per_epoch: bool = False,
) -> list[np.ndarray]:
    """Train each unit on the 'train' split and return its parameters after every epoch.

    Embeddings are not zero-centred and vary in scale, which slows convergence considerably. With
    `standardise`, units train on standardised embeddings, so dropout replaces a value with its
    mean, and the scaling is folded back into the weights. Otherwise they train on raw embeddings.

    Every epoch uses all rows by default. With `copy_per_epoch`, epoch n uses only the rows whose
    `copy_no` is n.
    """
    train_df = _select_labelled_rows(embeddings_df, class_names).filter(
        "split = 'train'"
    )
    scaler = VectorScaling.fit(train_df, "embedding") if standardise else None
    key = random_bits(
        units[0].seed, "shard", ["path"] if copy_per_epoch else ["path", "copy_no"]
    )
    x = scaler.z_scores("embedding") if scaler else col("embedding")
    epoch_cols = [(col("copy_no") - 1).alias("epoch")] if copy_per_epoch else []
    examples_df = train_df.select(key.alias("key"), x.alias("x"), "y", *epoch_cols)
    histories = train_sharded(examples_df, units, epochs, shard_rows)
    return [*map(scaler.fold_into, histories)] if scaler else histories


def evaluate_units(
    embeddings_df: DataFrame, class_names: Sequence[str], candidates: np.ndarray
) -> DataFrame:
    """Compute metrics per `split` for each row of parameters in `candidates`.

    The `candidate` column holds the zero-based row index. Each batch of photos is scored against
    all candidates in a single matrix multiplication.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = (
                arrow_to_matrix(batch["embedding"]) @ candidates[:, :-1].T
                + candidates[:, -1]
            )
            probabilities = matrix_to_arrow(sigmoid(logits))
            yield batch.select(["split", "y"]).append_column(
                "probabilities", probabilities
            )

    return (
        _select_labelled_rows(embeddings_df, class_names)
        .select("split", "y", "embedding")
        .mapInArrow(score_batches, "split string, y int, probabilities array<double>")
        .select(
            "split", "y", posexplode("probabilities").alias("candidate", "probability")
        )
        .groupBy("candidate", "split")
        .agg(*named(classification_metrics(col("y"), col("probability"))))
    )


def learning_curve(
    embeddings_df: DataFrame, class_names: Sequence[str], history: np.ndarray
) -> DataFrame:
    """Compute per-epoch accuracy and loss on the unaugmented 'train' and 'val' photos."""
    eval_df = embeddings_df.filter("copy_no = 0 AND split IN ('train', 'val')")
    return evaluate_units(eval_df, class_names, history).selectExpr(
        "candidate + 1 AS epoch", "split", "n_photos", "accuracy", "log_loss"
    )
