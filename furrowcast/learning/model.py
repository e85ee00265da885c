"""The library's common model format: input scaling followed by dense layers."""

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from furrowcast.sources.tables import (
    collect_bounded,
    create_local_df,
    read_input,
    write_parquet,
)

IRRIGATION = "irrigation"
BACKBONE = "backbone"
CLASSIFIER = "classifier"
MAX_MODELS_PER_TASK = 1000

MODEL_SCHEMA = """
    model_name string, task string, features array<string>,
    means array<double>, scales array<double>,
    layers array<struct<activation string, weights array<array<double>>, bias array<double>>>,
    class_names array<string>, backbone_sha256 string, image_size int, onnx_backbone binary
"""
_OPTIONAL_COLUMNS = ("backbone_sha256", "image_size", "onnx_backbone")


@dataclass(frozen=True)
class Layer:
    """A dense layer with a linear, relu or sigmoid activation.

    out[j] = activation(bias[j] + sum of weights[j][i] * in[i])
    """

    activation: str
    weights: list[list[float]]
    bias: list[float]


@dataclass(frozen=True)
class Model:
    """Model weights with the features, scaling and class names needed for inference.

    Input i is (features[i] - means[i]) / scales[i]. A model without features takes a vector. A
    classifier head also records its backbone's digest and image size, and stores the backbone
    itself if it is an ONNX model.
    """

    name: str
    task: str
    layers: list[Layer]
    features: list[str] = field(default_factory=list)
    means: list[float] = field(default_factory=list)
    scales: list[float] = field(default_factory=list)
    class_names: list[str] = field(default_factory=list)
    backbone_sha256: str | None = None
    image_size: int | None = None
    onnx_backbone: bytes | None = field(default=None, repr=False)

    @property
    def n_weights(self) -> int:
        """The total number of weights across all layers."""
        return sum(len(unit) for layer in self.layers for unit in layer.weights)


def save_models(spark: SparkSession, models: Sequence[Model], path: str) -> None:
    """Write a model catalogue: a Parquet table with MODEL_SCHEMA and one row per model."""
    rows = [
        (
            model.name,
            model.task,
            model.features,
            model.means,
            model.scales,
            [dataclasses.asdict(layer) for layer in model.layers],
            model.class_names,
            *[getattr(model, name) for name in _OPTIONAL_COLUMNS],
        )
        for model in models
    ]
    write_parquet(create_local_df(spark, rows, MODEL_SCHEMA), path)


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue of saved models at `path`."""
    return read_input(
        spark, path, "catalogue of saved models", ["model_name", "task", "layers"]
    )


def load_models(catalogue_df: DataFrame, task: str) -> list[Model]:
    """Load all models for `task` from a catalogue, sorted by name."""
    models_df = catalogue_df.filter(col("task") == task)
    return _collect_models(models_df, MAX_MODELS_PER_TASK, f"for the task '{task}'")


def load_model(catalogue_df: DataFrame, name: str) -> Model:
    """Load a model from a catalogue by name."""
    return _collect_models(
        catalogue_df.filter(col("model_name") == name), 1, f"named '{name}'"
    )[0]


def linear_terms(catalogue_df: DataFrame) -> DataFrame:
    """Return a row per feature, plus an 'intercept' row, for each single-layer irrigation model."""
    terms_expr = """
        inline(arrays_zip(
            array_append(features, 'intercept'), concat(layers[0].weights[0], layers[0].bias),
            means, scales
        )) AS (term, coefficient, feature_mean, feature_scale)
    """
    linear_df = catalogue_df.filter((col("task") == IRRIGATION) & (size("layers") == 1))
    return linear_df.selectExpr("model_name", terms_expr)


def _collect_models(models_df: DataFrame, limit: int, description: str) -> list[Model]:
    rows = collect_bounded(models_df, limit, f"saved model(s) {description}")
    if not rows:
        raise ValueError(f"There is no saved model {description}")
    models = [
        Model(
            name=row.model_name,
            task=row.task,
            layers=[
                Layer(layer.activation, layer.weights, layer.bias)
                for layer in row.layers
            ],
            features=row.features,
            means=row.means,
            scales=row.scales,
            class_names=row.class_names,
            **{name: row[name] for name in _OPTIONAL_COLUMNS if name in row},
        )
        for row in rows
    ]
    return sorted(models, key=lambda model: model.name)
