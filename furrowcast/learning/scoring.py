"""Applying models to rows, without a shuffle and for small models without Python."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    exp,
    expr,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from furrowcast.columns import NOISE_RANGES, TARGET
from furrowcast.functions.expressions import (
    array_constant,
    evaluate_once,
    quoted,
    sql_double,
)
from furrowcast.functions.numbers import floor_at_zero, is_complete
from furrowcast.learning.matrices import (
    build_forward_fn,
    matrix_to_arrow,
    arrow_to_matrix,
)
from furrowcast.learning.model import Layer, Model

ACTUAL = "actual_irrigation"
PREDICTED = "predicted_irrigation"

# With more weights than this, the generated method grows too long for the JVM to compile.
MAX_UNROLLED_WEIGHTS = 100

_SQL_ACTIVATIONS = {
    "linear": "{}",
    "relu": "greatest({}, 0D)",
    "sigmoid": "1D / (1D + exp(-({})))",
}
_COLUMN_ACTIVATIONS = {
    "linear": lambda x: x,
    "relu": lambda x: greatest(x, lit(0.0)),
    "sigmoid": lambda x: 1 / (1 + exp(-x)),
}


def apply_layers(vector: Column, layers: Sequence[Layer]) -> Column:
    """The output array of dense layers for an input array."""
    for layer in layers:
        vector = _apply_layer(vector, layer)
    return vector


def _apply_layer(vector: Column, layer: Layer) -> Column:
    units = array_constant(
        [
            {"weights": weights, "bias": bias}
            for weights, bias in zip(layer.weights, layer.bias)
        ],
        "array<struct<weights array<double>, bias double>>",
    )

    def outputs(inputs: Column) -> Column:
        def output(unit: Column) -> Column:
            terms = zip_with(unit["weights"], inputs, lambda weight, x: weight * x)
            total = aggregate(terms, unit["bias"], lambda so_far, term: so_far + term)
            return _COLUMN_ACTIVATIONS[layer.activation](total)

        return transform(units, output)

    # Binding the input to a lambda variable evaluates it once rather than once per unit.
    return transform(array(vector), outputs)[0]


def with_outputs(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add each model's first output, unclipped, under its key; null where a feature is null.

    A feature that the table lacks takes the model's stored mean. The smallest models become
    generated code; the others run together as matrix products on Arrow batches.
    """
    present = set(df.columns)
    unrolled_weights, batched = 0, {}
    for name, model in sorted(models.items(), key=lambda named: named[1].n_weights):
        unrolled_weights += model.n_weights
        if unrolled_weights <= MAX_UNROLLED_WEIGHTS:
            df = _with_unrolled_output(df, model, name)
        else:
            batched[name] = model
    if batched:
        df = _with_batched_outputs(df, batched)
    known = {
        name: is_complete(sorted(present & {*m.features})) for name, m in models.items()
    }
    return df.withColumns({name: when(known[name], col(name)) for name in models})


def _with_unrolled_output(df: DataFrame, model: Model, name: str) -> DataFrame:
    present = set(df.columns)
    values = [
        (
            f"({quoted(feature)} - {sql_double(mean)}) / {sql_double(scale)}"
            if feature in present
            else "0D"
        )
        for feature, mean, scale in zip(
            model.features, model.means, model.scales, strict=True
        )
    ]
    temporaries = []
    for depth, layer in enumerate(model.layers):
        inputs = [f"_input_{depth}_{place}" for place in range(len(values))]
        # Inputs that cannot be null spare the generated code a test before every product.
        defined = [
            f"coalesce({value}, 0D) AS {alias}" for value, alias in zip(values, inputs)
        ]
        df = df.selectExpr("*", *defined)
        temporaries += inputs
        values = [
            _SQL_ACTIVATIONS[layer.activation].format(
                weighted_sum(bias, weights, inputs)
            )
            for weights, bias in zip(layer.weights, layer.bias, strict=True)
        ]
    return df.withColumn(name, expr(values[0])).drop(*temporaries)


def _with_batched_outputs(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    used = sorted(
        {name for model in models.values() for name in model.features} & {*df.columns}
    )
    networks = [(model, build_forward_fn(model.layers)) for model in models.values()]

    @arrow_udf("array<double>")
    def outputs(rows: pa.Array) -> pa.Array:
        columns = dict(zip(used, arrow_to_matrix(rows).T))
        results = []
        for model, network in networks:
            pairs = zip(model.features, model.means)
            x = np.column_stack(
                [columns.get(name, [mean] * len(rows)) for name, mean in pairs]
            )
            results.append(network((x - model.means) / model.scales)[:, 0])
        return matrix_to_arrow(np.column_stack(results))

    inputs = array(*[zeroifnull(name) for name in used]).cast("array<double>")
    picked = {name: col("_outputs")[place] for place, name in enumerate(models)}
    return (
        df.withColumn("_outputs", outputs(inputs)).withColumns(picked).drop("_outputs")
    )


def weighted_sum(bias: float, weights: Sequence[float], columns: Sequence[str]) -> str:
    """SQL for `bias` plus the columns times their weights."""
    terms = [
        f"{sql_double(w)} * {quoted(name)}"
        for w, name in zip(weights, columns, strict=True)
    ]
    return " + ".join([sql_double(bias), *terms])


def predict(df: DataFrame, model: Model) -> DataFrame:
    """Add the irrigation that a model predicts, which is never negative."""
    unclipped = with_outputs(df, {PREDICTED: model})
    return unclipped.withColumn(PREDICTED, evaluate_once(floor_at_zero(col(PREDICTED))))


def predict_with_models(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Every row once per model, with `model_name`, `uses_noise` and the prediction."""
    outputs = {f"_output_{place}": model for place, model in enumerate(models)}
    results = [
        struct(
            lit(model.name).alias("model_name"),
            lit(any(name in NOISE_RANGES for name in model.features)).alias(
                "uses_noise"
            ),
            floor_at_zero(col(output)).alias(PREDICTED),
        )
        for output, model in outputs.items()
    ]
    return with_outputs(df, outputs).select("*", inline(array(*results))).drop(*outputs)


def residuals(
    predicted: DataFrame, keep: Sequence[str], target: str = TARGET
) -> DataFrame:
    """The `keep` columns with the actual value, the prediction and their difference."""
    error = col(PREDICTED) - col(target)
    return predicted.select(
        *keep, col(target).alias(ACTUAL), PREDICTED, error.alias("error")
    )
