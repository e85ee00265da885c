"""Evaluation metrics as aggregate expressions, usable with any grouping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

DECISION_THRESHOLD = 0.5
PROBABILITY_MARGIN = 1e-7


def named(
    columns: Mapping[str, Column], names: Sequence[str] | None = None
) -> list[Column]:
    """Alias the selected columns (all by default) by their keys, for use in `agg` or `select`."""
    return [columns[name].alias(name) for name in names or columns]


def regression_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for MAE, MSE, RMSE, R2, RMSLE and MAPE.

    R2 is null for a single row. For a constant target it is 1 if every prediction is exact and
    0 otherwise. MAPE excludes rows whose actual value is 0.
    """
    error = predicted - actual
    abs_error = F.abs(error)
    mse = avg(error * error)
    log_error = log1p(F.abs(predicted)) - log1p(F.abs(actual))
    r2 = (
        when(count(error) < 2, None)
        .when(F.min(actual) == F.max(actual), (avg(abs_error) == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(actual)))
    )
    return {
        "mae": avg(abs_error),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": r2,
        "rmsle": sqrt(avg(log_error * log_error)),
        "mape": avg(try_divide(abs_error, F.abs(actual))),
    }


def classification_metrics(label: Column, probability: Column) -> dict[str, Column]:
    """Return error counts, accuracy and log loss for class 1 probabilities against 0/1 labels."""
    is_positive = label == 1
    predicted_positive = probability >= DECISION_THRESHOLD
    clipped = least(
        greatest(probability, lit(PROBABILITY_MARGIN)), lit(1 - PROBABILITY_MARGIN)
    )
    return {
        "n_photos": count(label),
        "false_class_1": count_if(predicted_positive & ~is_positive),
        "false_class_0": count_if(is_positive & ~predicted_positive),
        "accuracy": avg((is_positive == predicted_positive).cast("double")),
        "log_loss": avg(
            -log(when(is_positive, clipped).when(~is_positive, 1 - clipped))
        ),
    }


def binary_decision(
    probability: Column, class_names: Sequence[str]
) -> dict[str, Column]:
    """Return the predicted class and its probability. Exactly 0.5 is class 1; nulls propagate."""
    is_positive = probability >= DECISION_THRESHOLD
    return {
        "predicted_label": when(is_positive, class_names[1]).when(
            ~is_positive, class_names[0]
        ),
        "confidence": greatest(probability, 1 - probability),
    }
