"""Softmax regression with elastic-net regularisation on high-dimensional binary features.

Spark ML holds several copies of a dense feature-by-class weight matrix, so it is trained on an
active set of features only. A gradient pass over the remaining features selects which to add.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    row_number,
    size,
    sort_array,
)

from furrowcast.learning.matrices import matrix_to_arrow, arrow_to_matrix
from furrowcast.llm.batches import lists_by_owner, counts_to_offsets, run_starts
from furrowcast.llm.frames import store
from furrowcast.workers import freeze_imports

log = logging.getLogger(__name__)

# The sum of two partial gradients is order-independent, which keeps training deterministic.
_FIT_TASKS = 2
_LOG_ZERO = -1e9


@dataclass(frozen=True)
class RegressionSettings:
    """L1 (`absolute_penalty`) and L2 (`square_penalty`) strengths, and training limits.

    Each of the `selection_rounds` activates the top `features_per_round` features per class by
    gradient magnitude and drops zero-weight features. Each fit runs for at most `iterations`.
    """

    absolute_penalty: float = 1.0
    square_penalty: float = 0.05
    selection_rounds: int = 3
    features_per_round: int = 100
    iterations: int = 30


def probabilities(
    rows: pa.ListArray, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Predict class probabilities for rows given as lists of feature IDs.

    `weights` has one column per class, one row per entry in `features`, and a final bias row.
    """
    return np.exp(_log_probabilities(_feature_indices(rows, features), weights))


def fit_softmax(
    examples: DataFrame,
    n_classes: int,
    settings: RegressionSettings = RegressionSettings(),
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise regularised cross-entropy and return the selected features and their weights.

    `examples` is a materialised sample of bounded size with a unique `key`, a zero-based `label`
    and feature IDs in `has`. Only the data needed for residuals is collected to the driver.

    A feature is eligible only if its gradient magnitude exceeds the L1 penalty. Gradients use the
    current residuals, so later rounds target examples that earlier ones fit poorly. The L1 penalty
    also shrinks weights and flattens probabilities, so a final refit of the active set omits it.
    """
    counts = dict(examples.groupBy("label").count().collect())
    features = np.zeros(0, np.int64)
    priors = np.full((1, n_classes), _LOG_ZERO if counts else 0.0)
    priors[0, [*counts]] = np.log([*counts.values()])
    if len(counts) < 2:
        return features, priors

    weights, index_df = priors, None
    for _ in range(settings.selection_rounds):
        keys, residuals = _residuals(examples, features, weights)
        index_df = index_df or _build_inverted_index(
            examples, keys, settings.absolute_penalty
        )
        if not len(
            added := _select_features_by_gradient(
                index_df, residuals, features, settings
            )
        ):
            break
        features = np.union1d(features, added)
        weights = _fit_weights(examples, features, priors, settings)
        nonzero = weights[:-1].any(axis=1)
        features = features[nonzero]
        weights = weights[np.append(nonzero, True)]
    if not len(features):
        return features, priors
    return features, _fit_weights(
        examples, features, priors, replace(settings, absolute_penalty=0.0)
    )


def _fit_weights(
    examples: DataFrame,
    features: np.ndarray,
    priors: np.ndarray,
    settings: RegressionSettings,
) -> np.ndarray:
    """Fit weights for `features` with Spark ML. Classes with no examples keep their `priors`."""
    labels = np.flatnonzero(priors > _LOG_ZERO).tolist()
    penalty = settings.absolute_penalty + settings.square_penalty

    @arrow_udf("array<string>")
    def to_terms(rows: pa.Array) -> pa.Array:
        return _feature_indices(rows, features).cast(pa.list_(pa.string()))

    vocabulary = [*map(str, range(len(features)))]
    vectoriser = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    label = array_position(lit(labels), col("label").cast("int")) - 1
    train_df = examples.select(
        "key", label.alias("label"), to_terms("has").alias("terms")
    )
    model = LogisticRegression(
        family="multinomial",
        regParam=penalty / examples.count(),
        elasticNetParam=settings.absolute_penalty / penalty,
        standardization=False,
        maxIter=settings.iterations,
    ).fit(
        vectoriser.transform(
            train_df.repartition(_FIT_TASKS, "key").sortWithinPartitions("key")
        )
    )
    log.info(
        "Fitted %d features in %d iterations",
        len(features),
        model.summary.totalIterations,
    )
    weights = np.pad(priors, [(len(features), 0), (0, 0)])
    weights[:, labels] = np.vstack(
        [model.coefficientMatrix.toArray().T, model.interceptVector]
    )
    return weights


def _residuals(
    examples: DataFrame, features: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted example keys and their residuals (probabilities minus one-hot labels)."""
    predict = arrow_udf(
        lambda rows: matrix_to_arrow(probabilities(rows, features, weights)),
        "array<double>",
    )
    scored = (
        examples.select("key", "label", predict("has").alias("p"))
        .toArrow()
        .sort_by("key")
    )
    one_hot = np.eye(weights.shape[1])[scored["label"].to_numpy()]
    return (
        scored["key"].to_numpy(),
        arrow_to_matrix(scored["p"].combine_chunks()) - one_hot,
    )


def _build_inverted_index(
    examples: DataFrame, keys: np.ndarray, l1_penalty: float
) -> DataFrame:
    """Map each `feature` to its examples' indices in `keys` (`holders`), dropping rare features."""

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_indices = np.searchsorted(keys, batch["key"].to_numpy())
            row_indices = key_indices[batch["has"].value_parent_indices().to_numpy()]
            pairs = np.sort(
                batch["has"].flatten().to_numpy().astype(np.int64) << 32 | row_indices
            )
            starts = run_starts(pairs >> 32)
            offsets = np.append(starts, len(pairs)).astype(np.int32)
            posting_lists = pa.ListArray.from_arrays(offsets, pairs.astype(np.int32))
            yield pa.record_batch(
                {"feature": pairs[starts] >> 32, "holders": posting_lists}
            )

    partial_index_df = examples.mapInArrow(
        invert_batches, "feature long, holders array<int>"
    )
    postings = sort_array(flatten(collect_list("holders"))).alias("holders")
    index_df = partial_index_df.repartition("feature").groupBy("feature").agg(postings)
    # Each example adds less than 1 to a gradient, so rare features cannot exceed the L1 penalty.
    return store(index_df.filter(size("holders") > l1_penalty), "feature-holders")


def _select_features_by_gradient(
    index_df: DataFrame,
    residuals: np.ndarray,
    active_set: np.ndarray,
    settings: RegressionSettings,
) -> np.ndarray:
    """Select the top features per class by gradient magnitude, excluding those in `active_set`."""

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in batches:
            features = batch["feature"].to_numpy()
            postings = batch["holders"]
            starts = counts_to_offsets(postings.value_lengths().to_numpy())[:-1]
            gradients = np.abs(
                np.add.reduceat(residuals[postings.flatten().to_numpy()], starts)
            )
            gradients[np.isin(features, active_set)] = 0
            rows, labels = np.nonzero(gradients > settings.absolute_penalty)
            columns = {
                "feature": features[rows],
                "label": labels,
                "slope": gradients[rows, labels],
            }
            yield pa.record_batch(columns)

    rank = row_number().over(
        Window.partitionBy("label").orderBy(desc("slope"), "feature")
    )
    scored_df = index_df.mapInArrow(
        compute_gradients, "feature long, label long, slope double"
    )
    top_df = scored_df.withColumn("rank", rank).filter(
        col("rank") <= settings.features_per_round
    )
    return top_df.select("feature").toArrow()["feature"].to_numpy()


def _feature_indices(rows: pa.ListArray, features: np.ndarray) -> pa.ListArray:
    """Map each row's feature IDs to their indices in `features`, dropping unknown IDs."""
    values = rows.values.to_numpy()
    lookup = np.zeros(max(values.max(initial=0), features.max(initial=0)) + 1, np.int32)
    lookup[features] = np.arange(1, len(features) + 1)
    positions = lookup[values]
    matched = np.flatnonzero(positions)
    row_indices = np.searchsorted(rows.offsets.to_numpy(), matched, side="right") - 1
    return lists_by_owner(
        row_indices, pa.array(positions[matched].astype(np.int64) - 1), len(rows)
    )


def _log_probabilities(rows: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    offsets = rows.offsets.to_numpy()
    positions = rows.values.to_numpy()
    nonempty = np.flatnonzero(np.diff(offsets))
    logits = np.tile(weights[-1], (len(rows), 1))
    for class_logits, class_weights in zip(logits.T, weights.T):
        class_logits[nonempty] += np.add.reduceat(
            class_weights[positions], offsets[nonempty]
        )
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
