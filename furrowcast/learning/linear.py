"""Linear irrigation models: fitting, cross-validation and tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from furrowcast.columns import DEFAULT_SEED, TARGET
from furrowcast.functions.metrics import named, regression_metrics
from furrowcast.learning.dataset import ModelDataset
from furrowcast.learning.least_squares import fit_slopes, training_moments
from furrowcast.learning.model import IRRIGATION, Layer, Model
from furrowcast.learning.moments import Moments, compute_grouped_moments
from furrowcast.learning.scoring import weighted_sum
from furrowcast.operators.ranking import Ranking, with_shuffle_key
from furrowcast.operators.splits import FOLDS, fold_starts
from furrowcast.sources.tables import create_local_df

LINEAR_MODEL = "irrigation_linear"
TUNING_FRACTION = 0.7
WITH_INTERCEPT = "with_intercept"
WITHOUT_INTERCEPT = "without_intercept"


def linear_model(
    moments: Moments,
    features: Sequence[str],
    name: str = LINEAR_MODEL,
    intercept: bool = True,
) -> Model:
    """Fit a least-squares model on standardised features from feature and target moments."""
    weights = fit_slopes(moments, np.arange(len(features))[None], standardised=True)
    bias = float(moments.mean[-1]) if intercept else 0.0
    return Model(
        name=name,
        task=IRRIGATION,
        layers=[Layer("linear", weights.tolist(), [bias])],
        features=list(features),
        means=moments.mean[:-1].tolist(),
        scales=moments.scale[:-1].tolist(),
    )


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str],
    target: str = TARGET,
    name: str = LINEAR_MODEL,
) -> Model:
    """Fit scaling and weights on complete rows, in one pass."""
    moments = compute_grouped_moments(
        train_df.withColumn("_all", lit(0)), "_all", [*features, target]
    )
    if not moments:
        raise ValueError("There are no complete rows to fit a model on")
    return linear_model(moments[0], features, name)


def fold_moments(
    folds_df: DataFrame, features: Sequence[str], target: str = TARGET
) -> list[Moments]:
    """Compute feature and target moments for each `fold`, in fold order."""
    moments_by_fold = compute_grouped_moments(folds_df, "fold", [*features, target])
    return [moments_by_fold[fold] for fold in sorted(moments_by_fold)]


def fold_report(
    folds_df: DataFrame, features: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Report six error metrics per fold for unclipped predictions, plus 'mean' and 'std' rows."""
    prediction = _predict_out_of_fold(
        fold_moments(folds_df, features, target), features, intercept=True
    )
    return _fold_errors(folds_df, target, {WITH_INTERCEPT: prediction}).drop(
        "candidate"
    )


def _predict_out_of_fold(
    folds: Sequence[Moments], features: Sequence[str], intercept: bool
) -> Column:
    """Build an expression that scores each row with the model fitted on the other folds."""
    cases = []
    for fold, moments in enumerate(training_moments(folds)):
        model = linear_model(moments, features, intercept=intercept)
        weights = np.divide(model.layers[0].weights[0], model.scales)
        bias = model.layers[0].bias[0] - weights @ model.means
        cases.append(f"WHEN {fold} THEN {weighted_sum(bias, weights, features)}")
    return expr(f"CASE fold {' '.join(cases)} END")


def _fold_errors(
    folds_df: DataFrame, target: str, candidates: Mapping[str, Column]
) -> DataFrame:
    predictions_df = folds_df.select("fold", target, *named(candidates)).unpivot(
        ["fold", target], list(candidates), "candidate", "predicted"
    )
    metrics = regression_metrics(col(target), col("predicted"))
    per_fold_df = predictions_df.groupBy("candidate", "fold").agg(*named(metrics))
    # Explode each fold's row so it contributes to its own report row and to both summary rows.
    exploded_df = per_fold_df.withColumn(
        "fold", expr("explode(array(string(fold), 'mean', 'std'))")
    )
    return exploded_df.groupBy("candidate", "fold").agg(
        *[
            expr(f"if(fold = 'std', stddev_pop({m}), avg({m}))").alias(m)
            for m in metrics
        ]
    )


@dataclass(frozen=True)
class TuningResult:
    """The final model, the selected candidate and the fold report for all candidates."""

    model: Model
    choice: str
    report: DataFrame


def tune_linear(
    dataset: ModelDataset,
    name: str = LINEAR_MODEL,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> TuningResult:
    """Cross-validate with and without an intercept on 70% of the rows, then refit on all rows.

    Selects the candidate with the higher mean R2, keeping the intercept on a tie. `dataset.rows`
    should be materialized first.
    """
    features = dataset.features
    target = dataset.target

    def get_split_boundaries(n_rows: int) -> list[int]:
        n_tuning = int(TUNING_FRACTION * n_rows)
        return [*fold_starts(n_tuning, folds), n_tuning]

    ranking = Ranking.shuffled(with_shuffle_key(dataset.rows, dataset.ids, seed))
    folds_df = ranking.with_part(get_split_boundaries, "fold")
    moments = fold_moments(folds_df, features, target)

    candidates = {
        WITH_INTERCEPT: _predict_out_of_fold(moments[:folds], features, intercept=True),
        WITHOUT_INTERCEPT: _predict_out_of_fold(
            moments[:folds], features, intercept=False
        ),
    }
    report_df = _fold_errors(folds_df.filter(col("fold") < folds), target, candidates)
    rows = sorted(report_df.collect(), key=lambda row: (row.candidate, row.fold))
    mean_r2 = {row.candidate: row.r2 or 0.0 for row in rows if row.fold == "mean"}
    best = max(candidates, key=mean_r2.get)
    model = linear_model(
        Moments.pooled(moments), features, name, best == WITH_INTERCEPT
    )
    return TuningResult(
        model, best, create_local_df(report_df.sparkSession, rows, report_df.schema)
    )
