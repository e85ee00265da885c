"""Train, evaluate and compare irrigation models on a model table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, when

from furrowcast.columns import DEFAULT_SEED, NOISE_RANGES, TARGET, WEATHER_FEATURES
from furrowcast.functions.numbers import is_complete
from furrowcast.learning.dataset import ModelDataset, get_row_id_columns
from furrowcast.learning.evaluation import error_summary
from furrowcast.learning.learners import ReluRegressor
from furrowcast.learning.linear import LINEAR_MODEL, fit_linear, linear_model
from furrowcast.learning.model import Model, save_models
from furrowcast.learning.moments import compute_grouped_moments
from furrowcast.learning.neural import EPOCHS, learning_curve, train_networks
from furrowcast.learning.scoring import (
    PREDICTED,
    predict,
    predict_with_models,
    residuals,
)
from furrowcast.learning.sharded_training import SHARD_ROWS
from furrowcast.operators.scenarios import scenario_rows
from furrowcast.operators.splits import (
    VALIDATION_FRACTION,
    chronological_split,
    holdout_split,
)
from furrowcast.sources.files import join_path, write_json
from furrowcast.sources.tables import create_local_df, table_path, write_parquet

log = logging.getLogger(__name__)

FEATURE_SETS = {
    "heat": ["max_temp_f"],
    "weather": WEATHER_FEATURES,
    "noise": [*NOISE_RANGES],
    "all": [*WEATHER_FEATURES, *NOISE_RANGES],
}


@dataclass(frozen=True)
class Training:
    """A fitted model, the stored split and residual of each row, and the test MAE and R2."""

    model: Model
    residuals: DataFrame
    test_metrics: dict[str, float]
    learning_curve: DataFrame | None = None


def split_dataset(
    table: DataFrame,
    features: Sequence[str],
    validation_fraction: float = 0.0,
    by_date: bool = False,
    seed: int = DEFAULT_SEED,
) -> ModelDataset:
    """Split the rows that have no missing `features`, holding out a quarter for testing.

    Adjacent days share rolling features, so leakage makes a random split slightly optimistic. With
    `by_date`, the most recent 25% of rows is held out instead.
    """
    dataset = ModelDataset.of(table, features, keep=["date"])
    if by_date:
        sort_columns = ["date", *[name for name in dataset.ids if name != "date"]]
        return dataset.with_rows(
            chronological_split(dataset.stored().rows, sort_columns)
        )
    return dataset.with_rows(
        holdout_split(
            dataset.rows,
            dataset.ids,
            validation_fraction=validation_fraction,
            seed=seed,
        )
    )


def train_linear_model(
    table: DataFrame,
    output: str,
    features: Sequence[str] = tuple(WEATHER_FEATURES),
    by_date: bool = False,
    seed: int = DEFAULT_SEED,
) -> Training:
    """Fit least squares on the train split; save model, residuals and test metrics to `output`."""
    dataset = split_dataset(table, features, by_date=by_date, seed=seed)
    model = fit_linear(dataset.rows.filter("split = 'train'"), dataset.features)
    return _evaluate_and_save(dataset, model, output)


def train_neural_model(
    table: DataFrame,
    output: str,
    features: Sequence[str] = tuple(WEATHER_FEATURES),
    learner: ReluRegressor = ReluRegressor(),
    epochs: int = EPOCHS,
    shard_rows: int = SHARD_ROWS,
) -> Training:
    """Train a network; save model, learning curve, residuals and test metrics to `output`."""
    dataset = split_dataset(table, features, VALIDATION_FRACTION, seed=learner.seed)
    (network,) = train_networks(dataset, [learner], epochs, shard_rows)
    curve_path = table_path(output, "learning_curve")
    curve = write_parquet(learning_curve(dataset.rows, network), curve_path)
    return _evaluate_and_save(dataset, network.model(), output, curve)


def _evaluate_and_save(
    dataset: ModelDataset, model: Model, output: str, curve: DataFrame | None = None
) -> Training:
    spark = dataset.rows.sparkSession
    save_models(spark, [model], table_path(output, "saved_models"))
    date_columns = (
        ["date"] if "date" in set(dataset.rows.columns) - set(dataset.ids) else []
    )
    residuals_df = residuals(
        predict(dataset.rows, model), [*dataset.ids, *date_columns, "split"]
    )
    residuals_df = write_parquet(residuals_df, table_path(output, "residuals"))
    metrics = (
        error_summary(residuals_df.filter("split = 'test'"), measures=["mae", "r2"])
        .first()
        .asDict()
    )
    write_json(spark, metrics, join_path(output, "test_metrics.json"))
    log.info("Test errors of %s: %s", model.name, metrics)
    return Training(model, residuals_df, metrics, curve)


def predict_scenarios(
    table: DataFrame, scenarios: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Predict irrigation for each site's latest day, for every model and scenario.

    `uses_noise` flags the models that were trained on random control columns.
    """
    return predict_with_models(scenario_rows(table, scenarios), models).select(
        "model_name",
        "site_id",
        "base_date",
        *scenarios.columns,
        PREDICTED,
        "uses_noise",
    )


def compare_feature_sets(
    table: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Return the test MAE and R2 of a linear model for each named feature set.

    Each model is fitted and tested on the rows with no missing values for its feature set. All sets
    share the same passes over the data, so adding a set adds no Spark job.
    """
    id_columns = get_row_id_columns(table)
    numeric_columns = [
        *dict.fromkeys(name for names in feature_sets.values() for name in names),
        TARGET,
    ]
    set_labels = [
        when(is_complete([TARGET, *features]), name)
        for name, features in feature_sets.items()
    ]
    exploded = table.select(
        *id_columns, *numeric_columns, explode(array(*set_labels)).alias("feature_set")
    )
    # Zero-filling is safe: remaining missing values are in columns the row's model does not use.
    exploded = exploded.filter("feature_set IS NOT NULL").fillna(0, numeric_columns)
    with_splits = holdout_split(exploded, id_columns, within=["feature_set"])

    train_moments = compute_grouped_moments(
        with_splits.filter("split = 'train'"), "feature_set", numeric_columns
    )
    if missing_sets := [name for name in feature_sets if name not in train_moments]:
        raise ValueError(
            f"There are too few complete rows for the feature set(s) {missing_sets}"
        )
    models = [
        linear_model(
            train_moments[name].select(map(numeric_columns.index, [*features, TARGET])),
            features,
            name,
        )
        for name, features in feature_sets.items()
    ]
    predictions = predict_with_models(with_splits.filter("split = 'test'"), models)
    residuals_df = residuals(
        predictions.filter("model_name = feature_set"), ["feature_set"]
    )
    scores = error_summary(residuals_df, ["feature_set"], ["mae", "r2"]).collect()
    return create_local_df(
        table.sparkSession,
        [(name, train_moments[name].count, *metrics) for name, *metrics in scores],
        "feature_set string, n_train long, n_test long, mae double, r2 double",
    )


def sweep_network_settings(
    table: DataFrame,
    features: Sequence[str] = tuple(WEATHER_FEATURES),
    hidden_sizes: Sequence[int] = (2, 8, 32),
    epoch_counts: Sequence[int] = (10, 80, 200),
) -> DataFrame:
    """Return the test MAE and R2 per hidden size and epoch count, with the linear baseline MAE.

    All sizes are trained together, and smaller epoch counts use checkpoints of the longest run.
    """
    dataset = split_dataset(table, features, VALIDATION_FRACTION)
    learners = [ReluRegressor(hidden_size) for hidden_size in hidden_sizes]
    models = [fit_linear(dataset.rows.filter("split != 'test'"), features)]
    settings = []
    for network in train_networks(dataset, learners, max(epoch_counts)):
        for epochs in epoch_counts:
            models.append(
                network.model(
                    f"{network.learner.hidden} units, {epochs} epochs", epochs
                )
            )
            settings.append((models[-1].name, network.learner.hidden, epochs))

    predictions = predict_with_models(dataset.rows.filter("split = 'test'"), models)
    summary = error_summary(
        residuals(predictions, ["model_name"]), ["model_name"], ["mae", "r2"]
    )
    scores = {name: metrics for name, *metrics in summary.collect()}
    _, linear_mae, _ = scores[LINEAR_MODEL]
    return create_local_df(
        table.sparkSession,
        [
            (hidden_size, epochs, *scores[name], linear_mae)
            for name, hidden_size, epochs in settings
        ],
        "hidden_neurons int, epochs int, n_test long, mae double, r2 double, linear_mae double",
    )
