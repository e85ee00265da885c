"""Tests that neural networks outperform linear baselines and train deterministically."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from furrowcast.columns import SITE_DAY, TARGET, WEATHER_FEATURES
from furrowcast.jobs.irrigation_models import sweep_network_settings, train_neural_model
from furrowcast.learning.dataset import ModelDataset
from furrowcast.learning.learners import (
    ReluRegressor,
    SigmoidUnit,
    initial_state,
    run_epochs,
)
from furrowcast.learning.matrices import sigmoid
from furrowcast.learning.per_site import evaluate_site_networks
from furrowcast.learning.scoring import PREDICTED, with_outputs
from furrowcast.learning.sharded_training import SHARD_ROWS
from furrowcast.operators.model_table import proxy_model_table
from furrowcast.plans import irrigation_models as queries
from furrowcast.plans.model_tables import proxy_table
from furrowcast.sources.scratch import materialize
from tests.brute_force import fit_least_squares, shuffled, split_holdout
from tests.support import (
    random_weather,
    collect_sorted_rows,
    to_pandas,
    make_weather_df,
)


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        proxy_model_table(make_weather_df(spark, random_weather(10, 400))), "table"
    )


@pytest.fixture(scope="module")
def training(table, tmp_path_factory):
    return train_neural_model(table, str(tmp_path_factory.mktemp("network")), epochs=30)


def numerical_gradient(loss_fn, parameters):
    steps = np.eye(len(parameters)) * 1e-6
    return [
        (loss_fn(parameters + step) - loss_fn(parameters - step)) / 2e-6
        for step in steps
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 3))
    y = rng.integers(0, 2, 20)
    regressor = ReluRegressor(hidden=4)
    classifier = SigmoidUnit(dropout=0)
    loss_fns = {
        regressor: lambda p: np.abs(regressor.output(p, x) - y).mean(),
        classifier: lambda p: -np.log(
            sigmoid((x @ p[:-1] + p[-1]) * (2 * y - 1))
        ).mean(),
    }
    for learner, loss_fn in loss_fns.items():
        parameters = rng.normal(size=len(learner.initial(3)))
        expected = numerical_gradient(loss_fn, parameters)
        np.testing.assert_allclose(
            learner.gradient(parameters, x, y, rng), expected, atol=1e-6
        )


def test_stacked_training_matches_single_network_training():
    rng = np.random.default_rng(0)
    learner = ReluRegressor()
    x = rng.normal(size=(9, 64, 5))
    y = rng.normal(size=(9, 64))
    y[:, 50:] = np.nan
    states = initial_state(learner, 5)[:, None].repeat(9, axis=1)
    stacked = run_epochs(learner, states, x, y, range(20))
    single = run_epochs(learner, states[:, :1], x[4:5], y[4:5], range(20))
    assert np.array_equal(stacked[:, 4], single[:, 0])


def test_network_outperforms_least_squares_on_test_split(table, training):
    rows = to_pandas(training.residuals.join(table, SITE_DAY), *SITE_DAY)
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert len(train) > SHARD_ROWS
    linear_predictions = fit_least_squares(train, WEATHER_FEATURES)(test).clip(0)
    assert training.test_metrics["mae"] == pytest.approx(test.error.abs().mean())
    assert (
        training.test_metrics["mae"]
        < 0.5 * np.abs(linear_predictions - test[TARGET]).mean()
    )
    assert rows[PREDICTED].min() >= 0


def test_final_learning_curve_loss_matches_unclipped_mae(table, training):
    curve = to_pandas(training.learning_curve, "epoch")
    assert curve.epoch.tolist() == list(range(1, 31))
    outputs_df = with_outputs(
        training.residuals.join(table, SITE_DAY), {"output": training.model}
    )
    split_losses_df = outputs_df.groupBy("split").agg(
        count("*"), avg(F.abs(col("output") - col(TARGET)))
    )
    for split, n_rows, loss in collect_sorted_rows(
        split_losses_df.where("split != 'test'")
    ):
        assert set(curve[f"n_{split}"]) == {n_rows}
        assert curve[f"{split}_loss"].iloc[-1] == pytest.approx(loss)
        assert curve[f"{split}_loss"].iloc[0] > 2 * loss


def test_weights_are_independent_of_partitioning_and_test_rows(
    table, training, tmp_path
):
    with_split_df = table.join(training.residuals.select(*SITE_DAY, "split"), SITE_DAY)
    corrupted_target = when(col("split") == "test", 99.0).otherwise(col(TARGET))
    modified_df = (
        with_split_df.withColumn(TARGET, corrupted_target).drop("split").repartition(7)
    )
    assert (
        train_neural_model(modified_df, str(tmp_path), epochs=30).model
        == training.model
    )


def test_hyperparameter_sweep_matches_standalone_training(table, training):
    sweep_df = sweep_network_settings(
        table, hidden_sizes=(2, 8), epoch_counts=(1, 30, 33)
    )
    results = to_pandas(sweep_df, "hidden_neurons", "epochs").set_index(
        ["hidden_neurons", "epochs"]
    )
    assert len(results) == 6 and results.linear_mae.nunique() == 1
    assert results.mae[8, 30] == pytest.approx(training.test_metrics["mae"])
    assert results.mae[8, 30] < results.linear_mae[8, 30] < results.mae[8, 1]


def test_mlp_queries_return_consistent_results(spark, farm_dir, farm_table):
    rows = to_pandas(queries.mlp_regression(spark, farm_dir), *SITE_DAY)
    test, train_val = split_holdout(
        shuffled(farm_table.dropna(subset=WEATHER_FEATURES))
    )
    n_train = int(0.8 * len(train_val))
    split_sizes = {"test": len(test), "train": n_train, "val": len(train_val) - n_train}
    assert rows.split.value_counts().to_dict() == split_sizes

    curve = to_pandas(queries.mlp_learning_curve(spark, farm_dir), "epoch")
    assert curve.iloc[-1, :3].tolist() == [80, split_sizes["train"], split_sizes["val"]]
    sweep_df = queries.mlp_settings_sweep(spark, farm_dir)
    default_result = sweep_df.where("hidden_neurons = 8 AND epochs = 80").first()
    linear_predictions = fit_least_squares(train_val, WEATHER_FEATURES)(test).clip(0)
    assert default_result.mae == pytest.approx(
        rows.error[rows.split == "test"].abs().mean()
    )
    assert (
        default_result.mae
        < default_result.linear_mae
        == pytest.approx(np.abs(linear_predictions - test[TARGET]).mean())
    )


def test_site_networks_outperform_median_baseline_and_train_independently(
    spark, farm_dir, farm_table
):
    dataset = ModelDataset.of(proxy_table(spark, farm_dir), WEATHER_FEATURES)
    all_site_results = to_pandas(queries.site_mlp_models(spark, farm_dir), *SITE_DAY)
    single_site_results = to_pandas(
        evaluate_site_networks(dataset.with_rows(dataset.rows.where("site_id = 1"))),
        *SITE_DAY,
    )
    assert all_site_results[all_site_results.site_id == 1].equals(single_site_results)
    assert set(all_site_results.site_id) == {1, 2, 3}
    complete_rows = shuffled(farm_table.dropna(subset=WEATHER_FEATURES))
    for site_id, residuals in all_site_results.groupby("site_id"):
        test, train_val = split_holdout(complete_rows[complete_rows.site_id == site_id])
        assert set(residuals.date) == set(test.date)
        assert (
            residuals.error.abs().mean()
            < 0.5 * (test[TARGET] - train_val[TARGET].median()).abs().mean()
        )
