"""Tests that models fitted from moments match direct least-squares fits on the rows."""

import numpy as np
import pandas as pd
import pytest

from furrowcast.columns import NOISE_RANGES, SITE_DAY, TARGET, WEATHER_FEATURES
from furrowcast.jobs.irrigation_models import train_linear_model
from furrowcast.learning.linear import LINEAR_MODEL
from furrowcast.learning.model import load_model, read_catalogue
from furrowcast.learning.moments import compute_grouped_moments
from furrowcast.learning.scoring import PREDICTED
from furrowcast.plans import irrigation_models as queries
from furrowcast.plans.model_tables import (
    build_logged_table,
    noise_target_correlation,
    proxy_table,
)
from furrowcast.plans.selection import cv_fold_report
from tests.brute_force import fit_least_squares, r2, shuffled, split_holdout
from tests.support import day, make_responses_df, to_pandas, make_weather_body


@pytest.fixture(scope="module")
def complete(farm_table):
    return shuffled(farm_table.dropna(subset=WEATHER_FEATURES))


def fit_predict_nonnegative(train, rows, features=WEATHER_FEATURES):
    return fit_least_squares(train, features)(rows).clip(0)


def test_moments_are_numerically_stable_with_large_offset(spark):
    df = spark.range(0, 50_000, 1, 3).selectExpr(
        "id % 2 AS side", "1e9 + sin(id) AS x", "0.1D AS c"
    )
    moments = compute_grouped_moments(df, "side", ["x", "c"])[1]
    assert moments.count == 25_000
    assert moments.scale == pytest.approx(
        [np.sin(np.arange(1, 50_000, 2)).std(), 1], rel=1e-6
    )
    assert moments.mean[1] == 0.1 and not moments.root[:, 1].any()


def test_saved_model_matches_least_squares_fit_on_train_split(
    spark, farm_dir, complete, tmp_path
):
    training = train_linear_model(proxy_table(spark, farm_dir), str(tmp_path))
    test, train = split_holdout(complete)
    result = shuffled(to_pandas(training.residuals, *SITE_DAY))
    assert result["split"].tolist() == ["test"] * len(test) + ["train"] * len(train)
    np.testing.assert_allclose(
        result[PREDICTED], fit_predict_nonnegative(train, complete), atol=1e-10
    )
    np.testing.assert_allclose(result["error"], result[PREDICTED] - complete[TARGET])
    assert training.test_metrics["r2"] == pytest.approx(
        r2(test[TARGET], fit_predict_nonnegative(train, test))
    )
    catalogue = read_catalogue(spark, str(tmp_path / "saved_models.parquet"))
    assert load_model(catalogue, LINEAR_MODEL) == training.model


@pytest.mark.parametrize(
    ("features", "message"), [([], "at least one"), (["soil"], "lacks .* soil")]
)
def test_rejects_invalid_feature_lists(spark, farm_dir, tmp_path, features, message):
    with pytest.raises(ValueError, match=message):
        train_linear_model(proxy_table(spark, farm_dir), str(tmp_path), features)


def test_chronological_split_predicts_latest_quarter_of_rows(spark, farm_dir, complete):
    test, train = split_holdout(
        complete.sort_values(["date", "site_id"], ascending=False)
    )
    result = to_pandas(
        queries.linear_regression_by_date(spark, farm_dir), "date", "site_id"
    )
    np.testing.assert_allclose(
        result[PREDICTED], fit_predict_nonnegative(train, test[::-1]), atol=1e-10
    )


def test_logged_irrigation_model_is_fitted_on_log_entries(spark, farm_dir):
    entries = to_pandas(build_logged_table(spark, farm_dir), "log_id").dropna(
        subset=WEATHER_FEATURES
    )
    _, train = split_holdout(shuffled(entries, ["log_id"]))
    result = to_pandas(queries.linear_regression_logged(spark, farm_dir), "log_id")
    np.testing.assert_allclose(
        result[PREDICTED], fit_predict_nonnegative(train, entries), atol=1e-10
    )


def test_noise_correlates_less_with_target_than_weather_features(
    spark, farm_dir, farm_table
):
    ranked = to_pandas(noise_target_correlation(spark, farm_dir), "rank").set_index(
        "feature"
    )
    expected = farm_table[WEATHER_FEATURES].corrwith(farm_table[TARGET])
    np.testing.assert_allclose(ranked.correlation[WEATHER_FEATURES], expected)
    assert (
        ranked.correlation[list(NOISE_RANGES)].abs().max()
        < 0.15
        < -expected["precip_in"]
    )


def test_noise_features_have_negligible_effect_on_r2(spark, farm_dir, farm_table):
    report = to_pandas(queries.compare_feature_sets(spark, farm_dir), "feature_set")
    report = report.set_index("feature_set")
    for name, features in {"heat": ["max_temp_f"], "weather": WEATHER_FEATURES}.items():
        test, train = split_holdout(shuffled(farm_table.dropna(subset=features)))
        predicted = fit_predict_nonnegative(train, test, features)
        metrics = [np.abs(predicted - test[TARGET]).mean(), r2(test[TARGET], predicted)]
        assert report.loc[name].tolist() == pytest.approx(
            [len(train), len(test), *metrics]
        )
    assert report.n_train["noise"] + report.n_test["noise"] == len(farm_table)
    assert report.r2["noise"] == pytest.approx(0, abs=0.1)
    assert report.r2["all"] == pytest.approx(report.r2["weather"], abs=0.05)


def test_cv_fold_report_matches_reference_metrics(spark, farm_dir, complete):
    fold_metrics = []
    for fold in range(5):
        is_holdout = complete.index % 5 == fold
        y = complete[TARGET][is_holdout]
        y_pred = fit_least_squares(complete[~is_holdout], WEATHER_FEATURES)(
            complete[is_holdout]
        )
        mse = np.mean((y_pred - y) ** 2)
        log_error = np.log1p(abs(y_pred)) - np.log1p(y)
        mape = (abs(y_pred - y)[y > 0] / y[y > 0]).mean()
        fold_metrics.append(
            [
                abs(y_pred - y).mean(),
                mse,
                mse**0.5,
                r2(y, y_pred),
                np.mean(log_error**2) ** 0.5,
                mape,
            ]
        )
    report = to_pandas(cv_fold_report(spark, farm_dir), "fold").set_index("fold")
    assert report.index.tolist() == [*"01234", "mean", "std"]
    np.testing.assert_allclose(
        report,
        [*fold_metrics, np.mean(fold_metrics, axis=0), np.std(fold_metrics, axis=0)],
    )


def test_site_models_match_per_site_least_squares_fits(spark, farm_dir, complete):
    models = to_pandas(
        queries.site_linear_models(spark, farm_dir), "site_id"
    ).set_index("site_id")
    assert models.index.tolist() == [1, 2, 3]
    assert models.coef_precip_in[2] == 0
    for site_id, model in models.iterrows():
        test, train = split_holdout(complete[complete.site_id == site_id])
        mean = train[WEATHER_FEATURES].mean()
        std = train[WEATHER_FEATURES].std(ddof=0)
        perturbed_inputs = pd.DataFrame(
            np.diag(std) + mean.to_numpy(), columns=WEATHER_FEATURES
        )
        coefficients = (
            fit_least_squares(train, WEATHER_FEATURES)(perturbed_inputs)
            - train[TARGET].mean()
        )
        predicted = fit_predict_nonnegative(train, test)
        metrics = [np.abs(predicted - test[TARGET]).mean(), r2(test[TARGET], predicted)]
        expected = [
            len(train),
            len(test),
            train[TARGET].mean(),
            *coefficients,
            *metrics,
        ]
        assert model.tolist() == pytest.approx(expected, abs=1e-10)


def test_predict_today_uses_latest_date_with_complete_features(
    spark, farm_dir, complete
):
    days = ["2024-08-01", "2024-08-02"]
    hours = ["2024-08-01T12:00"]
    body = make_weather_body(
        days, hours, 9.00004, temperature_2m_max=[95, 99], precipitation_sum=[0, 0]
    )
    responses_df = make_responses_df(
        spark, [{"site_id": 77, "body": body}, {"body": make_weather_body(days)}]
    )
    responses_df.write.parquet(f"{farm_dir}/weather_responses.parquet")
    today = to_pandas(queries.predict_today(spark, farm_dir), "site_id")
    (predicted,) = fit_predict_nonnegative(split_holdout(complete)[1], today)
    assert today.values.tolist() == [
        [77, day(days[0]), 95, 9.00004, 9.00004, 0, 85, pytest.approx(predicted)]
    ]
