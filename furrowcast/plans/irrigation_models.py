"""Queries that train irrigation models or apply saved ones."""

from pyspark.sql import DataFrame, SparkSession

from furrowcast.columns import PROXY_FEATURES, SITE_DAY, WEATHER_FEATURES
from furrowcast.jobs import irrigation_models as jobs
from furrowcast.jobs.weather import read_responses
from furrowcast.learning import per_site
from furrowcast.learning.dataset import ModelDataset
from furrowcast.learning.evaluation import (
    accuracy_grid,
    compare_with_logs,
    error_summary,
)
from furrowcast.learning.linear import fit_linear
from furrowcast.learning.model import (
    IRRIGATION,
    load_model,
    load_models,
    read_catalogue,
)
from furrowcast.learning.neural import NEURAL_MODEL
from furrowcast.learning.scoring import predict, predict_with_models, residuals
from furrowcast.operators import scenarios
from furrowcast.operators.model_table import with_noise_features
from furrowcast.operators.weather import response_days
from furrowcast.plans.model_tables import build_logged_table, proxy_table
from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.tables import read_table, table_path
from furrowcast.sources.weather_service import parse_responses


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue of saved models from the data directory."""
    return read_catalogue(spark, table_path(data_dir, "saved_models"))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one linear model for all sites and return each complete row's split and residual."""
    output = scratch_path(spark, "linear-model")
    return jobs.train_linear_model(proxy_table(spark, data_dir), output).residuals


def linear_regression_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a chronological split and return residuals for the held-out latest 25% of rows."""
    output = scratch_path(spark, "linear-model")
    result = jobs.train_linear_model(proxy_table(spark, data_dir), output, by_date=True)
    return result.residuals.filter("split = 'test'").drop("split")


def linear_regression_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model to logged irrigation; return each complete entry's split and residual."""
    output = scratch_path(spark, "linear-model")
    return jobs.train_linear_model(
        build_logged_table(spark, data_dir), output
    ).residuals.drop("date")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear models on temperature, weather, noise and weather-plus-noise features.

    The noise features serve as a negative control.
    """
    return jobs.compare_feature_sets(with_noise_features(proxy_table(spark, data_dir)))


def site_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per site and return its coefficients and test errors."""
    dataset = ModelDataset.of(proxy_table(spark, data_dir), WEATHER_FEATURES)
    return per_site.fit_site_linear_models(dataset)


def _train_neural_model(spark: SparkSession, data_dir: str) -> jobs.Training:
    return jobs.train_neural_model(
        proxy_table(spark, data_dir), scratch_path(spark, "network")
    )


def mlp_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one small MLP for all sites and return each complete row's split and residual."""
    return _train_neural_model(spark, data_dir).residuals


def mlp_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and validation error per epoch for the MLP trained on all sites."""
    return _train_neural_model(spark, data_dir).learning_curve


def mlp_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MLP sizes and epoch counts against the linear baseline on the same test set."""
    return jobs.sweep_network_settings(proxy_table(spark, data_dir))


def site_mlp_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one small MLP per site and return the test residuals."""
    return per_site.evaluate_site_networks(
        ModelDataset.of(proxy_table(spark, data_dir), WEATHER_FEATURES)
    )


def predict_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict irrigation for each site's latest fetched day with a linear model fit on history."""
    dataset = jobs.split_dataset(proxy_table(spark, data_dir), WEATHER_FEATURES)
    model = fit_linear(dataset.rows.filter("split = 'train'"), dataset.features)
    responses = read_responses(spark, table_path(data_dir, "weather_responses"))
    return predict(
        scenarios.latest_complete_days(response_days(parse_responses(responses))), model
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the proxy table with every saved irrigation model and return the residuals."""
    models = load_models(saved_models(spark, data_dir), IRRIGATION)
    predictions = predict_with_models(proxy_table(spark, data_dir), models)
    return residuals(predictions, ["model_name", *SITE_DAY])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 per saved irrigation model and site."""
    return error_summary(score_saved_models(spark, data_dir), ["model_name", "site_id"])


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of actual versus predicted values for each saved model."""
    return accuracy_grid(score_saved_models(spark, data_dir), ["model_name"])


def predictions_vs_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the proxy target and the saved MLP against logged irrigation per site and month."""
    model = load_model(saved_models(spark, data_dir), NEURAL_MODEL)
    errors = residuals(predict(proxy_table(spark, data_dir), model), SITE_DAY)
    return compare_with_logs(errors, read_table(spark, data_dir, "irrigation_logs"))


def scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every scenario in the default grid to each site's latest features."""
    table = proxy_table(spark, data_dir).select(*SITE_DAY, *PROXY_FEATURES)
    rows = scenarios.scenario_rows(table, scenarios.scenario_grid(spark))
    return rows.select("site_id", "base_date", *PROXY_FEATURES)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict irrigation per saved model, site and scenario, flagging use of noise features."""
    models = load_models(saved_models(spark, data_dir), IRRIGATION)
    grid = scenarios.scenario_grid(spark)
    return jobs.predict_scenarios(proxy_table(spark, data_dir), grid, models)
