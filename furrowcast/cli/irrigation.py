"""Commands that select, train and apply irrigation models."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from furrowcast.cli.command import Arguments, Commands, add_command
from furrowcast.columns import WEATHER_FEATURES
from furrowcast.jobs import feature_search, irrigation_models
from furrowcast.jobs.feature_search import SearchSettings
from furrowcast.learning.dataset import get_row_id_columns
from furrowcast.learning.learners import ReluRegressor
from furrowcast.learning.model import IRRIGATION, load_models, read_catalogue
from furrowcast.learning.neural import EPOCHS
from furrowcast.learning.sharded_training import SHARD_ROWS
from furrowcast.operators.model_table import with_noise_features
from furrowcast.operators.scenarios import DEFAULT_SCENARIO, scenario_grid
from furrowcast.sources.model_tables import read_model_table
from furrowcast.sources.tables import publish, read_input


def _read_table_with_noise(spark: SparkSession, folder: str) -> DataFrame:
    model_df, _ = read_model_table(spark, folder)
    return with_noise_features(model_df, get_row_id_columns(model_df))


def search_features(spark: SparkSession, args: Arguments) -> None:
    """Rank all feature subsets by cross-validation, then tune and save a model on the best."""
    settings = SearchSettings(
        args.min_features, args.max_features, args.folds, args.top
    )
    feature_search.search_features(
        spark, args.dataset, args.output, settings, not args.search_only
    )


def train_linear(spark: SparkSession, args: Arguments) -> None:
    """Fit, evaluate and save a linear irrigation model."""
    model_df = _read_table_with_noise(spark, args.dataset)
    irrigation_models.train_linear_model(
        model_df, args.output, args.features, args.by_date
    )


def train_network(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save a small neural irrigation model."""
    model_df = _read_table_with_noise(spark, args.dataset)
    learner = ReluRegressor(args.hidden, args.learning_rate, batch_size=args.batch_size)
    irrigation_models.train_neural_model(
        model_df, args.output, args.features, learner, args.epochs, args.shard_rows
    )


def what_if(spark: SparkSession, args: Arguments) -> None:
    """Predict irrigation per site for the given weather scenarios with each saved model."""
    if args.scenarios:
        scenarios_df = read_input(
            spark, args.scenarios, "table of scenarios", inferSchema=True
        )
    else:
        scenarios_df = scenario_grid(
            spark, {name: getattr(args, name) for name in DEFAULT_SCENARIO}
        )
    model_df, _ = read_model_table(spark, args.dataset)
    models = load_models(read_catalogue(spark, args.models), IRRIGATION)
    predictions_df = irrigation_models.predict_scenarios(model_df, scenarios_df, models)
    publish(predictions_df, args.output, "predictions").show(truncate=False)


def register(subparsers: Commands) -> None:
    """Register the irrigation subcommands."""
    handlers = (search_features, train_linear, train_network, what_if)
    search, linear, network, predict = parsers = [
        add_command(subparsers, fn) for fn in handlers
    ]
    for parser in parsers:
        parser.add_argument(
            "--dataset", required=True, help="output folder of model-dataset"
        )

    search.add_argument("--min-features", type=int, default=SearchSettings.min_features)
    search.add_argument(
        "--max-features", type=int, help="largest subset (default: all features)"
    )
    search.add_argument("--folds", type=int, default=SearchSettings.folds)
    search.add_argument(
        "--top", type=int, default=SearchSettings.top, help="subsets to log"
    )
    search.add_argument(
        "--search-only", action="store_true", help="stop after the ranking"
    )

    for parser in (linear, network):
        parser.add_argument(
            "--features", nargs="+", default=WEATHER_FEATURES, metavar="COLUMN"
        )
    linear.add_argument(
        "--by-date", action="store_true", help="test on the latest rows"
    )
    network.add_argument(
        "--hidden", type=int, default=ReluRegressor.hidden, help="hidden units"
    )
    network.add_argument("--epochs", type=int, default=EPOCHS)
    network.add_argument(
        "--learning-rate", type=float, default=ReluRegressor.learning_rate
    )
    network.add_argument("--batch-size", type=int, default=ReluRegressor.batch_size)
    network.add_argument("--shard-rows", type=int, default=SHARD_ROWS)
    _add_scenario_arguments(predict)


def _add_scenario_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--models", required=True, help="catalogue of saved models")
    parser.add_argument(
        "--scenarios", help="table of scenarios, instead of the values below"
    )
    for name, default in DEFAULT_SCENARIO.items():
        parser.add_argument(
            "--" + name.replace("_", "-"), type=float, nargs="+", default=[default]
        )
