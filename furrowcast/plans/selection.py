"""Queries for train/test splitting, cross-validation and feature selection on the model table."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrowcast.columns import (
    LOGGED_FEATURES,
    PROXY_FEATURES,
    SITE_DAY,
    WEATHER_FEATURES,
)
from furrowcast.jobs.feature_search import TOP_SUBSETS, SearchResult, search_features
from furrowcast.jobs.final_model import build_final_model
from furrowcast.jobs.irrigation_models import split_dataset
from furrowcast.jobs.weather import recorded_weather_service
from furrowcast.learning.dataset import ModelDataset
from furrowcast.learning.linear import fold_report
from furrowcast.learning.model import linear_terms, read_catalogue
from furrowcast.learning.per_site import find_site_best_subsets
from furrowcast.learning.scaling import Scaling
from furrowcast.learning.subset_search import best_per_size, score_subsets, top_subsets
from furrowcast.operators import splits
from furrowcast.operators.model_table import with_prior_irrigation
from furrowcast.plans.model_tables import build_logged_table, proxy_table
from furrowcast.sources.files import join_path, write_json
from furrowcast.sources.model_tables import write_model_table
from furrowcast.sources.scratch import materialize, scratch_path
from furrowcast.sources.tables import read_table, table_path

LEAK_FREE_FEATURES = [
    "days_since_prior_irrigation" if name == "days_since_irrigation" else name
    for name in PROXY_FEATURES
]


def _complete_entries(
    spark: SparkSession, data_dir: str, features: list[str]
) -> DataFrame:
    return (
        build_logged_table(spark, data_dir)
        .dropna(subset=features)
        .select("log_id", *SITE_DAY)
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split log entries with complete weather features, holding out exactly 25%."""
    return splits.holdout_split(
        _complete_entries(spark, data_dir, WEATHER_FEATURES), ["log_id"]
    )


def holdout_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 25% of complete proxy rows; new data never changes existing assignments."""
    complete_df = proxy_table(spark, data_dir).dropna(subset=WEATHER_FEATURES)
    return splits.stable_holdout_split(complete_df.select(*SITE_DAY), SITE_DAY)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign log entries with no missing features to five evenly sized folds."""
    entries_df = materialize(
        _complete_entries(spark, data_dir, LOGGED_FEATURES), "complete-entries"
    )
    return splits.shuffled_folds(entries_df, ["log_id"])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather features of all complete rows, scaled by the train rows alone."""
    df = split_dataset(proxy_table(spark, data_dir), WEATHER_FEATURES).rows
    scaler = Scaling.fit(df.filter(col("split") == "train"), WEATHER_FEATURES)
    write_json(
        spark, asdict(scaler), join_path(scratch_path(spark, "scaling"), "scaling.json")
    )
    return scaler.transform(df).select(
        *SITE_DAY, "split", *[f"{n}_z" for n in WEATHER_FEATURES]
    )


def cv_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report six error metrics per fold for the linear model on the weather features."""
    dataset = ModelDataset.of(proxy_table(spark, data_dir), WEATHER_FEATURES).stored()
    return fold_report(
        splits.shuffled_folds(dataset.rows, dataset.ids), dataset.features
    )


def _run_feature_search(
    spark: SparkSession, data_dir: str, work_dir: str, finalize: bool
) -> SearchResult:
    write_model_table(proxy_table(spark, data_dir), work_dir, csv=False)
    return search_features(spark, work_dir, work_dir, finalize=finalize)


def best_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every subset of the proxy table's features by cross-validated R2."""
    return _run_feature_search(
        spark, data_dir, scratch_path(spark, "feature-search"), finalize=False
    ).ranking


def tune_and_finalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit and save a model on the best feature subset and return its linear terms."""
    work_dir = scratch_path(spark, "feature-search")
    _run_feature_search(spark, data_dir, work_dir, finalize=True)
    catalogue = read_catalogue(spark, table_path(work_dir, "saved_models"))
    return linear_terms(catalogue).drop("model_name")


def sites_to_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch weather, select features, tune and save a model, then score every fetched day."""
    service = recorded_weather_service(read_table(spark, data_dir, "weather_responses"))
    sites_df = read_table(spark, data_dir, "sites")
    return build_final_model(sites_df, scratch_path(spark, "final-model"), service)


def top_subsets_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best subsets of at most five features for predicting logged irrigation."""
    dataset = ModelDataset.of(
        build_logged_table(spark, data_dir), LOGGED_FEATURES
    ).stored()
    folds_df = splits.shuffled_folds(dataset.rows, dataset.ids)
    return top_subsets(
        score_subsets(folds_df, dataset.features, max_size=5), TOP_SUBSETS
    )


def leak_free_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best subset per size, using chronological folds and features without leakage."""
    model_df = with_prior_irrigation(proxy_table(spark, data_dir))
    dataset = ModelDataset.of(model_df, LEAK_FREE_FEATURES).stored()
    folds_df = splits.consecutive_folds(dataset.rows, ["date", "site_id"])
    return best_per_size(score_subsets(folds_df, dataset.features))


def site_best_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best subset of at most three features for each site."""
    return find_site_best_subsets(
        ModelDataset.of(proxy_table(spark, data_dir), PROXY_FEATURES)
    )
