"""Select the best feature subset of a stored model table and fit a final model on it."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.names import FEATURE_SEPARATOR
from furrowcast.learning.dataset import ModelDataset
from furrowcast.learning.linear import WITH_INTERCEPT, TuningResult, tune_linear
from furrowcast.learning.model import save_models
from furrowcast.learning.subset_search import rank_subsets, score_subsets
from furrowcast.operators.splits import FOLDS, shuffled_folds
from furrowcast.sources.files import join_path
from furrowcast.sources.tables import table_path, write_csv, write_parquet

log = logging.getLogger(__name__)

BEST_MODEL = "best_irrigation_linear"
RANKING = "feature_search_results"
TOP_SUBSETS = 15


@dataclass(frozen=True)
class SearchSettings:
    """Feature subset search settings. If `max_features` is None, subset size has no upper limit."""

    min_features: int = 1
    max_features: int | None = None
    folds: int = FOLDS
    top: int = TOP_SUBSETS
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SearchResult:
    """The full ranking, the best feature subset and the tuning result (None if skipped)."""

    ranking: DataFrame
    winner: list[str]
    tuning: TuningResult | None


def search_features(
    spark: SparkSession,
    dataset_folder: str,
    output: str,
    settings: SearchSettings = SearchSettings(),
    finalize: bool = True,
) -> SearchResult:
    """Rank all feature subsets, write them to `output`/feature_search_results and log the best.

    With `finalize`, tune a model on the best subset, refit it on all rows and save it to
    `output`/saved_models.parquet, with its per-fold report in `output`/tuning_report.csv.
    """
    dataset = ModelDataset.read(spark, dataset_folder)
    with_folds = shuffled_folds(
        dataset.rows, dataset.ids, settings.folds, settings.seed
    )
    subset_scores = score_subsets(
        with_folds,
        dataset.features,
        dataset.target,
        settings.min_features,
        settings.max_features,
    )
    ranking = write_parquet(rank_subsets(subset_scores), table_path(output, RANKING))
    write_csv(ranking.orderBy("rank"), join_path(output, f"{RANKING}.csv"))

    top_subsets = ranking.filter(col("rank") <= max(settings.top, 1)).collect()
    top_subsets.sort(key=lambda subset: subset.rank)
    for subset in top_subsets[: settings.top]:
        log_args = (
            subset.rank,
            subset.cv_r2_mean,
            subset.cv_rmse_mean,
            subset.features,
        )
        log.info("%3d. R2 %.4f, RMSE %.4f: %s", *log_args)
    log.info("The best features are %s", top_subsets[0].features)
    best_features = top_subsets[0].features.split(FEATURE_SEPARATOR)
    if not finalize:
        return SearchResult(ranking, best_features, None)

    tuning = tune_linear(
        replace(dataset, features=best_features), BEST_MODEL, seed=settings.seed
    )
    _report_tuning(tuning, output)
    save_models(spark, [tuning.model], table_path(output, "saved_models"))
    return SearchResult(ranking, best_features, tuning)


def _report_tuning(tuning: TuningResult, output: str) -> None:
    write_csv(tuning.report.coalesce(1), join_path(output, "tuning_report.csv"))
    mean_scores = {
        row.candidate: row for row in tuning.report.filter("fold = 'mean'").collect()
    }
    for stage, candidate in (("Before", WITH_INTERCEPT), ("After", tuning.choice)):
        log.info("%s tuning: %s", stage, mean_scores[candidate].asDict())
