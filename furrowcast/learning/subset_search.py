"""Best subset selection: cross-validate a linear model on every feature subset.

The data is scanned once to compute per-fold moments. Each subset's fits and held-out errors are
derived exactly from those, so the cost per subset is independent of the row count.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col

from furrowcast.columns import TARGET
from furrowcast.functions.names import format_feature_list
from furrowcast.functions.numbers import round_half_even
from furrowcast.learning.least_squares import CrossValidation
from furrowcast.learning.linear import fold_moments
from furrowcast.operators.ranking import Ranking, earliest_rows, top_ranked
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import get_shuffle_task_count

SCORES = ["cv_r2_mean", "cv_r2_std", "cv_rmse_mean", "cv_rmse_std"]
SCORE_DECIMALS = 9
MAX_FEATURES = 62
MIN_ROWS_PER_FOLD = 2

# Enumerating all bitmasks is worthwhile as long as at least one in this many has a requested size.
_MAX_MASKS_PER_SUBSET = 1000


def size_range(
    n_features: int, min_size: int = 1, max_size: int | None = None
) -> range:
    """Return the subset sizes to try: at least 1, up to `n_features` if `max_size` is None or 0."""
    sizes = range(max(1, min_size), min(max_size or n_features, n_features) + 1)
    if not sizes:
        raise ValueError(
            f"No subset of {n_features} features has {min_size} to {max_size} members"
        )
    return sizes


def enumerate_subsets(spark: SparkSession, n_features: int, sizes: range) -> DataFrame:
    """Return one `mask` per subset with a size in `sizes`; bit i represents feature i."""
    if n_features > MAX_FEATURES:
        raise ValueError(
            f"At most {MAX_FEATURES} features can be searched, got {n_features}"
        )
    size_filter = bit_count("mask").between(sizes[0], sizes[-1])
    n_tasks = get_shuffle_task_count(spark)
    n_candidates = sum(math.comb(n_features, size) for size in range(sizes.stop))
    if 2**n_features <= _MAX_MASKS_PER_SUBSET * n_candidates:
        return (
            spark.range(1, 2**n_features, numPartitions=n_tasks)
            .toDF("mask")
            .filter(size_filter)
        )

    # Build small subsets of many features incrementally: each step either appends a higher-index
    # feature or marks the subset as complete.
    subsets_df = spark.range(1).selectExpr("0L AS mask", "-1 AS last")
    for _ in range(sizes[-1]):
        next_feature = (
            f"explode(sequence(least(last + 1, {n_features}), {n_features})) AS last"
        )
        subsets_df = subsets_df.selectExpr("mask", next_feature).selectExpr(
            f"if(last < {n_features}, mask | shiftleft(1L, last), mask) AS mask", "last"
        )
        subsets_df = subsets_df.repartition(n_tasks, "mask")
    return subsets_df.select("mask").filter(size_filter)


def score_subsets(
    df: DataFrame,
    features: Sequence[str],
    target: str = TARGET,
    min_size: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """The cross-validated scores of every subset, over complete rows that carry a `fold`."""
    n_features = len(features)
    masks_df = enumerate_subsets(
        df.sparkSession, n_features, size_range(n_features, min_size, max_size)
    )
    folds = fold_moments(df, features, target)
    if len(folds) < 2 or min(fold.count for fold in folds) < MIN_ROWS_PER_FOLD:
        raise ValueError(
            f"The search needs at least {MIN_ROWS_PER_FOLD} complete rows per fold"
        )
    cv = CrossValidation(folds)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = batch["mask"].to_numpy()
            membership = (masks[:, None] >> np.arange(n_features)) & 1
            sizes = membership.sum(axis=1)
            for k in np.unique(sizes):
                subsets = np.nonzero(membership[sizes == k])[1].reshape(-1, k)
                scores = cv.scores(subsets)
                yield pa.RecordBatch.from_pydict({"mask": masks[sizes == k], **scores})

    scores_df = masks_df.mapInArrow(
        score_partition, "mask long, " + ", ".join(f"{s} double" for s in SCORES)
    )
    return scores_df.select(
        format_feature_list(col("mask"), features).alias("features"),
        bit_count("mask").alias("n_features"),
        *SCORES,
    )


def _ranking_keys() -> dict[str, Column]:
    """Return best-first sort keys. Scores are rounded so numerical noise does not break ties."""
    return {
        "_lost_r2": -round_half_even("cv_r2_mean", SCORE_DECIMALS),
        "_rmse": round_half_even("cv_rmse_mean", SCORE_DECIMALS),
        "n_features": col("n_features"),
        "features": col("features"),
    }


def rank_subsets(scores_df: DataFrame) -> DataFrame:
    """Add a 1-based `rank`, ordering by descending R2, then ascending RMSE, size and name."""
    sort_keys = _ranking_keys()
    keyed_df = materialize(scores_df.withColumns(sort_keys), "subset-scores")
    ranked_df = Ranking.by_columns(keyed_df, list(sort_keys)).with_position("rank")
    return ranked_df.select(*scores_df.columns, (col("rank") + 1).alias("rank"))


def top_subsets(scores_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` subsets, using the same ordering as `rank_subsets`."""
    return top_ranked(scores_df, list(_ranking_keys().values()), n).select(
        "rank", *scores_df.columns
    )


def best_per_size(scores_df: DataFrame) -> DataFrame:
    """Return the best subset of each size, using the same ordering as `rank_subsets`."""
    sort_keys = _ranking_keys()
    best_df = earliest_rows(
        scores_df.withColumns(sort_keys), ["n_features"], list(sort_keys)
    )
    return best_df.select("n_features", "features", *SCORES)
