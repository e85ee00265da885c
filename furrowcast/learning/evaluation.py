"""Evaluation summaries for irrigation predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, trunc

from furrowcast.columns import SITE_DAY, TARGET
from furrowcast.functions.metrics import named, regression_metrics
from furrowcast.learning.scoring import ACTUAL, PREDICTED
from furrowcast.operators.skew import salted_join, sample_range_bounds

CELLS_PER_UNIT = 50


def error_summary(
    residuals_df: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = ("mae", "rmse", "r2"),
) -> DataFrame:
    """Compute the prediction count and the requested error metrics per group."""
    metrics = regression_metrics(col(ACTUAL), col(PREDICTED))
    scored_df = residuals_df.filter(col(PREDICTED).isNotNull())
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), *named(metrics, measures)
    )


def accuracy_grid(residuals_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build a 2D histogram of predicted vs. actual values, for plotting at any row count."""
    bin_cols = [
        floor(col(ACTUAL) * CELLS_PER_UNIT).alias("actual_bin"),
        floor(col(PREDICTED) * CELLS_PER_UNIT).alias("predicted_bin"),
    ]
    return (
        residuals_df.filter(col(PREDICTED).isNotNull())
        .groupBy(*group_cols, *bin_cols)
        .agg(
            count("*").alias("n_rows"),
            avg(ACTUAL).alias("mean_actual"),
            avg(PREDICTED).alias("mean_predicted"),
        )
    )


def compare_with_logs(residuals_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Compute proxy target and model MAE against logged amounts, per site and month."""
    entries_df = logs_df.select(*SITE_DAY, "log_id", TARGET)
    range_bounds = sample_range_bounds(entries_df, [*SITE_DAY, "log_id"])
    scored_df = residuals_df.filter(col(PREDICTED).isNotNull())
    logged_amount = col(TARGET)
    return (
        salted_join(entries_df.dropna(subset=TARGET), scored_df, SITE_DAY, range_bounds)
        .groupBy("site_id", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_entries"),
            avg(logged_amount).alias("mean_logged"),
            avg(F.abs(logged_amount - col(ACTUAL))).alias("proxy_mae"),
            avg(F.abs(logged_amount - col(PREDICTED))).alias("model_mae"),
        )
    )
