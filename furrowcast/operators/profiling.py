"""Summary tables for exploratory charts: feature distributions and feature-target relationships."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from furrowcast.columns import TARGET
from furrowcast.functions.expressions import array_constant, quoted
from furrowcast.operators.ranking import top_ranked
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import create_local_df

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one (slot, x) row per non-null value; `slot` is the index into `features`."""
    values = array(*[expr(f"double({quoted(name)})") for name in features])
    return df.select(*passthrough_cols, posexplode(values).alias("slot", "x")).filter(
        "x IS NOT NULL"
    )


def _fill_missing_features(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace `slot` with the feature name, adding features with no values with `n_rows` = 0."""
    names = create_local_df(
        stats.sparkSession, enumerate(features), "slot int, feature string"
    )
    return names.join(stats, "slot", "left").fillna(0, ["n_rows"]).drop("slot")


def feature_target_profile(
    df: DataFrame, features: Sequence[str], target: str = TARGET, bins: int = 20
) -> DataFrame:
    """Split each feature into `bins` equal-width bins and average the target per non-empty bin."""
    values = _unpivot_features(
        materialize(df.select(*features, target), "features"), features, target
    )
    bounds = values.groupBy("slot").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bin_index = expr(
        f"if(hi = lo, 0, least({bins - 1}, floor(({bins} * (x - lo)) / (hi - lo))))"
    )
    summary = (
        values.join(broadcast(bounds), "slot")  # Safe to broadcast: one row per feature
        .groupBy("slot", bin_index.cast("int").alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            F.min("x").alias("min_value"),
            F.max("x").alias("max_value"),
            avg(target).alias("mean_irrigation"),
        )
    )
    feature_name = get(array_constant(list(features), "array<string>"), col("slot"))
    return summary.withColumn("slot", feature_name).withColumnRenamed("slot", "feature")


def feature_target_correlation(
    df: DataFrame, features: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Rank features by their absolute Pearson correlation with the target.

    The correlation is null if either variable is constant over the rows where both are non-null.
    """
    y = col(target)
    has_variance = (F.min("x") < F.max("x")) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop("x", y), stddev_pop("x") * stddev_pop(y))
    stats = (
        _unpivot_features(df.filter(y.isNotNull()), features, target)
        .groupBy("slot")
        .agg(
            count("*").alias("n_rows"), when(has_variance, pearson).alias("correlation")
        )
    )
    abs_corr_desc = F.round(F.abs("correlation"), 9).desc_nulls_last()
    return top_ranked(
        _fill_missing_features(stats, features),
        [abs_corr_desc, "feature"],
        len(features),
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each feature's percentiles using mergeable sketches.

    The relative rank error is 1/`accuracy`.
    """
    quantiles = percentile_approx(
        "x", [percent / 100 for percent in percentiles], accuracy
    )
    stats = (
        _unpivot_features(df, features)
        .groupBy("slot")
        .agg(count("*").alias("n_rows"), quantiles.alias("values"))
    )
    return (
        _fill_missing_features(stats, features)
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percent"))
        .select(
            "feature", "percent", "n_rows", get("values", col("place")).alias("value")
        )
    )
