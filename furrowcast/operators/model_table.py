"""Build the model table: one row per day or log entry, with an irrigation target and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from furrowcast.columns import (
    LOG_NUMERIC_COLUMNS,
    LOG_TEXT_COLUMNS,
    LOGGED_FEATURES,
    LOGGED_TARGET_TYPE,
    NOISE_RANGES,
    PROXY_FEATURES,
    PROXY_TARGET_TYPE,
    PROXY_UNIT,
    SITE_DAY,
    TARGET,
    UNKNOWN_UNIT,
)
from furrowcast.functions.dates import calendar_features, format_iso_date
from furrowcast.functions.draws import uniform_int
from furrowcast.functions.numbers import floor_at_zero, nan_to_null
from furrowcast.operators.cleaning import (
    ensure_measures,
    nans_to_null,
    round_doubles,
    select_present,
)
from furrowcast.operators.series import (
    Features,
    add_series_features,
    prior_max,
    previous_or_zero,
    rolling_mean,
    rows_since,
    running_count,
)
from furrowcast.operators.skew import (
    RangeBounds,
    many_to_many_join,
    salted_join,
    sample_range_bounds,
)
from furrowcast.operators.weather import (
    RAIN_THRESHOLD_IN,
    TRAILING_WEATHER,
    deduplicate_days,
)
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import require_columns

IRRIGATION_THRESHOLD = 0.001
MODEL_DECIMALS = 4
NOISE_SEED = 7
TREND_ROWS = 7

ESTIMATED_NEED = "estimated_irrigation_need_in"
PROXY_INPUTS = ["et0_in", "precip_in"]
LOG_ORDER = [*SITE_DAY, "log_id"]
COUNTERS = ["days_since_rain", "days_since_irrigation"]
_TARGET_COLUMNS = ["target_type", TARGET, "irrigation_unit"]
_LOG_DETAILS = [*LOG_TEXT_COLUMNS, *LOG_NUMERIC_COLUMNS]


def proxy_target() -> dict[str, Column]:
    """Return the target columns used without logs: evapotranspiration minus rain, floored at 0."""
    deficit = floor_at_zero(zeroifnull("et0_in") - zeroifnull("precip_in"))
    return {
        "target_type": lit(PROXY_TARGET_TYPE),
        TARGET: deficit,
        "irrigation_unit": lit(PROXY_UNIT),
        ESTIMATED_NEED: deficit,
    }


def irrigation_history() -> Features:
    """Define the lagged amount and the rows since the last irrigation (current row included)."""
    return {
        "previous_irrigation_amount": previous_or_zero(TARGET),
        "days_since_irrigation": rows_since(col(TARGET) > IRRIGATION_THRESHOLD),
    }


def _with_features(
    df: DataFrame,
    order: Sequence[str],
    rain_threshold_in: float,
    bounds: RangeBounds | None = None,
) -> DataFrame:
    """Compute all features per site. Null-target rows count in the windows and are then dropped."""
    has_target = col(TARGET).isNotNull()
    features = {
        **TRAILING_WEATHER,
        "days_since_rain": rows_since(col("precip_in") >= rain_threshold_in),
        **irrigation_history(),
        "position": running_count(has_target),
        "n_so_far": running_count(lit(True)),
    }
    derived = add_series_features(df, ["site_id"], order, features, bounds)
    return round_doubles(
        derived.withColumns(calendar_features()).filter(has_target), MODEL_DECIMALS
    )


def proxy_model_table(
    weather: DataFrame, rain_threshold_in: float = RAIN_THRESHOLD_IN
) -> DataFrame:
    """Build the model table from daily weather alone, with one row per site and date."""
    require_columns(weather, [*SITE_DAY, *PROXY_INPUTS], "weather table")
    return proxy_rows(deduplicate_days(ensure_measures(weather)), rain_threshold_in)


def proxy_rows(
    weather: DataFrame, rain_threshold_in: float = RAIN_THRESHOLD_IN
) -> DataFrame:
    """Build the proxy model table from deduplicated daily weather that has all measure columns."""
    table = _with_features(
        weather.withColumns(proxy_target()), ["date"], rain_threshold_in
    )
    return table.select(*SITE_DAY, *_TARGET_COLUMNS, ESTIMATED_NEED, *PROXY_FEATURES)


def logged_model_table(
    weather: DataFrame, logs: DataFrame, rain_threshold_in: float = RAIN_THRESHOLD_IN
) -> DataFrame:
    """Build the model table from irrigation logs: one row per entry with weather and an amount.

    Window features cover only a site's log entries, so days without an entry are ignored. A site
    or day may have any number of entries, as both the join and the windows split skewed keys.
    """
    return _logged_rows(weather, logs, rain_threshold_in).drop("n_so_far")


def incremental_logged_rows(
    weather: DataFrame, logs: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Build rows of the logged model table incrementally from truncated histories.

    `anchors` holds each truncated site's first row after the cutoff, as computed from its full
    history, and provides the counter offsets. Trailing features are only correct once their window
    frames are full, so the caller must drop each truncated site's first TRAILING_REACH rows.
    """
    df = materialize(_logged_rows(weather, logs, RAIN_THRESHOLD_IN), "cut-histories")
    baseline = anchors.select(
        "log_id", *[col(name).alias(f"_{name}") for name in COUNTERS]
    )
    offsets = df.join(baseline, "log_id").select(
        "site_id",
        *[(col(f"_{name}") - col(name)).alias(f"_{name}") for name in COUNTERS],
    )
    joined = salted_join(
        df, offsets, ["site_id"], sample_range_bounds(df, LOG_ORDER), "left"
    )
    # A counter equal to the running row count has not reset since the cutoff, so needs the offset.
    deltas = {
        name: expr(f"if({name} = n_so_far, zeroifnull(_{name}), 0)")
        for name in COUNTERS
    }
    corrected = joined.withColumns(
        {name: col(name) + deltas[name] for name in COUNTERS}
    )
    return corrected.select(df.drop("n_so_far").columns)


def _logged_rows(
    weather: DataFrame, logs: DataFrame, rain_threshold_in: float
) -> DataFrame:
    require_columns(weather, SITE_DAY, "weather table")
    require_columns(logs, [*LOG_ORDER, TARGET], "irrigation log")
    if "irrigation_unit" not in logs.columns:
        logs = logs.withColumn("irrigation_unit", lit(UNKNOWN_UNIT))
    logs = logs.withColumn("target_type", lit(LOGGED_TARGET_TYPE))
    entry_columns = ["log_id", *SITE_DAY, *_TARGET_COLUMNS, *_LOG_DETAILS]
    entries = nans_to_null(select_present(logs, entry_columns))
    bounds = sample_range_bounds(entries, LOG_ORDER)
    joined = salted_join(
        entries, deduplicate_days(ensure_measures(weather)), SITE_DAY, bounds
    )
    table = _with_features(joined, ["date", "log_id"], rain_threshold_in, bounds)
    return select_present(table, [*entry_columns, *LOGGED_FEATURES, "n_so_far"])


def mixed_model_table(
    weather: DataFrame,
    irrigation: DataFrame,
    sites: DataFrame,
    rain_threshold_in: float = RAIN_THRESHOLD_IN,
) -> DataFrame:
    """Build the model table from the rows of per-site files, preserving duplicate dates.

    `sites` lists the sites to build, and its `has_log` flag selects the logged or proxy target.
    `weather` and `irrigation` each have a `row_no` column that orders rows within a date.
    """
    has_log = col("has_log")
    days = weather.withColumnRenamed("row_no", "weather_row")
    days = days.join(sites.select("site_id", "has_log"), "site_id")
    entries = irrigation.withColumnRenamed("row_no", "log_row")
    joined = (
        many_to_many_join(
            days.filter(has_log), entries, SITE_DAY, "weather_row", "log_row"
        )
        .unionByName(days.filter(~has_log), allowMissingColumns=True)
        .withColumns(
            {"target_type": lit(LOGGED_TARGET_TYPE), ESTIMATED_NEED: lit(None)}
        )
    )
    targets = {
        name: when(has_log, col(name)).otherwise(proxy)
        for name, proxy in proxy_target().items()
    }
    df = materialize(joined.withColumns(targets), "paired-rows")
    order = ["date", "weather_row", "log_row"]
    table = _with_features(
        df, order, rain_threshold_in, sample_range_bounds(df, ["site_id", *order])
    )
    irrigation_columns = [*_TARGET_COLUMNS, ESTIMATED_NEED, *_LOG_DETAILS]
    features = [
        name if name in PROXY_FEATURES else when(has_log, col(name)).alias(name)
        for name in LOGGED_FEATURES
    ]
    return table.select("site_id", "position", "date", *irrigation_columns, *features)


def field_history(logs: DataFrame) -> DataFrame:
    """Compute irrigation history features for dated log entries, partitioned by site and field."""
    field_key = ["site_id", "field_name"]
    order = ["date", "log_id"]
    entries = logs.select(
        "log_id", *field_key, "date", nan_to_null(TARGET).alias(TARGET)
    )
    bounds = sample_range_bounds(entries, [*field_key, *order])
    dated_entries = entries.filter(col("date").isNotNull())
    return add_series_features(
        dated_entries, field_key, order, irrigation_history(), bounds
    )


def with_prior_irrigation(table: DataFrame) -> DataFrame:
    """Add irrigation recency features to a proxy model table, using only preceding rows.

    `days_since_irrigation` is 0 exactly when the day's own target is positive, so it leaks the
    target into any model that uses it. `days_since_prior_irrigation` does not.
    """
    is_irrigated = col("days_since_irrigation") == 0
    features = {
        "days_since_prior_irrigation": rows_since(is_irrigated, include_current=False),
        "prior_irrigation_date": prior_max(when(is_irrigated, col("date"))),
    }
    return add_series_features(table, ["site_id"], ["date"], features)


def smoothed_trend(table: DataFrame) -> DataFrame:
    """Compute per-site 7-row rolling means of max temperature and irrigation for a proxy table."""
    features = {
        "position": running_count(lit(True)),
        "max_temp_7day_avg_f": rolling_mean("max_temp_f", TREND_ROWS),
        "irrigation_7day_avg": rolling_mean(TARGET, TREND_ROWS),
    }
    return add_series_features(table, ["site_id"], ["date"], features).select(
        *SITE_DAY, *features
    )


def with_noise_features(
    table: DataFrame, id_cols: Sequence[str] = tuple(SITE_DAY), seed: int = NOISE_SEED
) -> DataFrame:
    """Add random noise columns as negative controls; a sound model finds no signal in them."""
    return table.withColumns(
        {
            name: uniform_int(seed, name, id_cols, *bounds)
            for name, bounds in NOISE_RANGES.items()
        }
    )


def site_profiles(table: DataFrame) -> DataFrame:
    """Summarise the target, features, row count and date range per site and target type."""
    is_proxy = col("target_type") == PROXY_TARGET_TYPE
    features = when(is_proxy, lit(PROXY_FEATURES)).otherwise(lit(LOGGED_FEATURES))
    return table.groupBy("site_id", "target_type").agg(
        lit(TARGET).alias("target_col"),
        is_proxy.alias("using_proxy_target"),
        features.alias("feature_cols"),
        count("*").alias("n_rows"),
        format_iso_date(F.min("date")).alias("date_min"),
        format_iso_date(F.max("date")).alias("date_max"),
    )


def label_coverage(weather: DataFrame, logs: DataFrame) -> DataFrame:
    """Count, per site, the days and entries kept or dropped when joining logs to weather.

    Both inputs are unioned and counted per day in one aggregation, which avoids a skewed join.
    """
    days = weather.select(*SITE_DAY, lit(True).alias("weather"))
    entries = logs.select(*SITE_DAY, "log_id", nan_to_null(TARGET).alias("amount"))
    daily_counts = (
        days.unionByName(entries, allowMissingColumns=True)
        .groupBy(*SITE_DAY)
        .agg(
            (count("weather") > 0).alias("has_weather"),
            count("log_id").alias("entries"),
            count("amount").alias("amounts"),
        )
    )
    metrics = {
        "weather_days": "count_if(has_weather)",
        "unlogged_days": "count_if(has_weather AND entries = 0)",
        "undated_entries": "sum(if(date IS NULL, entries, 0))",
        "unmatched_entries": "sum(if(date IS NOT NULL AND NOT has_weather, entries, 0))",
        "blank_entries": "sum(if(has_weather, entries - amounts, 0))",
        "usable_entries": "sum(if(has_weather, amounts, 0))",
    }
    agg_exprs = [expr(sql).alias(name) for name, sql in metrics.items()]
    return daily_counts.groupBy("site_id").agg(*agg_exprs)
