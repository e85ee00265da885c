"""DuckDB reference SQL for the model table queries, over views named after the tables."""

from furrowcast.columns import LOGGED_FEATURES, MEASURES, PROXY_FEATURES
from furrowcast.plans.weather_sql import (
    DISTINCT_DAYS_SQL,
    TRAILING_VALUES,
    WEATHER_TABLE_SQL,
    nan_to_null_sql,
    round_half_even_sql,
)


def _rows_since_sql(condition: str) -> str:
    return f"n - coalesce(max(if({condition}, n, NULL)) OVER series, 0)"


_PREVIOUS_AMOUNT = "coalesce(lag(irrigation_amount) OVER series, 0)"
_FEATURES = {
    **{name: round_half_even_sql(name, 4) for name in MEASURES},
    **{name: round_half_even_sql(expr, 4) for name, expr in TRAILING_VALUES.items()},
    "days_since_rain": _rows_since_sql("precip_in >= 0.01"),
    "previous_irrigation_amount": round_half_even_sql(_PREVIOUS_AMOUNT, 4),
    "days_since_irrigation": _rows_since_sql("irrigation_amount > 0.001"),
    "day_of_year": "dayofyear(date)::INT",
    "month": "month(date)::INT",
}


def _feature_columns_sql(features: list[str]) -> str:
    return ", ".join(f"{_FEATURES[name]} AS {name}" for name in features)


def proxy_table_sql(weather_sql: str) -> str:
    """Build SQL for the proxy model table from a query returning deduplicated daily weather."""
    return f"""
    SELECT site_id, date, 'proxy_et0_minus_precip' AS target_type,
        {round_half_even_sql("irrigation_amount", 4)} AS irrigation_amount, 'proxy_inches' AS irrigation_unit,
        {round_half_even_sql("irrigation_amount", 4)} AS estimated_irrigation_need_in,
        {_feature_columns_sql(PROXY_FEATURES)}
    FROM (
        SELECT *, greatest(coalesce(et0_in, 0) - coalesce(precip_in, 0), 0) AS irrigation_amount,
            row_number() OVER (PARTITION BY site_id ORDER BY date) AS n
        FROM ({weather_sql})
    )
    WINDOW series AS (PARTITION BY site_id ORDER BY n)
    """


PROXY_TABLE_SQL = proxy_table_sql(DISTINCT_DAYS_SQL)
PROXY_TABLE_FROM_RESPONSES_SQL = proxy_table_sql(WEATHER_TABLE_SQL)

PROXY_TABLE_FROM_SITES_SQL = f"""
WITH weather_responses AS (
    SELECT answers.* FROM main.weather_responses AS answers
    JOIN sites USING (site_id, start_date, end_date)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND start_date <= end_date
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
{PROXY_TABLE_FROM_RESPONSES_SQL}
"""

LOG_ENTRIES_SQL = f"""
SELECT * REPLACE (
    {nan_to_null_sql("irrigation_amount")} AS irrigation_amount,
    {nan_to_null_sql("pivot_runtime_hours")} AS pivot_runtime_hours,
    {nan_to_null_sql("pivot_speed_pct")} AS pivot_speed_pct)
FROM irrigation_logs
"""

LOGGED_TABLE_SQL = f"""
SELECT * FROM (
    SELECT log_id, site_id, date, 'real_farmer_irrigation' AS target_type,
        {round_half_even_sql("irrigation_amount", 4)} AS irrigation_amount, irrigation_unit, field_name, notes,
        {round_half_even_sql("pivot_runtime_hours", 4)} AS pivot_runtime_hours,
        {round_half_even_sql("pivot_speed_pct", 4)} AS pivot_speed_pct,
        {_feature_columns_sql(LOGGED_FEATURES)}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date, log_id) AS n
        FROM ({LOG_ENTRIES_SQL}) JOIN ({DISTINCT_DAYS_SQL}) USING (site_id, date)
    )
    WINDOW series AS (PARTITION BY site_id ORDER BY n)
) WHERE irrigation_amount IS NOT NULL
"""


def _site_profiles_sql(source_sql: str, features: list[str]) -> str:
    return f"""
    SELECT site_id, target_type, 'irrigation_amount' AS target_col,
        target_type = 'proxy_et0_minus_precip' AS using_proxy_target, {features} AS feature_cols,
        count(*) AS n_rows, min(date)::VARCHAR AS date_min, max(date)::VARCHAR AS date_max
    FROM ({source_sql}) GROUP BY site_id, target_type
    """


SITE_PROFILES_SQL = f"""
{_site_profiles_sql(PROXY_TABLE_SQL, PROXY_FEATURES)}
UNION ALL {_site_profiles_sql(LOGGED_TABLE_SQL, LOGGED_FEATURES)}
"""

LABEL_COVERAGE_SQL = f"""
WITH outcomes AS (
    SELECT site_id, days.date AS weather_date, CASE
        WHEN log_id IS NULL THEN 'unlogged' WHEN logs.date IS NULL THEN 'undated'
        WHEN days.date IS NULL THEN 'unmatched' WHEN irrigation_amount IS NULL THEN 'blank'
        ELSE 'usable' END AS outcome
    FROM ({DISTINCT_DAYS_SQL}) AS days FULL JOIN ({LOG_ENTRIES_SQL}) AS logs USING (site_id, date)
)
SELECT site_id, count(DISTINCT weather_date) AS weather_days,
    count(*) FILTER (outcome = 'unlogged') AS unlogged_days,
    count(*) FILTER (outcome = 'undated') AS undated_entries,
    count(*) FILTER (outcome = 'unmatched') AS unmatched_entries,
    count(*) FILTER (outcome = 'blank') AS blank_entries,
    count(*) FILTER (outcome = 'usable') AS usable_entries
FROM outcomes GROUP BY site_id
"""

FIELD_HISTORY_SQL = f"""
SELECT log_id, site_id, field_name, date, irrigation_amount,
    {_PREVIOUS_AMOUNT} AS previous_irrigation_amount,
    {_rows_since_sql("irrigation_amount > 0.001")} AS days_since_irrigation
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, field_name ORDER BY date, log_id) AS n
    FROM ({LOG_ENTRIES_SQL}) WHERE date IS NOT NULL
)
WINDOW series AS (PARTITION BY site_id, field_name ORDER BY n)
"""

PRIOR_IRRIGATION_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date) AS n FROM ({PROXY_TABLE_SQL})
)
SELECT today.site_id, today.date, today.irrigation_amount,
    today.n - coalesce(watered.n, 0) AS days_since_prior_irrigation,
    watered.date AS prior_irrigation_date
FROM numbered AS today
ASOF LEFT JOIN (SELECT * FROM numbered WHERE days_since_irrigation = 0) AS watered
    ON today.site_id = watered.site_id AND today.n > watered.n
"""

SMOOTHED_TREND_SQL = f"""
SELECT site_id, date, row_number() OVER week AS position,
    avg(max_temp_f) OVER week AS max_temp_7day_avg_f,
    avg(irrigation_amount) OVER week AS irrigation_7day_avg
FROM ({PROXY_TABLE_SQL}) WINDOW week AS (PARTITION BY site_id ORDER BY date ROWS 6 PRECEDING)
"""


def _unpivot_features_sql(source_sql: str, features: list[str]) -> str:
    return f"""
    SELECT unnest({features}) AS feature, unnest([{", ".join(features)}]::DOUBLE[]) AS x,
        irrigation_amount AS y
    FROM ({source_sql})
    """


FEATURE_PROFILE_SQL = f"""
WITH spans AS (
    SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM ({_unpivot_features_sql(PROXY_TABLE_SQL, PROXY_FEATURES)}) WHERE x IS NOT NULL
)
SELECT feature, if(hi = lo, 0, least(19, floor((20 * (x - lo)) / (hi - lo))))::INT AS bin,
    count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value, avg(y) AS mean_irrigation
FROM spans GROUP BY ALL
"""

FEATURE_CORRELATION_SQL = f"""
SELECT *,
    row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS rank
FROM (
    SELECT feature, count(x) AS n_rows, {nan_to_null_sql("corr(x, y)")} AS correlation
    FROM ({_unpivot_features_sql(LOGGED_TABLE_SQL, LOGGED_FEATURES)}) GROUP BY feature
)
"""
