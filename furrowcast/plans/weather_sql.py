"""DuckDB SQL equivalents of the weather queries, run on views named after the tables."""

from furrowcast.columns import MEASURES
from furrowcast.sources.weather_service import DAILY_VARIABLES, HOURLY_VARIABLES


def round_half_even_sql(expression: str, decimals: int) -> str:
    """Build SQL that scales by 10^decimals, rounds half to even and scales back."""
    return f"round_even(({expression}) * 1e{decimals}, 0) / 1e{decimals}"


def nan_to_null_sql(column: str) -> str:
    """Build SQL that replaces NaN with null in a column."""
    return f"if(isnan({column}), NULL, {column})"


def _ordered_sum_sql(values: str) -> str:
    """Build SQL that sums a list from left to right, so that ties round deterministically."""
    non_null = f"list_filter({values}, lambda x: x IS NOT NULL)"
    return f"if(list_count({values}) > 0, list_reduce({non_null}, lambda a, b: a + b, 0e0), NULL)"


def _ordered_mean_sql(values: str) -> str:
    return f"{_ordered_sum_sql(values)} / list_count({values})"


def _trailing_values_sql(column: str, window_size: int) -> str:
    return f"[{', '.join(f'lag({column}, {offset}) OVER series' for offset in reversed(range(window_size)))}]"


TRAILING_VALUES = {
    "temp_3day_avg_f": _ordered_mean_sql(_trailing_values_sql("mean_temp_f", 3)),
    "temp_5day_avg_f": _ordered_mean_sql(_trailing_values_sql("mean_temp_f", 5)),
    "precip_3day_sum_in": _ordered_sum_sql(_trailing_values_sql("precip_in", 3)),
    "precip_5day_sum_in": _ordered_sum_sql(_trailing_values_sql("precip_in", 5)),
    "wind_3day_avg_mph": _ordered_mean_sql(_trailing_values_sql("avg_wind_mph", 3)),
    "et0_3day_sum_in": _ordered_sum_sql(_trailing_values_sql("et0_in", 3)),
}

DISTINCT_DAYS_SQL = f"""
SELECT DISTINCT site_id, date, {", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in MEASURES)}
FROM daily_weather
"""

_SECTIONS = {"daily": DAILY_VARIABLES, "hourly": HOURLY_VARIABLES}
_VARIABLES = [(section, name) for section, names in _SECTIONS.items() for name in names]
_ARRAYS = [*_VARIABLES, ("daily", "time"), ("hourly", "time")]
_MISSING_ARRAY_CHECKS = [
    f"json_type(doc, '$.{s}.{name}') IS DISTINCT FROM 'ARRAY'" for s, name in _ARRAYS
]
_NON_NUMERIC_CHECKS = [
    f"NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.{s}.{name}[*]'))"
    for s, name in _VARIABLES
]
_LENGTH_MISMATCH_CHECKS = [
    f"json_array_length(doc, '$.{s}.{name}') != json_array_length(doc, '$.{s}.time')"
    for s, name in _VARIABLES
]

_RESPONSE_STATUS_SQL = rf"""
WITH documents AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM weather_responses
), timed AS (
    SELECT *,
        list_transform(json_extract_string(doc, '$.daily.time[*]'), lambda t:
            if(regexp_full_match(t, '\d\d\d\d-\d\d-\d\d'), try_cast(t AS DATE), NULL)) AS days,
        list_transform(json_extract_string(doc, '$.hourly.time[*]'), lambda t:
            if(length(t) = 16, try_strptime(t, '%Y-%m-%dT%H:%M'), NULL)) AS hours
    FROM documents
)
SELECT *, CASE
    WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN {" OR ".join([*_MISSING_ARRAY_CHECKS, *_NON_NUMERIC_CHECKS])} THEN 'missing_field'
    WHEN {" OR ".join(_LENGTH_MISMATCH_CHECKS)} THEN 'ragged'
    WHEN list_unique(days) < len(days) OR list_count(hours) < len(hours) THEN 'bad_time'
    ELSE 'ok' END AS status
FROM timed
"""

RESPONSE_AUDIT_SQL = f"""
SELECT response_id, site_id, status,
    if(status = 'ok', len(days), NULL)::INT AS n_days,
    if(status = 'ok', len(hours), NULL)::INT AS n_hours,
    if(status = 'ok', list_min(days), NULL) AS first_date,
    if(status = 'ok', list_max(days), NULL) AS last_date
FROM ({_RESPONSE_STATUS_SQL})
"""


def _unnest_sql(section: str, name: str) -> str:
    return f"unnest(json_extract(doc, '$.{section}.{name}')::DOUBLE[])"


DAILY_ENTRIES_SQL = f"""
SELECT response_id, site_id, unnest(days) AS date,
    {", ".join(f"{_unnest_sql('daily', name)} AS {alias}" for name, alias in DAILY_VARIABLES.items())}
FROM ({_RESPONSE_STATUS_SQL}) WHERE status = 'ok'
"""

HOURLY_ENTRIES_SQL = f"""
SELECT response_id, site_id, (generate_subscripts(hours, 1) - 1)::INT AS position,
    unnest(hours) AS local_time, unnest(hours)::DATE AS date,
    {", ".join(f"{_unnest_sql('hourly', name)} AS {name}" for name in HOURLY_VARIABLES)}
FROM ({_RESPONSE_STATUS_SQL}) WHERE status = 'ok'
"""

LATEST_DAILY_WEATHER_SQL = f"""
WITH hours AS (
    SELECT response_id, date,
        list(relative_humidity_2m ORDER BY position) AS humidity,
        list(wind_speed_10m ORDER BY position) AS wind
    FROM ({HOURLY_ENTRIES_SQL}) GROUP BY ALL
), means AS (
    SELECT response_id, date,
        {_ordered_mean_sql("humidity")} AS mean_humidity_pct, {_ordered_mean_sql("wind")} AS avg_wind_mph
    FROM hours
)
SELECT site_id, date, response_id, fetched_at, {", ".join(MEASURES)}
FROM ({DAILY_ENTRIES_SQL})
JOIN weather_responses USING (response_id, site_id)
LEFT JOIN means USING (response_id, date)
QUALIFY row_number() OVER (
    PARTITION BY site_id, date ORDER BY fetched_at DESC, response_id DESC) = 1
"""

WEATHER_TABLE_SQL = f"""
SELECT site_id, date,
    {", ".join(f"{round_half_even_sql(name, 3)} AS {name}" for name in MEASURES)},
    {", ".join(f"{round_half_even_sql(expr, 3)} AS {name}" for name, expr in TRAILING_VALUES.items())},
    n - max(if(precip_in >= 0.01, n, NULL)) OVER series AS days_since_rain,
    dayofyear(date)::INT AS day_of_year, month(date)::INT AS month
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date) AS n FROM ({LATEST_DAILY_WEATHER_SQL})
)
WINDOW series AS (PARTITION BY site_id ORDER BY n)
"""

MERGED_WEATHER_SQL = f"""
SELECT site_id, date,
    {", ".join(f"if(new.date IS NULL, old.{name}, new.{name}) AS {name}" for name in MEASURES)},
    if(new.date IS NULL, 'kept', if(old.date IS NULL, 'inserted', 'updated')) AS action
FROM ({DISTINCT_DAYS_SQL}) AS old FULL JOIN ({WEATHER_TABLE_SQL}) AS new USING (site_id, date)
"""

FETCH_OUTCOMES_SQL = """
WITH answers AS (
    SELECT * FROM weather_responses
    QUALIFY row_number() OVER (
        PARTITION BY site_id, start_date, end_date ORDER BY fetched_at DESC, response_id DESC) = 1
), requests AS (
    SELECT *,
        (abs(latitude) <= 90 AND abs(longitude) <= 180 AND start_date <= end_date) IS TRUE AS asked
    FROM sites
)
SELECT site_id, coalesce(timezone, 'America/Los_Angeles') AS timezone,
    CASE WHEN NOT asked THEN 'invalid_site' WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status >= 400 THEN 'http_error' ELSE 'fetched' END AS status,
    if(asked, http_status, NULL) AS http_status,
    if(asked AND http_status < 400, coalesce(strlen(body), 0), NULL) AS body_bytes
FROM requests LEFT JOIN answers USING (site_id, start_date, end_date)
"""

RECHECKED_STATUSES_SQL = f"""
WITH verdicts AS (
    SELECT site_id, arg_max(status, (fetched_at, response_id)) AS verdict
    FROM ({_RESPONSE_STATUS_SQL}) JOIN sites USING (site_id, start_date, end_date) GROUP BY site_id
)
SELECT site_id, status AS first_status, if(fault IS NULL, status, 'bad_answer') AS second_status,
    fault
FROM (
    SELECT *, if(status = 'fetched', nullif(verdict, 'ok'), NULL) AS fault
    FROM ({FETCH_OUTCOMES_SQL}) LEFT JOIN verdicts USING (site_id)
)
"""

IS_PERMANENT_FAILURE_SQL = (
    "(http_status // 100 = 4 AND http_status NOT IN (408, 425, 429)) IS TRUE"
)

STATUSES_ON_QUOTA_SQL = f"""
WITH first_run AS (
    SELECT *, (count(*) OVER () + 1) // 2 AS quota, status != 'invalid_site' AS is_valid,
        if(is_valid AND count_if(is_valid) OVER (ORDER BY site_id) > quota, 'deferred', status)
            AS first_status
    FROM ({FETCH_OUTCOMES_SQL})
), waiting AS (
    SELECT *, first_status = 'http_error' AND {IS_PERMANENT_FAILURE_SQL} AS is_given_up,
        first_status NOT IN ('fetched', 'invalid_site') AND NOT is_given_up AS is_open
    FROM first_run
)
SELECT site_id, first_status, CASE
    WHEN is_given_up THEN 'given_up'
    WHEN is_open AND count_if(is_open) OVER (ORDER BY first_status != 'deferred', site_id) > quota
        THEN 'deferred'
    ELSE status END AS second_status
FROM waiting
"""

SITE_CELLS_SQL = """
SELECT site_id, start_date, end_date, coalesce(timezone, 'America/Los_Angeles') AS timezone,
    floor(4 * latitude + 0.5) / 4 AS latitude, floor(4 * longitude + 0.5) / 4 AS longitude
FROM sites WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND start_date <= end_date
"""

GRID_REQUESTS_SQL = f"""
SELECT latitude, longitude, timezone, min(date) AS start_date, max(date) AS end_date,
    count(DISTINCT site_id) AS n_sites
FROM (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
    FROM ({SITE_CELLS_SQL})
)
GROUP BY latitude, longitude, timezone, date_trunc('month', date)
"""

MISSING_RANGES_SQL = """
WITH spans AS (
    SELECT site_id, least(start_date, min(date)) AS first_day, end_date
    FROM sites LEFT JOIN daily_weather USING (site_id)
    WHERE start_date <= end_date GROUP BY site_id, start_date, end_date
), wanted AS (
    SELECT site_id, unnest(generate_series(first_day, end_date, INTERVAL 1 DAY))::DATE AS date
    FROM spans
), missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY site_id ORDER BY date))::INT AS run
    FROM wanted ANTI JOIN daily_weather USING (site_id, date)
)
SELECT site_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_days
FROM missing GROUP BY site_id, run
"""

BACKFILLED_DAYS_SQL = f"""
WITH ranges AS MATERIALIZED (
    SELECT *, row_number() OVER () AS range_id,
        (abs(latitude) <= 90 AND abs(longitude) <= 180) IS TRUE AS asked
    FROM ({MISSING_RANGES_SQL})
    JOIN (SELECT site_id, latitude, longitude FROM sites) USING (site_id)
), weather_responses AS MATERIALIZED (
    -- Each range's answer, as if it were the only response of a site of its own.
    SELECT range_id AS response_id, range_id AS site_id, fetched_at, http_status, body
    FROM ranges JOIN archive_responses AS answers USING (site_id)
    WHERE asked AND start_date <= gap_start AND gap_end <= end_date
    QUALIFY row_number() OVER (
        PARTITION BY range_id ORDER BY fetched_at DESC, answers.response_id DESC) = 1
), wanted AS (
    SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS date FROM ranges
)
SELECT *, 'kept' AS status FROM ({DISTINCT_DAYS_SQL})
UNION ALL
SELECT wanted.site_id, wanted.date, {", ".join(round_half_even_sql(name, 3) for name in MEASURES)},
    CASE WHEN NOT asked THEN 'invalid_site' WHEN audit.status IS DISTINCT FROM 'ok' THEN 'failed'
        WHEN listed.date IS NULL THEN 'unlisted' ELSE 'filled' END
FROM wanted
LEFT JOIN ({RESPONSE_AUDIT_SQL}) AS audit ON audit.response_id = range_id
LEFT JOIN ({LATEST_DAILY_WEATHER_SQL}) AS listed ON listed.site_id = range_id AND listed.date = wanted.date
"""

DAILY_ROLLUP_SQL = f"""
SELECT site_id, local_time::DATE AS date, count(*) AS n_readings,
    {", ".join(f"avg({nan_to_null_sql(name)}) AS {alias}" for name, alias in HOURLY_VARIABLES.items())}
FROM (SELECT DISTINCT * FROM hourly_readings WHERE local_time IS NOT NULL) GROUP BY ALL
"""

DAYS_WITH_FEED_SQL = f"""
SELECT days.*, coalesce(n_readings, 0) AS n_readings,
    feed.mean_humidity_pct AS feed_humidity_pct, feed.avg_wind_mph AS feed_wind_mph
FROM ({DISTINCT_DAYS_SQL}) AS days LEFT JOIN ({DAILY_ROLLUP_SQL}) AS feed USING (site_id, date)
"""
