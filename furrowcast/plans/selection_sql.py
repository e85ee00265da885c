"""DuckDB SQL equivalents of the split and scaling queries, run on views named after the tables."""

from furrowcast.columns import LOGGED_FEATURES, WEATHER_FEATURES
from furrowcast.plans.model_tables_sql import LOGGED_TABLE_SQL, PROXY_TABLE_SQL


def _shuffled_rows_sql(table_sql: str, features: list[str], id_columns: str) -> str:
    """SQL for the complete rows with their shuffle `digest`, `place` from 0 and `total`."""
    return f"""
    SELECT *, row_number() OVER (ORDER BY digest) - 1 AS place, count(*) OVER () AS total
    FROM (SELECT *, md5(concat_ws(':', 42, {id_columns})) AS digest FROM ({table_sql}))
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in features)}
    """


_SPLIT = "if(place < ceil(0.25 * total), 'test', 'train') AS split"
_SHUFFLED_DAYS = _shuffled_rows_sql(PROXY_TABLE_SQL, WEATHER_FEATURES, "site_id, date")

EXACT_HOLDOUT_SQL = f"""
SELECT log_id, site_id, date, {_SPLIT}
FROM ({_shuffled_rows_sql(LOGGED_TABLE_SQL, WEATHER_FEATURES, "log_id")})
"""

STABLE_HOLDOUT_SQL = f"""
SELECT site_id, date, if(digest < '4', 'test', 'train') AS split FROM ({_SHUFFLED_DAYS})
"""

SHUFFLED_FOLDS_SQL = f"""
SELECT log_id, site_id, date, (place % 5)::INT AS fold
FROM ({_shuffled_rows_sql(LOGGED_TABLE_SQL, LOGGED_FEATURES, "log_id")})
"""


def _z_score_sql(name: str) -> str:
    train_window = f"({name}) FILTER (split = 'train') OVER ()"
    return f"({name} - avg{train_window}) / coalesce(nullif(stddev_pop{train_window}, 0), 1) AS {name}_z"


STANDARDISED_FEATURES_SQL = f"""
SELECT site_id, date, split, {", ".join(map(_z_score_sql, WEATHER_FEATURES))}
FROM (SELECT *, {_SPLIT} FROM ({_SHUFFLED_DAYS}))
"""
