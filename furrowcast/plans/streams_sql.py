"""DuckDB SQL for the final output of the streaming jobs, run on views named after the tables.

Streaming jobs with a batch equivalent are validated against that batch query's SQL.
"""

from furrowcast.columns import MEASURES
from furrowcast.plans.irrigation_models_sql import SAVED_MODEL_RESIDUALS_SQL
from furrowcast.plans.model_tables_sql import LOG_ENTRIES_SQL, PROXY_TABLE_SQL
from furrowcast.plans.weather_sql import DISTINCT_DAYS_SQL

DRY_SPELLS_SQL = f"""
SELECT site_id, count(*) AS n_days, max(date) AS last_date, last_rain_date,
    sum((date > last_rain_date)::INT)::BIGINT AS days_since_rain,
    sum(precip_in) FILTER (age <= 5) AS precip_5day_sum_in
FROM (
    SELECT *, max(date) FILTER (precip_in >= 0.01) OVER (PARTITION BY site_id) AS last_rain_date,
        row_number() OVER (PARTITION BY site_id ORDER BY date DESC) AS age
    FROM ({DISTINCT_DAYS_SQL})
) GROUP BY site_id, last_rain_date
"""

NETWORK_PREDICTIONS_SQL = f"""
SELECT site_id, date, temp_3day_avg_f, predicted_irrigation
FROM ({PROXY_TABLE_SQL}) JOIN ({SAVED_MODEL_RESIDUALS_SQL}) USING (site_id, date)
WHERE model_name = 'irrigation_neural'
"""

LABELLED_DAYS_SQL = f"""
SELECT log_id, site_id, date, field_name, irrigation_amount, {", ".join(MEASURES)}
FROM ({LOG_ENTRIES_SQL}) JOIN ({DISTINCT_DAYS_SQL}) USING (site_id, date)
"""
