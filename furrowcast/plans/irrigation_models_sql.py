"""DuckDB reference SQL for the model scoring queries, over views named after the tables."""

from furrowcast.columns import NOISE_RANGES, PROXY_FEATURES
from furrowcast.plans.model_tables_sql import LOG_ENTRIES_SQL, PROXY_TABLE_SQL


def _scored_rows_sql(source_sql: str) -> str:
    """Build SQL that scores each row of `source_sql` once per saved irrigation model."""
    return f"""
    WITH paired AS (
        SELECT *, [{", ".join(PROXY_FEATURES)}]::DOUBLE[] AS known,
            unnest((SELECT list(m) FROM saved_models AS m WHERE task = 'irrigation')) AS model
        FROM ({source_sql})
    ), scaled AS (
        SELECT *, list_transform(model.features, lambda name, i: if(
            name IN {PROXY_FEATURES},
            (known[list_position({PROXY_FEATURES}, name)] - model.means[i]) / model.scales[i], 0
        )) AS inputs
        FROM paired
    ), applied AS (
        SELECT *, list_reduce(model.layers, lambda below, layer: struct_update(layer, bias :=
            list_transform(
                list_transform(layer.weights, lambda unit, j:
                    layer.bias[j] + list_dot_product(unit, below.bias)),
                lambda x: CASE layer.activation
                    WHEN 'relu' THEN greatest(x, 0)
                    WHEN 'sigmoid' THEN 1 / (1 + exp(-x)) ELSE x END)),
            struct_update(model.layers[1], bias := list_transform(inputs, lambda x: coalesce(x, 0)))
        ).bias[1] AS output
        FROM scaled
    )
    SELECT *, model.model_name, list_has_any(model.features, {[*NOISE_RANGES]}) AS uses_noise,
        if(list_count(inputs) = len(inputs), greatest(output, 0), NULL) AS predicted_irrigation
    FROM applied
    """


SAVED_MODEL_RESIDUALS_SQL = f"""
SELECT model_name, site_id, date, irrigation_amount AS actual_irrigation, predicted_irrigation,
    predicted_irrigation - irrigation_amount AS error
FROM ({_scored_rows_sql(PROXY_TABLE_SQL)})
"""

SITE_ERRORS_SQL = f"""
SELECT model_name, site_id, count(*) AS n_rows,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL
        WHEN count(DISTINCT actual_irrigation) = 1 THEN bool_and(error = 0)::DOUBLE
        ELSE 1 - avg(error * error) / var_pop(actual_irrigation) END AS r2
FROM ({SAVED_MODEL_RESIDUALS_SQL}) WHERE error IS NOT NULL GROUP BY model_name, site_id
"""

ACCURACY_GRID_SQL = f"""
SELECT model_name, floor(50 * actual_irrigation)::BIGINT AS actual_bin,
    floor(50 * predicted_irrigation)::BIGINT AS predicted_bin, count(*) AS n_rows,
    avg(actual_irrigation) AS mean_actual, avg(predicted_irrigation) AS mean_predicted
FROM ({SAVED_MODEL_RESIDUALS_SQL}) WHERE error IS NOT NULL GROUP BY ALL
"""

LOG_COMPARISON_SQL = f"""
SELECT site_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n_entries,
    avg(irrigation_amount) AS mean_logged,
    avg(abs(irrigation_amount - actual_irrigation)) AS proxy_mae,
    avg(abs(irrigation_amount - predicted_irrigation)) AS model_mae
FROM ({LOG_ENTRIES_SQL}) JOIN ({SAVED_MODEL_RESIDUALS_SQL}) USING (site_id, date)
WHERE model_name = 'irrigation_neural' AND irrigation_amount IS NOT NULL AND error IS NOT NULL
GROUP BY ALL
"""

SCENARIO_ROWS_SQL = f"""
WITH latest AS (
    SELECT * FROM ({PROXY_TABLE_SQL}) QUALIFY date = max(date) OVER (PARTITION BY site_id)
), by_heat AS (SELECT * REPLACE (unnest([50, 85, 110]::DOUBLE[]) AS max_temp_f) FROM latest
), by_air AS (SELECT * REPLACE (unnest([10, 40, 100]::DOUBLE[]) AS mean_humidity_pct) FROM by_heat
), by_wind AS (SELECT * REPLACE (unnest([0, 8, 30]::DOUBLE[]) AS avg_wind_mph) FROM by_air
), by_rain AS (SELECT * REPLACE (unnest([0, 1.5]::DOUBLE[]) AS precip_in) FROM by_wind)
SELECT site_id, date AS base_date, {", ".join(PROXY_FEATURES)}
FROM (SELECT * REPLACE (max_temp_f - 10 AS temp_3day_avg_f) FROM by_rain)
"""

SCENARIO_PREDICTIONS_SQL = f"""
SELECT model_name, site_id, base_date, max_temp_f, mean_humidity_pct, avg_wind_mph, precip_in,
    predicted_irrigation, uses_noise
FROM ({_scored_rows_sql(SCENARIO_ROWS_SQL)})
"""
