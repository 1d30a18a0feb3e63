"""DuckDB SQL equivalents of the forecast log queries."""

from pricehorizon.plans.shared_sql import PANELS_CTE

FORECAST_OUTCOMES_CTE = f"""
{PANELS_CTE},
issued AS (
    SELECT * FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY panel_id, month_start, model_name ORDER BY issued_at DESC) = 1
),
signals AS (
    SELECT panel_id, month_start, price AS current_price,
           price / nullif(lag(price, 1) OVER w, 0) - 1 AS r1, price / nullif(lag(price, 3) OVER w, 0) - 1 AS r3,
           lag(price, 1) OVER w / nullif(lag(price, 2) OVER w, 0) - 1 AS p1,
           (r1 - p1) + 0.5 * (r1 - r3) AS momentum_signal
    FROM panels WINDOW w AS (PARTITION BY panel_id ORDER BY month_start)
),
matched AS (
    SELECT *, current_price * (1 + predicted_return) AS predicted_price,
           actual_price / nullif(current_price, 0) - 1 AS actual_return
    FROM (SELECT *, (month_start + INTERVAL 3 MONTH)::DATE AS target_date FROM issued WHERE isfinite(predicted_return))
    LEFT JOIN signals USING (panel_id, month_start)
    LEFT JOIN (SELECT panel_id, month_start AS target_date, price AS actual_price FROM panels)
        USING (panel_id, target_date)
),
scored AS (SELECT *, predicted_return - actual_return AS miss FROM matched WHERE actual_return IS NOT NULL)
"""

FORECAST_ERROR_REPORT = f"""
WITH {FORECAST_OUTCOMES_CTE}
SELECT panel_id, month_start, model_name, target_date, current_price, actual_price, predicted_price,
       predicted_price - actual_price AS price_error, price_error / nullif(actual_price, 0) AS error_fraction
FROM matched WHERE current_price IS NOT NULL AND actual_price IS NOT NULL
"""

FORECAST_ACCURACY = f"""
WITH {FORECAST_OUTCOMES_CTE}
SELECT model_name, count(*) AS forecast_count, sqrt(avg(miss ** 2)) AS rmse_return, avg(abs(miss)) AS mae_return,
       CASE WHEN count(DISTINCT actual_return) > 1
            THEN 1 - sum(miss ** 2) / (count(*) * var_pop(actual_return)) END AS r2_return,
       sqrt(avg((predicted_price - actual_price) ** 2)) AS rmse_price,
       avg(abs(predicted_price - actual_price)) AS mae_price
FROM scored GROUP BY model_name
"""

MODEL_RANKING_PER_PANEL = f"""
WITH {FORECAST_OUTCOMES_CTE},
errors AS (
    SELECT panel_id, model_name, count(*) AS forecast_count,
           sqrt(avg((predicted_price - actual_price) ** 2)) AS rmse_price,
           sqrt(avg((current_price - actual_price) ** 2)) AS no_change_rmse,
           1 - rmse_price / nullif(no_change_rmse, 0) AS skill
    FROM scored GROUP BY panel_id, model_name
)
SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY round(skill, 9) DESC NULLS LAST, model_name)::INT
              AS model_rank
FROM errors
"""

FORECASTS_SIDE_BY_SIDE = f"""
WITH {FORECAST_OUTCOMES_CTE}
SELECT panel_id, month_start, target_date, current_price, actual_price,
       max(predicted_price) FILTER (model_name = 'trend') AS trend_price,
       max(predicted_price) FILTER (model_name = 'demand') AS demand_price,
       max(predicted_price) FILTER (model_name = 'carry') AS carry_price,
       max(predicted_price) FILTER (model_name = 'trial') AS trial_price
FROM matched WHERE model_name IN ('trend', 'demand', 'carry', 'trial') GROUP BY 1, 2, 3, 4, 5
"""

MOMENTUM_CORRECTED_FORECASTS = f"""
WITH {FORECAST_OUTCOMES_CTE}
SELECT panel_id, month_start, model_name, current_price, momentum_signal,
       0.3 * coalesce(momentum_signal, 0) AS correction, predicted_return + correction AS corrected_return,
       current_price * (1 + corrected_return) AS corrected_price
FROM matched WHERE current_price IS NOT NULL
"""

CORRECTION_SUMMARY = f"""
SELECT panel_id, model_name, count(*) AS forecast_count, count(*) - count(momentum_signal) AS no_signal_count,
       avg(correction) AS mean_correction, max(abs(correction)) AS max_abs_correction
FROM ({MOMENTUM_CORRECTED_FORECASTS}) GROUP BY panel_id, model_name
"""

CORRECTION_WEIGHT_SEARCH = f"""
WITH {FORECAST_OUTCOMES_CTE},
months AS (
    SELECT model_name, month_start, row_number() OVER (PARTITION BY model_name ORDER BY month_start DESC) - 1 AS age,
           count(*) OVER (PARTITION BY model_name) // 6 AS t
    FROM scored GROUP BY model_name, month_start
),
tried AS (
    SELECT model_name, age // t AS fold, miss, coalesce(momentum_signal, 0) AS signal,
           unnest(range(17))::INT AS weight_step
    FROM scored JOIN months USING (model_name, month_start) WHERE age < 5 * t
),
folds AS (
    SELECT model_name, weight_step, avg((miss + 0.05::DOUBLE * weight_step * signal) ** 2) AS mse
    FROM tried GROUP BY model_name, weight_step, fold
)
SELECT model_name, weight_step, 0.05::DOUBLE * weight_step AS correction_weight, sqrt(avg(mse)) AS cv_rmse,
       row_number() OVER (PARTITION BY model_name ORDER BY round(sqrt(avg(mse)), 10), weight_step) = 1 AS is_best
FROM folds GROUP BY model_name, weight_step
"""
