"""DuckDB SQL for the final output tables of the streaming jobs."""

from pricehorizon.plans.bars_sql import BAR_ROLLING_INDICATORS
from pricehorizon.plans.exploration_sql import RETURNS_CTE
from pricehorizon.plans.feeds_sql import INGEST_MONTHLY_PANELS
from pricehorizon.plans.files_sql import FILE_MONTHS_CTE
from pricehorizon.plans.forecast_log_sql import FORECAST_OUTCOMES_CTE
from pricehorizon.plans.shared_sql import BARS_CTE

STREAM_MONTHLY_PANELS = INGEST_MONTHLY_PANELS

STREAM_PANEL_FILES = f"WITH {FILE_MONTHS_CTE} SELECT * FROM file_months"

STREAM_EXTREME_RETURNS = f"""
WITH {RETURNS_CTE}
SELECT a.panel_id, a.month_start, a.return_1m, count(b.return_1m) AS history_count,
       (a.return_1m - avg(b.return_1m)) / stddev_samp(b.return_1m) AS zscore
FROM returns a JOIN returns b ON a.panel_id = b.panel_id AND b.month_start < a.month_start
GROUP BY 1, 2, 3 HAVING history_count >= 12 AND count(DISTINCT b.return_1m) > 1 AND abs(zscore) > 3
"""

STREAM_MONTHLY_BARS = f"""
WITH {BARS_CTE}
SELECT source_id, date_trunc('month', bar_ts)::DATE AS month_start, count(*) AS bar_count,
       count(close_price) AS value_count, avg(close_price) AS mean_close
FROM bars GROUP BY 1, 2
"""

STREAM_LATEST_INDICATORS = f"""
SELECT * FROM ({BAR_ROLLING_INDICATORS}) QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY source_id)
"""

STREAM_FORECAST_ERRORS = f"""
WITH {FORECAST_OUTCOMES_CTE}
SELECT model_name, target_date, count(*) AS forecast_count, avg(miss) AS mean_error, avg(abs(miss)) AS mae_return,
       sqrt(avg(miss ** 2)) AS rmse_return
FROM scored GROUP BY model_name, target_date
"""
