"""DuckDB reference SQL for the exact market bar queries."""

from pricehorizon.plans.shared_sql import BARS_CTE

BAR_FORWARD_FILL = f"""
WITH {BARS_CTE}, closes AS (SELECT * FROM bars WHERE close_price IS NOT NULL)
SELECT a.source_id, a.bar_ts, b.close_price AS filled_close, b.bar_ts AS filled_from
FROM bars a ASOF LEFT JOIN closes b ON a.source_id = b.source_id AND a.bar_ts >= b.bar_ts
"""

BAR_ROLLING_INDICATORS = f"""
WITH {BARS_CTE},
steps AS (
    SELECT source_id, bar_ts, close_price, close_price / nullif(lag(close_price) OVER w, 0) - 1 AS return_1,
           close_price - lag(close_price) OVER w AS move,
           CASE WHEN count(close_price) OVER w12 = 12 THEN list(close_price) OVER w12 END AS recent
    FROM bars WINDOW w AS (PARTITION BY source_id ORDER BY bar_ts), w12 AS (w ROWS 11 PRECEDING)
)
SELECT source_id, bar_ts, close_price, return_1,
       CASE WHEN count(return_1) OVER w12 = 12 THEN stddev_samp(return_1) OVER w12 END AS vol_12,
       CASE WHEN count(move) OVER w6 = 6
            THEN 100 - 100 / (1 + sum(abs(move) + move) OVER w6 / nullif(sum(abs(move) - move) OVER w6, 0))
       END AS rsi_6,
       CASE WHEN list_max(recent) > list_min(recent)
            THEN (close_price - list_avg(recent)) / list_stddev_samp(recent) END AS zscore_12,
       (len(list_filter(recent, lambda x: x < close_price))
        + (len(list_filter(recent, lambda x: x = close_price)) + 1) / 2) / 12 AS pctile_12
FROM steps
WINDOW w AS (PARTITION BY source_id ORDER BY bar_ts), w6 AS (w ROWS 5 PRECEDING), w12 AS (w ROWS 11 PRECEDING)
"""

BAR_RETURN_OUTLIERS = f"""
WITH {BARS_CTE},
returns AS (
    SELECT source_id, bar_ts, close_price,
           close_price / nullif(lag(close_price) OVER (PARTITION BY source_id ORDER BY bar_ts), 0) - 1 AS bar_return
    FROM bars WHERE close_price IS NOT NULL
)
SELECT *, (bar_return - avg(bar_return) OVER source) / stddev_samp(bar_return) OVER source AS zscore
FROM returns WINDOW source AS (PARTITION BY source_id)
QUALIFY max(bar_return) OVER source > min(bar_return) OVER source AND abs(zscore) > 3
"""

BAR_CLOSE_SUMMARY = f"""
WITH {BARS_CTE}
SELECT source_id, count(close_price) AS value_count, avg(close_price) AS mean_close,
       stddev_samp(close_price) AS std_dev,
       min(close_price) AS min_close, quantile_cont(close_price, 0.25) AS q25, quantile_cont(close_price, 0.5) AS q50,
       quantile_cont(close_price, 0.75) AS q75, max(close_price) AS max_close
FROM bars GROUP BY source_id
"""

PRICE_BARS_ASOF_EQUITY = f"""
WITH {BARS_CTE},
study_bars AS (
    SELECT study_id, series, bar_ts, close_price
    FROM (SELECT DISTINCT * FROM series_catalog WHERE feed = 'market') JOIN bars USING (source_id)
    WHERE close_price IS NOT NULL
)
SELECT p.study_id, p.bar_ts, p.close_price, e.bar_ts AS equity_ts, e.close_price AS equity_close,
       p.close_price / nullif(e.close_price, 0) AS price_ratio
FROM (SELECT * FROM study_bars WHERE series = 'price') p
ASOF LEFT JOIN (SELECT * FROM study_bars WHERE series = 'equity') e ON p.study_id = e.study_id AND p.bar_ts >= e.bar_ts
"""

BAR_ROLLING_RISK = f"""
WITH {BARS_CTE},
framed AS (
    SELECT source_id, bar_ts, CASE WHEN count(close_price) OVER w = 12 THEN list(close_price) OVER w END AS closes
    FROM bars WINDOW w AS (PARTITION BY source_id ORDER BY bar_ts ROWS 11 PRECEDING)
)
SELECT source_id, bar_ts,
       list_median([abs(x - list_median(closes)) FOR x IN closes]) AS median_deviation,
       CASE WHEN list_min(closes) > 0 THEN list_max([1 - x / list_max(closes[:i]) FOR x, i IN closes]) END
           AS max_drawdown
FROM framed
"""
