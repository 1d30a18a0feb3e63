"""DuckDB reference SQL for the profiling and diagnostic queries."""

from pricehorizon.columns import SERIES
from pricehorizon.plans.shared_sql import PANELS_CTE, format_per_series

_UNPIVOT_CTE = f"""
{PANELS_CTE},
long AS (
    SELECT panel_id, month_start, unnest({list(SERIES)}) AS series, unnest([{format_per_series("{0}")}]) AS x FROM panels
)
"""

RETURNS_CTE = f"""
{PANELS_CTE},
returns AS (
    SELECT panel_id, month_start, price,
           price / nullif(lag(price) OVER (PARTITION BY panel_id ORDER BY month_start), 0) - 1 AS return_1m
    FROM panels
)
"""

MISSING_PROFILE = f"""
WITH {_UNPIVOT_CTE},
marked AS (SELECT *, min(month_start) FILTER (x IS NOT NULL) OVER (PARTITION BY panel_id, series) AS starts FROM long)
SELECT panel_id, series, count(*) AS row_count, count(x) AS present_count, count(*) - count(x) AS missing_count,
       count(*) FILTER (starts IS NULL OR month_start < starts) AS leading_missing,
       min(starts) AS first_present, max(month_start) FILTER (x IS NOT NULL) AS last_present
FROM marked GROUP BY panel_id, series
"""

DESCRIBE_SERIES = f"""
WITH {_UNPIVOT_CTE},
centred AS (
    SELECT *, x - avg(x) OVER s AS d, count(x) OVER s AS n FROM long WINDOW s AS (PARTITION BY panel_id, series)
)
SELECT panel_id, series, n AS value_count, avg(x) AS mean_value,
       CASE WHEN n < 2 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE sqrt(sum(d * d) / (n - 1)) END AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value,
       CASE WHEN n < 3 THEN NULL WHEN min(x) = max(x) THEN 0
            ELSE sqrt(n * (n - 1)) / (n - 2) * avg(d ** 3) / avg(d * d) ** 1.5 END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN min(x) = max(x) THEN 0
            ELSE ((n + 1) * (avg(d ** 4) / avg(d * d) ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM centred GROUP BY panel_id, series, n
"""

PANEL_HEAD_TAIL = f"""
WITH {PANELS_CTE}
SELECT panel_id, 'head' AS edge, row_number() OVER (PARTITION BY panel_id ORDER BY month_start)::INT AS edge_rank,
       * EXCLUDE (panel_id)
FROM panels QUALIFY edge_rank <= 5
UNION ALL
SELECT panel_id, 'tail', row_number() OVER (PARTITION BY panel_id ORDER BY month_start DESC)::INT AS edge_rank,
       * EXCLUDE (panel_id)
FROM panels QUALIFY edge_rank <= 5
"""

CORRELATION_MATRIX = f"""
WITH {_UNPIVOT_CTE}
SELECT panel_id, a.series AS series_a, b.series AS series_b, count(a.x * b.x) AS pair_count,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
            THEN corr(a.x, b.x) END AS correlation
FROM long a JOIN long b USING (panel_id, month_start) GROUP BY 1, 2, 3
"""

RANK_PRICE_DRIVERS = f"""
SELECT panel_id, series_b AS series, correlation,
       row_number() OVER (PARTITION BY panel_id ORDER BY round(correlation, 9) DESC NULLS LAST, series_b)::INT
           AS driver_rank
FROM ({CORRELATION_MATRIX}) WHERE series_a = 'price'
"""

PRICE_HISTOGRAM = f"""
WITH {PANELS_CTE},
bins AS (
    SELECT panel_id, if(min(price) = max(price), 0.5, 0) AS widening, min(price) - widening AS low,
           max(price) + widening AS high, unnest(range(50))::INT AS bin_no
    FROM panels WHERE price IS NOT NULL GROUP BY panel_id
)
SELECT panel_id, bin_no, low + bin_no * (high - low) / 50 AS bin_low,
       low + (bin_no + 1) * (high - low) / 50 AS bin_high,
       count(price) FILTER (least(49, floor((50 * (price - low)) / (high - low))) = bin_no) AS month_count
FROM bins JOIN panels USING (panel_id) GROUP BY panel_id, bin_no, low, high
"""

PRICE_DENSITY = f"""
WITH {PANELS_CTE},
grid AS (
    SELECT panel_id, min(price) AS low, max(price) AS high, stddev_samp(price) * count(price) ** -0.2 AS bandwidth,
           unnest(range(200))::INT AS point_no
    FROM panels GROUP BY panel_id HAVING count(DISTINCT price) > 1
),
points AS (SELECT *, low + point_no * (high - low) / 199 AS grid_price FROM grid)
SELECT panel_id, point_no, grid_price, bandwidth,
       avg(exp(-0.5 * ((grid_price - price) / bandwidth) ** 2)) / (bandwidth * sqrt(2 * pi())) AS density,
       density * count(price) * (high - low) / 50 AS scaled_count
FROM points JOIN panels USING (panel_id) GROUP BY panel_id, point_no, grid_price, bandwidth, low, high
"""

RETURN_BOXPLOT = f"""
WITH {RETURNS_CTE},
boxes AS (
    SELECT panel_id, quantile_cont(return_1m, 0.25) AS q25, quantile_cont(return_1m, 0.5) AS q50,
           quantile_cont(return_1m, 0.75) AS q75, q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
    FROM returns GROUP BY panel_id HAVING count(return_1m) > 0
)
SELECT panel_id, count(return_1m) AS return_count, q25, q50, q75,
       min(return_1m) FILTER (return_1m BETWEEN low AND high) AS whisker_low,
       max(return_1m) FILTER (return_1m BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (return_1m < low) AS low_outliers, count(*) FILTER (return_1m > high) AS high_outliers
FROM returns JOIN boxes USING (panel_id) GROUP BY panel_id, q25, q50, q75
"""

EXTREME_MONTHS = f"""
WITH {RETURNS_CTE},
moments AS (
    SELECT panel_id, avg(return_1m) AS mean, stddev_samp(return_1m) AS deviation
    FROM returns GROUP BY panel_id HAVING count(DISTINCT return_1m) > 1
)
SELECT returns.*, (return_1m - mean) / deviation AS zscore
FROM returns JOIN moments USING (panel_id) WHERE abs(zscore) > 3
"""

YEARLY_VOLATILITY = f"""
WITH {RETURNS_CTE}
SELECT panel_id, month_start, return_1m,
       CASE WHEN count(return_1m) OVER w = 12 THEN stddev_samp(return_1m) OVER w END AS vol_12m
FROM returns WINDOW w AS (PARTITION BY panel_id ORDER BY month_start ROWS 11 PRECEDING)
"""

SEASONAL_DECOMPOSITION = f"""
WITH {PANELS_CTE},
numbered AS (
    SELECT panel_id, month_start, price, row_number() OVER (PARTITION BY panel_id ORDER BY month_start) - 1 AS i
    FROM panels WHERE price IS NOT NULL QUALIFY count(*) OVER (PARTITION BY panel_id) >= 24
),
trended AS (
    SELECT a.panel_id, a.month_start, a.price, a.i % 12 AS phase,
           CASE WHEN count(*) = 13 THEN sum(b.price * if(abs(a.i - b.i) = 6, 0.5, 1)) / 12 END AS trend
    FROM numbered a JOIN numbered b ON a.panel_id = b.panel_id AND abs(a.i - b.i) <= 6 GROUP BY 1, 2, 3, 4
),
phases AS (
    SELECT panel_id, phase, avg(price - trend) - avg(avg(price - trend)) OVER (PARTITION BY panel_id) AS seasonal
    FROM trended GROUP BY panel_id, phase
)
SELECT panel_id, month_start, price, trend, seasonal, price - trend - seasonal AS residual
FROM trended JOIN phases USING (panel_id, phase)
"""

COMMON_MONTH_CHANGES = f"""
WITH {_UNPIVOT_CTE},
changes AS (SELECT *, x - lag(x) OVER (PARTITION BY panel_id, series ORDER BY month_start) AS change FROM long)
SELECT panel_id, b.series, month_start, a.change AS target_change, b.change
FROM changes a JOIN changes b USING (panel_id, month_start)
WHERE a.series = 'price' AND b.series <> 'price' AND a.change IS NOT NULL AND b.change IS NOT NULL
"""

LEAD_LAG_CORRELATION = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY panel_id, series ORDER BY month_start) AS i FROM ({COMMON_MONTH_CHANGES})
),
wanted AS (
    SELECT *, unnest(range(-12, 13))::INT AS lag_months
    FROM (SELECT panel_id, unnest({list(SERIES[1:])}) AS series FROM raw_panels GROUP BY panel_id)
),
shifted AS (
    SELECT wanted.*, i - lag_months AS i, target_change AS y FROM wanted JOIN numbered USING (panel_id, series)
),
pairs AS (SELECT shifted.*, change AS x FROM shifted JOIN numbered USING (panel_id, series, i))
SELECT panel_id, series, lag_months, count(x) AS pair_count,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
FROM wanted LEFT JOIN pairs USING (panel_id, series, lag_months) GROUP BY panel_id, series, lag_months
"""

BEST_LEADING_DRIVERS = f"""
WITH strongest AS (
    SELECT * FROM ({LEAD_LAG_CORRELATION}) WHERE lag_months > 0 AND pair_count >= 24 AND correlation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY panel_id, series ORDER BY round(abs(correlation), 9) DESC, lag_months) = 1
)
SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY round(abs(correlation), 9) DESC, series)::INT AS lead_rank
FROM strongest
"""

PRICE_AUTOCORRELATION = f"""
WITH {PANELS_CTE},
changes AS (
    SELECT panel_id, month_start, price - lag(price) OVER (PARTITION BY panel_id ORDER BY month_start) AS change
    FROM panels QUALIFY change IS NOT NULL
),
centred AS (
    SELECT panel_id, change - avg(change) OVER panel AS d, count(*) OVER panel AS change_count,
           row_number() OVER (PARTITION BY panel_id ORDER BY month_start) AS i
    FROM changes WINDOW panel AS (PARTITION BY panel_id)
    QUALIFY max(change) OVER panel - min(change) OVER panel >= 1e-9
),
squares AS (SELECT panel_id, sum(d * d) AS total FROM centred GROUP BY panel_id),
curve AS (
    SELECT panel_id, (a.i - b.i)::INT AS lag_months, a.change_count, sum(a.d * b.d / total) AS acf
    FROM centred a JOIN centred b USING (panel_id) JOIN squares USING (panel_id)
    WHERE a.i - b.i BETWEEN 0 AND 40 GROUP BY 1, 2, 3
)
SELECT *, if(lag_months = 0, 0,
             1.96 * sqrt((1 + 2 * sum(if(lag_months = 0, 0, acf * acf)) OVER shorter) / change_count)) AS band
FROM curve
WINDOW shorter AS (PARTITION BY panel_id ORDER BY lag_months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# The exploration job's summary, excluding the counts of stationary series.
PANEL_FINDINGS = f"""
WITH volatility AS ({YEARLY_VOLATILITY}), gaps AS ({MISSING_PROFILE}), ranks AS ({RANK_PRICE_DRIVERS}),
seasons AS ({SEASONAL_DECOMPOSITION}), extremes AS ({EXTREME_MONTHS}), lags AS ({PRICE_AUTOCORRELATION}),
spans AS (
    SELECT panel_id AS id, count(*) AS month_count, min(month_start) AS first_month, max(month_start) AS last_month
    FROM raw_panels GROUP BY panel_id
)
SELECT id AS panel_id, month_count, first_month, last_month,
       (SELECT sum(missing_count)::BIGINT FROM gaps WHERE panel_id = id) AS missing_cells,
       mean_value AS price_mean, skewness AS price_skewness, kurtosis AS price_kurtosis,
       (SELECT arg_min(series, driver_rank) FROM ranks
        WHERE panel_id = id AND series <> 'price' AND correlation IS NOT NULL) AS top_driver,
       (SELECT max(seasonal) - min(seasonal) FROM seasons WHERE panel_id = id) AS seasonal_range,
       (SELECT count(*) FROM extremes WHERE panel_id = id) AS extreme_count,
       (SELECT acf FROM lags WHERE panel_id = id AND lag_months = 1) AS change_acf_1,
       (SELECT vol_12m FROM volatility WHERE panel_id = id AND month_start = last_month) AS last_vol_12m
FROM spans JOIN ({DESCRIBE_SERIES}) ON panel_id = id AND series = 'price'
"""
