"""DuckDB SQL equivalents of the feed queries."""

from pricehorizon.columns import SERIES
from pricehorizon.plans.shared_sql import BARS_CTE, MACRO_CTE, format_per_series

_PRICES_CTE = """
prices AS (
    SELECT source_id, bar_ts, count(adj_close) OVER (PARTITION BY source_id) > 0 AS adjusted,
           CASE WHEN adjusted THEN adj_close ELSE close_price END AS value
    FROM bars
)
"""

_STUDY_OBSERVATIONS_CTE = f"""
{BARS_CTE}, {MACRO_CTE}, {_PRICES_CTE},
observed AS (
    SELECT 'market' AS feed, source_id, bar_ts::DATE AS day, value FROM prices
    UNION ALL SELECT 'macro', source_id, obs_date, obs_value FROM macro
),
entries AS (SELECT DISTINCT * FROM series_catalog),
ranges AS (
    SELECT study_id, coalesce(start_date, DATE '2000-01-01') AS opens, coalesce(end_date, DATE '2024-12-31') AS closes
    FROM studies
),
loaded AS (
    SELECT study_id, series, feed, opens, date_trunc('month', day)::DATE AS month_start, value
    FROM entries JOIN ranges USING (study_id) JOIN observed USING (feed, source_id)
    WHERE day >= opens AND (day < closes OR (day = closes AND feed = 'macro'))
)
"""

_MONTH_SPINE_EXPR = "unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start"

ALIGNED_MONTHLY_SERIES = f"""
WITH {_STUDY_OBSERVATIONS_CTE}
SELECT study_id, month_start, {format_per_series("avg(value) FILTER (series = '{0}') AS {0}")}
FROM loaded WHERE series IN {SERIES} GROUP BY study_id, month_start
"""

INGEST_MONTHLY_PANELS = f"""
WITH {_STUDY_OBSERVATIONS_CTE},
named AS (SELECT * FROM loaded WHERE series IN {SERIES}),
calendar AS (SELECT study_id, opens, {_MONTH_SPINE_EXPR} FROM named GROUP BY study_id, opens),
cells AS (
    SELECT study_id, month_start, {format_per_series("avg(value) FILTER (series = '{0}') AS {0}")}
    FROM named GROUP BY study_id, month_start
)
SELECT study_id, month_start, {format_per_series("last_value({0} IGNORE NULLS) OVER so_far AS {0}")}
FROM calendar LEFT JOIN cells USING (study_id, month_start)
WHERE month_start >= opens
WINDOW so_far AS (PARTITION BY study_id ORDER BY month_start)
"""

REFRESH_PANELS_INCREMENTALLY = f"""
WITH early_bars AS (SELECT * FROM market_bars WHERE loaded_at < DATE '2024-07-01'),
early_macro AS (SELECT * FROM macro_observations WHERE loaded_at < DATE '2024-07-01'),
stored AS ({INGEST_MONTHLY_PANELS.replace("market_bars", "early_bars").replace("macro_observations", "early_macro")})
SELECT refreshed.*, stored.study_id IS NULL AS is_new
FROM ({INGEST_MONTHLY_PANELS}) AS refreshed LEFT JOIN stored USING (study_id, month_start)
"""

MARKET_MONTHLY_PRICES = f"""
WITH {BARS_CTE}, {_PRICES_CTE},
dated AS (SELECT *, date_trunc('month', bar_ts)::DATE AS month_start FROM prices),
calendar AS (
    SELECT source_id, CASE WHEN adjusted THEN 'adj_close' ELSE 'close_price' END AS price_column, {_MONTH_SPINE_EXPR}
    FROM dated GROUP BY source_id, adjusted
)
SELECT source_id, month_start, price_column, count(value) AS bar_count, avg(value) AS mean_price
FROM calendar LEFT JOIN dated USING (source_id, month_start)
GROUP BY source_id, month_start, price_column
"""

_ENTRY_MEANS_QUERY = f"""
WITH {_STUDY_OBSERVATIONS_CTE},
calendar AS (SELECT study_id, series, feed, {_MONTH_SPINE_EXPR} FROM loaded GROUP BY study_id, series, feed)
SELECT study_id, series, month_start, count(value) AS value_count, avg(value) AS mean_value
FROM calendar LEFT JOIN loaded USING (study_id, series, feed, month_start)
GROUP BY study_id, series, feed, month_start
"""

MACRO_MONTHLY_MEANS = f"{_ENTRY_MEANS_QUERY} HAVING feed = 'macro'"

MARKET_MONTHLY_MEANS = f"{_ENTRY_MEANS_QUERY} HAVING feed = 'market'"

MISSING_SERIES_REPORT = f"""
WITH {_STUDY_OBSERVATIONS_CTE},
delivered AS (SELECT study_id, series, count(value) AS value_count FROM loaded GROUP BY study_id, series),
sources AS (SELECT DISTINCT feed, source_id, true AS known FROM observed)
SELECT study_id, series, feed, source_id,
       CASE WHEN opens IS NULL THEN 'no_study' WHEN known IS NULL THEN 'no_source'
            WHEN value_count IS NULL THEN 'out_of_range' ELSE 'no_values' END AS reason
FROM entries
LEFT JOIN ranges USING (study_id) LEFT JOIN sources USING (feed, source_id) LEFT JOIN delivered USING (study_id, series)
WHERE coalesce(value_count, 0) = 0
"""

FEED_QUALITY_AUDIT = """
WITH landed AS (
    SELECT 'market' AS feed, source_id, bar_ts AS observed_at, close_price AS value, loaded_at FROM market_bars
    UNION ALL SELECT 'macro', source_id, obs_date::TIMESTAMP, obs_value, loaded_at FROM macro_observations
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY feed, source_id, observed_at, loaded_at) AS copy_no,
           loaded_at = max(loaded_at) OVER observation AS is_latest, min(loaded_at) OVER observation AS first_load
    FROM landed WINDOW observation AS (PARTITION BY feed, source_id, observed_at)
)
SELECT feed, source_id, count(*) AS row_count, count(*) FILTER (copy_no > 1) AS repeated_rows,
       count(DISTINCT observed_at) AS observations, count(*) FILTER (copy_no = 1 AND NOT is_latest) AS superseded_rows,
       count(*) FILTER (copy_no = 1 AND is_latest AND NOT coalesce(isfinite(value), false)) AS missing_values,
       min(observed_at)::DATE AS first_day, max(observed_at)::DATE AS last_day,
       max(first_load::DATE - observed_at::DATE)::INT AS max_delay_days
FROM placed GROUP BY feed, source_id
"""

_COVERED_MONTHS_CTE = f"""
{BARS_CTE}, {MACRO_CTE},
covered AS (
    SELECT feed, source_id, date_trunc('month', day)::DATE AS month_start, avg(value) AS mean
    FROM (SELECT 'market' AS feed, source_id, bar_ts::DATE AS day, close_price AS value FROM bars
          UNION ALL SELECT 'macro', source_id, obs_date, obs_value FROM macro)
    WHERE value IS NOT NULL GROUP BY ALL
)
"""

FEED_GAP_RUNS = f"""
WITH {_COVERED_MONTHS_CTE}
SELECT a.feed, a.source_id, (a.month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
       (b.month_start - INTERVAL 1 MONTH)::DATE AS gap_end,
       (datediff('month', a.month_start, b.month_start) - 1)::INT AS gap_months,
       a.mean AS carried_value, b.mean AS next_value
FROM covered a ASOF JOIN covered b ON a.feed = b.feed AND a.source_id = b.source_id AND a.month_start < b.month_start
WHERE gap_months > 0
"""

UPSERT_MACRO_REVISIONS = f"""
WITH {MACRO_CTE},
firsts AS (SELECT source_id, obs_date, min(loaded_at) AS first_loaded_at FROM macro_observations GROUP BY ALL)
SELECT * FROM macro JOIN firsts USING (source_id, obs_date)
"""

MACRO_KNOWN_AT_MONTH_END = f"""
WITH {MACRO_CTE},
calendar AS (
    SELECT source_id, {_MONTH_SPINE_EXPR}
    FROM (SELECT source_id, date_trunc('month', loaded_at)::DATE AS month_start FROM macro_observations)
    GROUP BY source_id
),
seen AS (
    SELECT source_id, month_start, obs_date, arg_max_null(obs_value, loaded_at) AS value
    FROM calendar JOIN macro_observations USING (source_id)
    WHERE loaded_at < month_start + INTERVAL 1 MONTH GROUP BY ALL
),
newest AS (
    SELECT source_id, month_start, max(obs_date) AS obs_date, arg_max(value, obs_date) AS known_value
    FROM seen WHERE isfinite(value) GROUP BY source_id, month_start
)
SELECT source_id, month_start, obs_date AS known_date, known_value, obs_value AS final_value
FROM calendar LEFT JOIN newest USING (source_id, month_start) LEFT JOIN macro USING (source_id, obs_date)
"""

MACRO_DRIVER_SCREENING = f"""
WITH {_COVERED_MONTHS_CTE},
changes AS (
    SELECT a.feed, a.source_id, a.month_start, a.mean - b.mean AS change
    FROM covered a JOIN covered b
      ON a.feed = b.feed AND a.source_id = b.source_id AND a.month_start = b.month_start + INTERVAL 1 MONTH
),
most_used AS (
    SELECT source_id FROM series_catalog WHERE feed = 'market'
    GROUP BY source_id ORDER BY count(DISTINCT study_id) DESC, source_id LIMIT 1
),
lagged AS (
    SELECT m.source_id, datediff('month', m.month_start, b.month_start)::INT AS lag_months,
           count(*) AS pair_count, corr(b.change, m.change) AS correlation
    FROM changes b JOIN most_used USING (source_id)
    JOIN changes m ON m.month_start < b.month_start AND m.month_start >= b.month_start - INTERVAL 12 MONTH
    WHERE b.feed = 'market' AND m.feed = 'macro'
    GROUP BY 1, 2
    HAVING count(*) >= 24 AND max(b.change) - min(b.change) >= 1e-9 AND max(m.change) - min(m.change) >= 1e-9
),
strongest AS (
    SELECT * FROM lagged
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY round(abs(correlation), 9) DESC, lag_months) = 1
)
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, source_id) AS driver_rank FROM strongest
"""
