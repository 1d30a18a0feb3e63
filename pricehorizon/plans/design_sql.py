"""DuckDB reference SQL for the train/test split, folds, feature scaling and feature screening."""

from pricehorizon.plans.features_sql import FEATURE_LIST, FEATURE_ROWS_CTE
from pricehorizon.plans.shared_sql import PANELS_CTE

_SPLIT_CTE = f"""
{PANELS_CTE}, {FEATURE_ROWS_CTE},
known_months AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) <= 85 * count(*) OVER () // 100 AS trains
    FROM feature_rows WHERE target_return_3m IS NOT NULL GROUP BY month_start
),
split AS (
    SELECT panel_id, month_start,
           CASE WHEN target_return_3m IS NULL THEN 'future' WHEN trains THEN 'train' ELSE 'test' END AS split_name,
           price, target_return_3m, features
    FROM feature_rows LEFT JOIN known_months USING (month_start)
),
cells AS (SELECT * EXCLUDE (features), unnest(features) AS x, generate_subscripts(features, 1) AS place FROM split)
"""

CHRONOLOGICAL_SPLIT = f"WITH {_SPLIT_CTE} SELECT * EXCLUDE (features) FROM split"

EXPANDING_FOLDS = f"""
WITH {_SPLIT_CTE},
months AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) - 1 AS i, count(*) OVER () AS n, n // 6 AS t
    FROM known_months WHERE trains
),
roles AS (SELECT *, unnest(range(5))::INT AS fold_no FROM months WHERE t > 0)
SELECT fold_no, panel_id, month_start, if(i < n - (5 - fold_no) * t, 'fit', 'validate') AS fold_role
FROM split JOIN roles USING (month_start) WHERE split_name = 'train' AND i < n - (4 - fold_no) * t
"""

SCALED_DESIGN_MATRIX = f"""
WITH {_SPLIT_CTE},
scaling AS (
    SELECT place, avg(x) AS mean, if(max(x) - min(x) < 1e-9, 1, stddev_pop(x)) AS divisor
    FROM cells WHERE split_name = 'train' GROUP BY place
)
SELECT panel_id, month_start, split_name, price AS current_price, target_return_3m,
       list(coalesce((x - mean) / divisor, 0) ORDER BY place) AS features
FROM cells LEFT JOIN scaling USING (place) GROUP BY 1, 2, 3, 4, 5
"""

FEATURE_SCREENING = f"""
WITH {_SPLIT_CTE},
names AS (SELECT unnest({FEATURE_LIST}) AS feature_name, generate_subscripts({FEATURE_LIST}, 1) AS place),
pairs AS (SELECT place, x, target_return_3m AS y FROM cells WHERE split_name = 'train' AND x IS NOT NULL),
screened AS (
    SELECT feature_name, count(x) AS pair_count,
           CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END AS correlation
    FROM names LEFT JOIN pairs USING (place) GROUP BY feature_name
)
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature_name)::INT AS feature_rank,
       feature_rank <= 15 AS is_selected
FROM screened
"""
