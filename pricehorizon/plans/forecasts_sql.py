"""DuckDB queries for the parts of the forecast jobs' output that can be expressed in SQL."""

from pricehorizon.plans.features_sql import FEATURE_ROWS_CTE
from pricehorizon.plans.feeds_sql import INGEST_MONTHLY_PANELS

# Unlabeled feature rows that an end-to-end run from the raw feeds must forecast.
OPEN_STUDY_MONTHS = f"""
WITH panels AS (SELECT * RENAME (study_id AS panel_id) FROM ({INGEST_MONTHLY_PANELS})), {FEATURE_ROWS_CTE}
SELECT panel_id AS study_id, month_start, price AS current_price, features
FROM feature_rows WHERE target_return_3m IS NULL
"""
