"""DuckDB SQL equivalents of the panel CSV file queries."""

from pricehorizon.columns import SERIES
from pricehorizon.plans.features_sql import FEATURE_ROWS_CTE
from pricehorizon.plans.shared_sql import format_per_series

_PARSED_FILES_CTE = rf"""
texts AS (
    SELECT file_id, file_path, received_at,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM panel_files
),
numbered AS (
    SELECT file_id, line_no::INT AS line_no, string_split(line, ',') AS fields,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
    WHERE line <> ''
),
files AS (
    SELECT file_id, file_path, received_at, header,
           CASE WHEN header IS NULL THEN 'empty'
                WHEN list_unique(header) < len(header) THEN 'repeated_column'
                WHEN NOT list_contains(header, 'Date') THEN 'no_date'
                WHEN NOT list_contains(header, 'price') THEN 'no_price' ELSE 'ok' END AS status
    FROM texts LEFT JOIN (SELECT file_id, fields AS header FROM numbered WHERE is_header) USING (file_id)
),
cells AS (
    SELECT file_id, line_no, len(fields) = len(header) AS fits, unnest(header) AS name, unnest(fields) AS cell
    FROM numbered JOIN files USING (file_id) WHERE status = 'ok' AND NOT is_header
),
lines AS (
    SELECT file_id, line_no, max(try_cast(cell AS DATE)) FILTER (name = 'Date') AS month_start,
           {format_per_series("max(try_cast(nullif(cell, 'NaN') AS DOUBLE)) FILTER (name = '{0}') AS {0}")},
           bool_and(fits AND CASE
               WHEN name = 'Date' THEN regexp_full_match(cell, '\d\d\d\d-(0[1-9]|1[012])-01') AND cell >= '0001'
               WHEN name NOT IN {SERIES} OR cell IN ('', 'NaN') THEN true
               ELSE regexp_full_match(cell, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                    AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false) END) AS accepted
    FROM cells GROUP BY file_id, line_no
)
"""

FILE_MONTHS_CTE = f"""
{_PARSED_FILES_CTE},
counted AS (
    SELECT file_id, file_path FROM files WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, file_id DESC) = 1
),
file_months AS (
    SELECT file_path, month_start, file_id, {format_per_series("{0}")} FROM lines JOIN counted USING (file_id) WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY file_id, month_start ORDER BY line_no DESC) = 1
)
"""

LOAD_PANEL_FILES = (
    f"WITH {_PARSED_FILES_CTE} SELECT * EXCLUDE (accepted) FROM lines WHERE accepted"
)

PANEL_FILE_AUDIT = f"""
WITH {_PARSED_FILES_CTE},
figures AS (
    SELECT file_id,
           coalesce(array_to_string(list_filter({sorted(SERIES)}, lambda s: NOT list_contains(header, s)), ','), '')
               AS absent_series,
           count(*) FILTER (accepted) AS accepted_lines, count(*) FILTER (NOT accepted) AS rejected_lines,
           min(month_start) FILTER (accepted) AS first_month, max(month_start) FILTER (accepted) AS last_month,
           accepted_lines - count(DISTINCT month_start) FILTER (accepted) AS repeated_months,
           coalesce(datediff('month', first_month, last_month) + 1 - (accepted_lines - repeated_months), 0)
               AS missing_months
    FROM files LEFT JOIN lines USING (file_id) WHERE status = 'ok' GROUP BY file_id, header
)
SELECT file_id, status, figures.* EXCLUDE (file_id) FROM files LEFT JOIN figures USING (file_id)
"""

FEATURES_FROM_PANEL_FILES = f"""
WITH {FILE_MONTHS_CTE},
calendar AS (
    SELECT file_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM file_months GROUP BY file_id
),
panels AS (
    SELECT file_id AS panel_id, month_start, {format_per_series("{0}")}
    FROM calendar LEFT JOIN file_months USING (file_id, month_start)
),
{FEATURE_ROWS_CTE}
SELECT file_path, month_start, file_id, feature_rows.* EXCLUDE (panel_id, month_start)
FROM feature_rows JOIN counted ON panel_id = file_id
"""
