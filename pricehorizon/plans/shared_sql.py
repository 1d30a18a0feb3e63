"""Common table expressions shared by the DuckDB SQL queries."""

from pricehorizon.columns import SERIES


def format_per_series(template: str) -> str:
    """Format ``template`` with each series name as ``{0}`` and join the results with commas."""
    return ", ".join(template.format(name) for name in SERIES)


PANELS_CTE = f"""
panels AS (SELECT panel_id, month_start, {format_per_series("CASE WHEN isfinite({0}) THEN {0} END AS {0}")} FROM raw_panels)
"""

BARS_CTE = """
bars AS (
    SELECT source_id, bar_ts,
           CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
    FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY source_id, bar_ts ORDER BY loaded_at DESC) = 1
)
"""

MACRO_CTE = """
macro AS (
    SELECT source_id, obs_date, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value, footnote, loaded_at
    FROM macro_observations
    QUALIFY row_number() OVER (PARTITION BY source_id, obs_date ORDER BY loaded_at DESC) = 1
)
"""
