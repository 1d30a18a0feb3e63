"""DuckDB SQL for the targets, the features and the cleaned feature table."""

from pricehorizon.columns import DRIVERS, SERIES
from pricehorizon.plans.shared_sql import PANELS_CTE, format_per_series

_WINDOW_CLAUSE = """
WINDOW w AS (PARTITION BY panel_id ORDER BY month_start),
       w3 AS (w ROWS 2 PRECEDING), w6 AS (w ROWS 5 PRECEDING), w12 AS (w ROWS 11 PRECEDING)
"""

_PRICE_CHANGES_CTE = f"""
steps AS (
    SELECT *, price / nullif(lag(price) OVER w, 0) - 1 AS ret, price - lag(price) OVER w AS move FROM panels {_WINDOW_CLAUSE}
)
"""


def _return(expr: str, rows: int, offset: int = 0) -> str:
    return f"(lag({expr}, {offset}) OVER w / nullif(lag({expr}, {offset + rows}) OVER w, 0) - 1)"


def _acceleration(expr: str, rows: int) -> str:
    return f"{_return(expr, rows)} - {_return(expr, rows, rows)}"


def _rolling(function: str, expr: str, rows: int) -> str:
    return f"(CASE WHEN count({expr}) OVER w{rows} = {rows} THEN {function}({expr}) OVER w{rows} END)"


def _zscore(expr: str, rows: int) -> str:
    zscore_expr = (
        f"({expr} - avg({expr}) OVER w{rows}) / stddev_samp({expr}) OVER w{rows}"
    )
    return f"CASE WHEN {_rolling('max', expr, rows)} > {_rolling('min', expr, rows)} THEN {zscore_expr} END"


def _cross_asset_exprs(asset: str) -> dict[str, str]:
    columns = {
        f"{asset}_return_1m": _return(asset, 1),
        f"{asset}_return_3m": _return(asset, 3),
    }
    if asset in ("oil", "equity"):
        columns[f"{asset}_accel_1m"] = _acceleration(asset, 1)
    if asset == "dollar":
        return columns | {
            "dollar_divergence": f"{_return(asset, 3)} + {_return('price', 3)}"
        }
    return columns | {f"{asset}_spread": f"{_return(asset, 3)} - {_return('price', 3)}"}


_TARGETS = {
    "target_price_3m": "lead(price, 3) OVER w",
    "target_return_3m": "lead(price, 3) OVER w / nullif(price, 0) - 1",
}

_MOMENTUM = {
    **{f"return_{rows}m": _return("price", rows) for rows in (1, 3, 6, 12)},
    "accel_1m": _acceleration("price", 1),
    "accel_3m": _acceleration("price", 3),
    "momentum_accel": _acceleration("price", 1),
    **{
        f"divergence_{a}v{b}": f"{_return('price', a)} - {_return('price', b)}"
        for a, b in ((1, 3), (3, 6), (3, 12))
    },
}

_CROSS_ASSET = {
    name: expr
    for asset in ("oil", "gold", "equity", "aluminum", "fx", "dollar")
    for name, expr in _cross_asset_exprs(asset).items()
}

_MACRO_CHANGE = {
    "yield_change_1m": "bond_yield - lag(bond_yield) OVER w",
    "yield_change_3m": "bond_yield - lag(bond_yield, 3) OVER w",
    "yield_accel": "(bond_yield - lag(bond_yield) OVER w) - (lag(bond_yield) OVER w - lag(bond_yield, 2) OVER w)",
    "manufacturing_change_1m": _return("manufacturing", 1),
    "manufacturing_change_3m": _return("manufacturing", 3),
    "manufacturing_accel": _acceleration("manufacturing", 1),
    "auto_sales_yoy": _return("auto_sales", 12),
    "ppi_yoy": _return("ppi", 12),
}

_INTERACTION_SEASON = {
    "fx_dollar_interaction": f"{_return('fx', 1)} * {_return('dollar', 1)}",
    "oil_manufacturing_interaction": f"{_return('oil', 1)} * {_return('manufacturing', 1)}",
    "equity_yield_interaction": f"{_return('equity', 1)} * {_return('bond_yield', 1)}",
    "month_sin": "sin(2 * pi() * month(month_start) / 12)",
    "month_cos": "cos(2 * pi() * month(month_start) / 12)",
}

_RATIO = {
    **{
        f"{asset}_ratio": f"price / nullif({asset}, 0)"
        for asset in ("gold", "aluminum", "oil")
    },
    **{
        f"{asset}_ratio_change": _return(f"price / nullif({asset}, 0)", 3)
        for asset in ("gold", "aluminum", "oil")
    },
}

_SUM_CUBED_DEVIATIONS = " + ".join(
    f"(lag(ret, {offset}) OVER w - avg(ret) OVER w6) ** 3" for offset in range(6)
)

_ROLLING_RETURN = {
    "return_mean_6m": _rolling("avg", "ret", 6),
    "return_mean_12m": _rolling("avg", "ret", 12),
    "vol_3m": _rolling("stddev_samp", "ret", 3),
    "vol_6m": _rolling("stddev_samp", "ret", 6),
    "skew_6m": f"""CASE WHEN {_rolling("max", "ret", 6)} = {_rolling("min", "ret", 6)} THEN 0
                   ELSE sqrt(30) / 4 * ({_SUM_CUBED_DEVIATIONS}) / 6 / {_rolling("var_pop", "ret", 6)} ** 1.5 END""",
}

_GAIN = _rolling("sum", "(abs(move) + move) / 2", 6)
_LOSS = _rolling("sum", "(abs(move) - move) / 2", 6)

_TREND = {
    "sma_ratio_3m": f"price / nullif({_rolling('avg', 'price', 3)}, 0)",
    "sma_ratio_6m": f"price / nullif({_rolling('avg', 'price', 6)}, 0)",
    "macd": f"(avg(price) OVER w3 - avg(price) OVER w12) / nullif({_rolling('avg', 'price', 12)}, 0)",
    "rsi_6m": f"100 - 100 / (1 + {_GAIN} / nullif({_LOSS}, 0))",
}

_ZSCORE = {
    "band_position": _zscore("price", 6),
    "zscore_12m": _zscore("price", 12),
    "oil_zscore_12m": _zscore("oil", 12),
    "dollar_zscore_12m": _zscore("dollar", 12),
}

_BELOW, _EQUAL = (
    " + ".join(f"(lag(price, {offset}) OVER w {op} price)::INT" for offset in range(12))
    for op in "<="
)

_RANGE = {
    "pctile_12m": f"({_BELOW} + ({_EQUAL} + 1) / 2) / 12",
    "dist_from_high": f"(price - max(price) OVER w12) / nullif({_rolling('max', 'price', 12)}, 0)",
    "dist_from_low": f"(price - min(price) OVER w12) / nullif({_rolling('min', 'price', 12)}, 0)",
}

_FEATURES = _MOMENTUM | _CROSS_ASSET | _MACRO_CHANGE | _INTERACTION_SEASON | _RATIO
_FEATURES |= _ROLLING_RETURN | _TREND | _ZSCORE | _RANGE


def _build_select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def _build_feature_group_query(columns: dict[str, str]) -> str:
    return f"WITH {PANELS_CTE}, {_PRICE_CHANGES_CTE} SELECT panel_id, month_start, {_build_select_list(columns)} FROM steps {_WINDOW_CLAUSE}"


def _completeness_predicate(name: str, expr: str) -> str:
    return " OR ".join(
        [
            f"{name} IS NOT NULL",
            *[f"no_{driver}" for driver in DRIVERS if driver in expr],
        ]
    )


FORWARD_TARGETS = _build_feature_group_query(_TARGETS)
MOMENTUM_FEATURES = _build_feature_group_query(_MOMENTUM)
CROSS_ASSET_FEATURES = _build_feature_group_query(_CROSS_ASSET)
MACRO_CHANGE_FEATURES = _build_feature_group_query(_MACRO_CHANGE)
INTERACTION_SEASON_FEATURES = _build_feature_group_query(_INTERACTION_SEASON)
RATIO_FEATURES = _build_feature_group_query(_RATIO)
ROLLING_RETURN_FEATURES = _build_feature_group_query(_ROLLING_RETURN)
TREND_FEATURES = _build_feature_group_query(_TREND)
ZSCORE_FEATURES = _build_feature_group_query(_ZSCORE)
RANGE_FEATURES = _build_feature_group_query(_RANGE)

# Builds the feature_rows CTE; requires a preceding CTE named panels.
FEATURE_ROWS_CTE = f"""
{_PRICE_CHANGES_CTE},
derived AS (
    SELECT *, {_build_select_list(_TARGETS | _FEATURES)},
           {_build_select_list({f"no_{driver}": f"count({driver}) OVER (PARTITION BY panel_id) = 0" for driver in DRIVERS})}
    FROM steps {_WINDOW_CLAUSE}
),
filled AS (
    SELECT * REPLACE ({_build_select_list({name: f"last_value({name} IGNORE NULLS) OVER w" for name in (*SERIES, *_FEATURES)})})
    FROM derived WHERE price IS NOT NULL {_WINDOW_CLAUSE}
),
feature_rows AS (
    SELECT panel_id, month_start, {", ".join([*SERIES, *_TARGETS])}, [{", ".join(_FEATURES)}] AS features
    FROM filled
    WHERE {" AND ".join(f"({_completeness_predicate(*item)})" for item in (*zip(SERIES, SERIES), *_FEATURES.items()))}
)
"""

FEATURE_LIST = str(list(_FEATURES))

BUILD_FEATURE_TABLE = (
    f"WITH {PANELS_CTE}, {FEATURE_ROWS_CTE} SELECT * FROM feature_rows"
)

REFRESH_FEATURES_INCREMENTALLY = f"""
WITH early_months AS (SELECT * FROM raw_panels WHERE month_start < DATE '2024-07-01'),
stored AS ({BUILD_FEATURE_TABLE.replace("raw_panels", "early_months")})
SELECT refreshed.*,
       CASE WHEN stored.panel_id IS NULL THEN 'inserted'
            WHEN stored.target_price_3m IS NULL AND refreshed.target_price_3m IS NOT NULL THEN 'matured'
            ELSE 'unchanged' END AS change_kind
FROM ({BUILD_FEATURE_TABLE}) AS refreshed LEFT JOIN stored USING (panel_id, month_start)
"""

TRANSACTION_PRICE_INDICATORS = f"""
WITH means AS (
    SELECT l_partkey AS panel_id, date_trunc('month', l_shipdate)::DATE AS month_start, avg(l_extendedprice) AS price
    FROM lineitem WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_extendedprice) GROUP BY ALL
),
calendar AS (
    SELECT panel_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM means GROUP BY panel_id
),
panels AS (
    SELECT c.*, m.price, m.month_start < c.month_start AS is_filled
    FROM calendar c ASOF JOIN means m ON c.panel_id = m.panel_id AND c.month_start >= m.month_start
),
{_PRICE_CHANGES_CTE}
SELECT panel_id AS l_partkey, month_start, price, is_filled, ret AS return_1m, {_return("price", 3)} AS return_3m,
       {_rolling("stddev_samp", "ret", 6)} AS vol_6m,
       CASE WHEN max(price) OVER w12 - min(price) OVER w12 >= 1e-6 THEN {_zscore("price", 12)} END AS zscore_12m,
       {_TARGETS["target_return_3m"]} AS target_return_3m
FROM steps {_WINDOW_CLAUSE}
"""

CUSTOM_ROLLING_FEATURES = f"""
WITH {PANELS_CTE},
long AS (
    SELECT panel_id, month_start, row_number() OVER (PARTITION BY panel_id ORDER BY month_start) AS place,
           unnest({list(SERIES)}) AS series, unnest([{format_per_series("{0}")}]) AS x
    FROM panels
),
members AS (
    SELECT newest.*, member.x AS y, median(member.x) OVER frame AS middle,
           max(member.x) OVER (frame ORDER BY member.place) AS peak
    FROM long AS newest JOIN long AS member USING (panel_id, series)
    WHERE member.place BETWEEN newest.place - 11 AND newest.place
    WINDOW frame AS (PARTITION BY panel_id, series, newest.place)
),
figures AS (
    SELECT panel_id, series, month_start, (count_if(y < x) + (count_if(y = x) + 1) / 2) / 12 AS pctile,
           median(abs(y - middle)) AS median_deviation,
           CASE WHEN min(y) > 0 THEN max(1 - y / peak) END AS max_drawdown
    FROM members GROUP BY ALL HAVING count(y) = 12
)
SELECT panel_id, series, month_start, pctile, median_deviation, max_drawdown
FROM long LEFT JOIN figures USING (panel_id, series, month_start)
"""
