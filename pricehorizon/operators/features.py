"""Compute the two targets and 65 features of a monthly panel and clean the feature table.

Every feature is declared once, as a formula over series or earlier features. All windows share
the same partitioning and ordering, so the whole table needs only one shuffle and sort.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import (
    HORIZON,
    MONTH,
    PRICE,
    SERIES,
    TARGET_PRICE,
    TARGET_RETURN,
    double_columns_ddl,
)
from pricehorizon.functions import indicators
from pricehorizon.functions.arithmetic import nullify_non_finite, rewrite_columns
from pricehorizon.functions.indicators import difference, growth, time_ordered_window
from pricehorizon.functions.months import month_angle
from pricehorizon.operators.monthly import forward_fill


@dataclass(frozen=True)
class Feature:
    """A derived column: ``formula(window, *inputs)``, where inputs name columns or other features."""

    name: str
    inputs: tuple[str, ...]
    formula: Callable[..., Column]


def window_feature(
    name: str, indicator: Callable[..., Column], input_col: str, *periods: int
) -> Feature:
    """Define a feature that applies a window indicator to one input column."""
    return Feature(
        name, (input_col,), lambda window, value: indicator(value, window, *periods)
    )


def row_feature(name: str, combine: Callable[..., Column], *input_cols: str) -> Feature:
    """Define a feature that combines columns of the same row."""
    return Feature(name, input_cols, lambda window, *values: combine(*values))


TARGETS = (
    window_feature(TARGET_PRICE, indicators.future_value, PRICE, HORIZON),
    window_feature(TARGET_RETURN, indicators.future_growth, PRICE, HORIZON),
)

MOMENTUM = (
    *(
        window_feature(f"return_{months}m", growth, PRICE, months)
        for months in (1, 3, 6, 12)
    ),
    *(
        window_feature(f"accel_{months}m", difference, f"return_{months}m", months)
        for months in (1, 3)
    ),
    window_feature("momentum_accel", difference, "return_1m", 1),
    *(
        row_feature(
            f"divergence_{short}v{long}",
            operator.sub,
            f"return_{short}m",
            f"return_{long}m",
        )
        for short, long in ((1, 3), (3, 6), (3, 12))
    ),
)


def _asset_features(
    series: str, *, accelerates: bool = False, inverse: bool = False
) -> list[Feature]:
    """Define features for a related asset's returns and its momentum relative to the price's."""
    features = [
        window_feature(f"{series}_return_{months}m", growth, series, months)
        for months in (1, 3)
    ]
    if accelerates:
        features.append(
            window_feature(f"{series}_accel_1m", difference, f"{series}_return_1m", 1)
        )
    suffix, compare = (
        ("divergence", operator.add) if inverse else ("spread", operator.sub)
    )
    return [
        *features,
        row_feature(f"{series}_{suffix}", compare, f"{series}_return_3m", "return_3m"),
    ]


def _macro_features(
    prefix: str, series: str, change_fn: Callable[..., Column]
) -> list[Feature]:
    """Define features for a macro indicator's one- and three-month changes and its acceleration."""
    changes = [
        window_feature(f"{prefix}_change_{months}m", change_fn, series, months)
        for months in (1, 3)
    ]
    return [
        *changes,
        window_feature(f"{prefix}_accel", difference, f"{prefix}_change_1m", 1),
    ]


CROSS_ASSET = (
    *_asset_features("oil", accelerates=True),
    *_asset_features("gold"),
    *_asset_features("equity", accelerates=True),
    *_asset_features("aluminum"),
    *_asset_features("fx"),
    *_asset_features("dollar", inverse=True),
)

MACRO_CHANGE = (
    *_macro_features("yield", "bond_yield", difference),
    *_macro_features("manufacturing", "manufacturing", growth),
    *(
        window_feature(f"{series}_yoy", growth, series, 12)
        for series in ("auto_sales", "ppi")
    ),
)

INTERACTION_SEASON = (
    row_feature(
        "fx_dollar_interaction", operator.mul, "fx_return_1m", "dollar_return_1m"
    ),
    row_feature(
        "oil_manufacturing_interaction",
        operator.mul,
        "oil_return_1m",
        "manufacturing_change_1m",
    ),
    Feature(
        "equity_yield_interaction",
        ("equity_return_1m", "bond_yield"),
        lambda window, equity_return, bond_yield: equity_return
        * growth(bond_yield, window),
    ),
    row_feature("month_sin", lambda month: F.sin(month_angle(month)), MONTH),
    row_feature("month_cos", lambda month: F.cos(month_angle(month)), MONTH),
)

_RATIO_SERIES = ("gold", "aluminum", "oil")
RATIO_FEATURES = (
    *(
        row_feature(f"{series}_ratio", F.try_divide, PRICE, series)
        for series in _RATIO_SERIES
    ),
    *(
        window_feature(f"{series}_ratio_change", growth, f"{series}_ratio", 3)
        for series in _RATIO_SERIES
    ),
)

ROLLING_RETURN_FEATURES = (
    *(
        window_feature(
            f"return_mean_{months}m", indicators.rolling_mean, "return_1m", months
        )
        for months in (6, 12)
    ),
    *(
        window_feature(
            f"vol_{months}m", indicators.rolling_deviation, "return_1m", months
        )
        for months in (3, 6)
    ),
    window_feature("skew_6m", indicators.rolling_skewness, "return_1m", 6),
)

TREND_FEATURES = (
    *(
        window_feature(f"sma_ratio_{months}m", indicators.mean_ratio, PRICE, months)
        for months in (3, 6)
    ),
    window_feature("macd", indicators.mean_convergence, PRICE, 3, 12),
    window_feature("rsi_6m", indicators.relative_strength, PRICE, 6),
)

ZSCORE_FEATURES = (
    window_feature("band_position", indicators.rolling_zscore, PRICE, 6),
    window_feature("zscore_12m", indicators.rolling_zscore, PRICE, 12),
    *(
        window_feature(f"{series}_zscore_12m", indicators.rolling_zscore, series, 12)
        for series in ("oil", "dollar")
    ),
)

RANGE_FEATURES = (
    window_feature("pctile_12m", indicators.percentile_rank, PRICE, 12),
    window_feature("dist_from_high", indicators.distance_from_high, PRICE, 12),
    window_feature("dist_from_low", indicators.distance_from_low, PRICE, 12),
)

FEATURES = (
    *MOMENTUM,
    *CROSS_ASSET,
    *MACRO_CHANGE,
    *INTERACTION_SEASON,
    *RATIO_FEATURES,
    *ROLLING_RETURN_FEATURES,
    *TREND_FEATURES,
    *ZSCORE_FEATURES,
    *RANGE_FEATURES,
)
FEATURE_NAMES = tuple(feature.name for feature in FEATURES)

# Maximum number of preceding rows that any feature reads.
FEATURE_LOOKBACK_MONTHS = 12

# Feature table columns that follow the key and month columns.
FEATURE_TABLE_COLUMNS = (*SERIES, TARGET_PRICE, TARGET_RETURN, *FEATURE_NAMES)


def feature_table_schema(key: str) -> str:
    """Return the DDL schema of a feature table with one numeric key."""
    return f"{key} bigint, {MONTH} date, {double_columns_ddl(FEATURE_TABLE_COLUMNS)}"


def resolve_dependencies(features: Sequence[Feature]) -> list[Feature]:
    """Return ``features`` together with the declared features they transitively depend on."""
    resolved = list(features)
    for feature in reversed(FEATURES):
        if feature not in resolved and any(
            feature.name in dependent.inputs for dependent in resolved
        ):
            resolved.insert(0, feature)
    return resolved


def add_features(
    panels: DataFrame,
    keys: Sequence[str],
    features: Sequence[Feature] = TARGETS + FEATURES,
) -> DataFrame:
    """Add each of ``features`` that can be computed from ``panels``, without cleaning the result.

    Features are added in dependency layers, so one formula can use the result of another. Spark
    prunes any that the caller does not select.
    """
    window = time_ordered_window(keys)
    df, available_cols = panels, set(panels.columns)
    while layer := [
        feature
        for feature in features
        if feature.name not in available_cols
        and available_cols.issuperset(feature.inputs)
    ]:
        inputs = {
            name: F.col(name)
            for name in {name for feature in layer for name in feature.inputs}
        }
        feature_exprs = {
            feature.name: feature.formula(window, *map(inputs.get, feature.inputs))
            for feature in layer
        }
        df = nullify_non_finite(df.withColumns(feature_exprs), feature_exprs)
        available_cols.update(feature_exprs)
    return df.selectExpr(
        *panels.columns,
        *[feature.name for feature in features if feature.name in available_cols],
    )


def _get_series_dependencies(series: Sequence[str]) -> dict[str, frozenset[str]]:
    dependencies = {MONTH: frozenset()} | {name: frozenset([name]) for name in series}
    for feature in FEATURES:
        dependencies[feature.name] = frozenset().union(
            *map(dependencies.get, feature.inputs)
        )
    return dependencies


def get_dependent_features(
    series: str, features: Sequence[str] = FEATURE_NAMES
) -> list[str]:
    """Return the ``features`` that depend on ``series``, directly or through other features."""
    dependencies = _get_series_dependencies(SERIES)
    return [name for name in features if series in dependencies.get(name, ())]


def _group_columns_by_series(
    columns: Sequence[str], series: Sequence[str]
) -> dict[frozenset[str], list[str]]:
    """Group the series and feature columns in ``columns`` by the set of series they depend on."""
    dependencies = _get_series_dependencies(series)
    groups: dict[frozenset[str], list[str]] = {}
    for name in columns:
        if dependencies.get(name):
            groups.setdefault(dependencies[name], []).append(name)
    return groups


def clean_features(
    df: DataFrame, keys: Sequence[str], series: Sequence[str] = SERIES
) -> DataFrame:
    """Drop months without a price, forward-fill series and features, then drop incomplete months.

    Targets are left unchanged. If a series is entirely null in a panel, it and its features
    stay null there and are exempt from the completeness check.
    """
    groups = _group_columns_by_series(df.columns, series)
    panel_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    all_null_flags = {
        f"_no_{name}": F.count(name).over(panel_window) == 0
        for name in series
        if name in df.columns
    }
    priced_df = df.withColumns(all_null_flags).where(F.isnotnull(PRICE))
    filled_df = forward_fill(
        priced_df, keys, [name for names in groups.values() for name in names]
    )
    predicates = []
    for sources, names in groups.items():
        is_exempt = " OR ".join(f"_no_{name}" for name in sorted(sources))
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in names)
        predicates.append(f"({is_exempt} OR ({is_complete}))")
    return filled_df.where(" AND ".join(predicates)).drop(*all_null_flags)


def compute_feature_table(
    panels: DataFrame, keys: Sequence[str], series: Sequence[str] = SERIES
) -> DataFrame:
    """Build the cleaned model input table: series, targets and one column per feature."""
    return clean_features(add_features(panels, keys), keys, series)


def compute_incremental_features(
    recent_panels: DataFrame, stored_features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the feature rows to upsert when new months arrive, without reprocessing the full history.

    ``recent_panels`` must contain the new months and at least ``FEATURE_LOOKBACK_MONTHS`` preceding rows.
    ``stored_features`` must contain the rows whose targets may still be pending, and always each panel's
    last row. That row is complete, so forward-filling from it completes every new month that has a price.
    """
    join_keys = [*keys, MONTH]
    target_cols = [TARGET_PRICE, TARGET_RETURN]
    fill_cols = [*SERIES, *FEATURE_NAMES]
    stored_df = stored_features.selectExpr(
        *join_keys, f"struct({', '.join(fill_cols)}) AS _stored"
    )
    joined_df = (
        add_features(recent_panels, keys)
        .where(F.isnotnull(PRICE))
        .join(stored_df, join_keys, "left")
    )
    incremental_df = joined_df.withColumn(
        "_follows", F.count("_stored").over(time_ordered_window(keys)) > 0
    ).where("_follows")
    merged_df = rewrite_columns(incremental_df, fill_cols, "coalesce(_stored.{0}, {0})")
    return forward_fill(
        merged_df.selectExpr(*join_keys, *target_cols, *fill_cols), keys, fill_cols
    )


def pack_features(df: DataFrame) -> DataFrame:
    """Replace the 65 feature columns with a single ``features`` array, in declaration order."""
    names = ", ".join(FEATURE_NAMES)
    return df.selectExpr(f"* EXCEPT ({names})", f"array({names}) AS features")
