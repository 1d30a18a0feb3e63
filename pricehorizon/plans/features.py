"""Queries for the full feature table and for individual feature groups."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.columns import MONTH, PANEL
from pricehorizon.functions import rolling
from pricehorizon.jobs.features import run_features
from pricehorizon.jobs.refresh import run_feature_refresh
from pricehorizon.operators import features
from pricehorizon.operators.rolling import RollingFeature, compute_rolling_features
from pricehorizon.operators.transactions import compute_price_indicators
from pricehorizon.runtime import new_work_dir
from pricehorizon.sources.tables import read_table, table_path


def _compute_feature_group(
    spark: SparkSession, data_dir: str, group: Sequence[features.Feature]
) -> DataFrame:
    features_df = features.add_features(
        read_table(spark, data_dir, "raw_panels"),
        PANEL,
        features.resolve_dependencies(group),
    )
    return features_df.selectExpr(*PANEL, MONTH, *[feature.name for feature in group])


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the cleaned series, both targets and an array of the 65 features."""
    features_df = run_features(
        spark, table_path(data_dir, "raw_panels"), new_work_dir(spark, "features")
    )
    return features.pack_features(features_df)


def refresh_features_incrementally(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Write the feature table for months before ``cutoff``, then incrementally refresh it with the remaining months."""
    panels_path = table_path(data_dir, "raw_panels")
    output_dir = new_work_dir(spark, "features")
    run_feature_refresh(spark, panels_path, output_dir, until=cutoff)
    refreshed_df = features.pack_features(
        run_feature_refresh(spark, panels_path, output_dir)
    )
    return refreshed_df.selectExpr("* EXCEPT (change_kind)", "change_kind")


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target price and return three months ahead."""
    return _compute_feature_group(spark, data_dir, features.TARGETS)


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price returns over four horizons, their acceleration and short- versus long-term divergence."""
    return _compute_feature_group(spark, data_dir, features.MOMENTUM)


def cross_asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns of six related assets and their momentum relative to price momentum."""
    return _compute_feature_group(spark, data_dir, features.CROSS_ASSET)


def macro_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bond yield and manufacturing changes, and year-over-year growth in auto sales and producer prices."""
    return _compute_feature_group(spark, data_dir, features.MACRO_CHANGE)


def interaction_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly-change interaction terms for three series pairs, and a cyclical encoding of the month."""
    return _compute_feature_group(spark, data_dir, features.INTERACTION_SEASON)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price ratios to gold, aluminum and oil, and each ratio's three-month change."""
    return _compute_feature_group(spark, data_dir, features.RATIO_FEATURES)


def rolling_return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, volatility and skewness of monthly price returns."""
    return _compute_feature_group(spark, data_dir, features.ROLLING_RETURN_FEATURES)


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price relative to its moving averages, their convergence and the relative strength index."""
    return _compute_feature_group(spark, data_dir, features.TREND_FEATURES)


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling z-scores for the price, oil and the dollar."""
    return _compute_feature_group(spark, data_dir, features.ZSCORE_FEATURES)


def range_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price's rolling 12-month percentile rank and its distance from the 12-month high and low."""
    return _compute_feature_group(spark, data_dir, features.RANGE_FEATURES)


def custom_rolling_features(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Compute the rolling percentile rank, median absolute deviation and maximum drawdown for each series."""
    rolling_features = [
        RollingFeature("pctile", rolling.last_value_rank, months),
        RollingFeature("median_deviation", rolling.median_deviation, months),
        RollingFeature("max_drawdown", rolling.max_drawdown, months),
    ]
    return compute_rolling_features(
        read_table(spark, data_dir, "raw_panels"), PANEL, rolling_features
    )


def transaction_price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly prices per product from shipments, with returns, risk indicators and the three-month target."""
    return compute_price_indicators(
        read_table(spark, data_dir, "lineitem"),
        ["l_partkey"],
        "l_shipdate",
        "l_extendedprice",
    )
