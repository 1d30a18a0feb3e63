"""Data profiling for monthly panels: missing values, summary statistics, head and tail rows, and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pricehorizon.columns import MONTH, PRICE
from pricehorizon.functions import indicators
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.functions.statistics import (
    sample_deviation,
    sample_kurtosis,
    sample_skewness,
    sorted_quantile,
)
from pricehorizon.operators.distribution import QUARTILES
from pricehorizon.operators.features import add_features, window_feature
from pricehorizon.runtime import spread

RETURN_COLUMN = "return_1m"
_RETURN_FEATURE = window_feature(RETURN_COLUMN, indicators.growth, PRICE, 1)


def get_numeric_series(panels_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the names of the numeric non-key columns, which are the series that diagnostics run on."""
    return [
        field.name
        for field in panels_df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]


def missing_values(panels_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count non-null, null and leading null months per panel and series, and find the first and last non-null month."""
    running_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series_structs = [
        F.struct(
            F.lit(name).alias("series"),
            F.when(F.isnotnull(name), F.col(MONTH)).alias("present_in"),
            F.count(name).over(running_window).alias("seen"),
        )
        for name in get_numeric_series(panels_df, keys)
    ]
    return (
        panels_df.select(*keys, F.array(*series_structs).alias("cells"))
        .select(*keys, F.inline("cells"))
        .groupBy(*keys, "series")
        .agg(
            F.count("*").alias("row_count"),
            F.count("present_in").alias("present_count"),
            F.count_if(F.isnull("present_in")).alias("missing_count"),
            F.count_if(F.col("seen") == 0).alias("leading_missing"),
            F.min("present_in").alias("first_present"),
            F.max("present_in").alias("last_present"),
        )
    )


def describe(panels_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, stddev, min, max, exact quartiles, skewness and excess kurtosis per panel and series."""
    series_names = get_numeric_series(panels_df, keys)
    sorted_values = F.array(
        *[F.sort_array(F.collect_list(name)) for name in series_names]
    )
    return (
        spread(panels_df, keys)
        .groupBy(*keys)
        .agg(sorted_values.alias("ordered"))
        .select(*keys, F.posexplode("ordered").alias("place", "ordered"))
        .withColumns(
            {
                name: sorted_quantile(F.col("ordered"), probability)
                for name, probability in QUARTILES.items()
            }
        )
        .withColumn("value", F.explode_outer("ordered"))
        .groupBy(*keys, "place")
        .agg(
            F.lit(series_names)[F.col("place")].alias("series"),
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            sample_deviation("value").alias("std_dev"),
            F.min("value").alias("min_value"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.max("value").alias("max_value"),
            sample_skewness("value").alias("skewness"),
            sample_kurtosis("value").alias("kurtosis"),
        )
        .drop("place")
    )


def get_head_and_tail(
    panels_df: DataFrame, keys: Sequence[str], num_rows: int = 5
) -> DataFrame:
    """Return the first and last ``num_rows`` months of each panel, ranked by distance from each ``edge``."""
    window = time_ordered_window(keys)
    row_count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    value_cols = [name for name in panels_df.columns if name not in keys]
    return (
        panels_df.withColumns(
            {"head": F.row_number().over(window), "size": row_count.cast("int")}
        )
        .selectExpr(
            *keys,
            "stack(2, 'head', head, 'tail', size + 1 - head) AS (edge, edge_rank)",
            *value_cols,
        )
        .where(F.col("edge_rank") <= num_rows)
    )


def compute_price_returns(panels_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the month-over-month return alongside each month's price."""
    return add_features(panels_df.select(*keys, MONTH, PRICE), keys, [_RETURN_FEATURE])


def compute_rolling_volatility(
    panels_df: DataFrame, keys: Sequence[str], months: int = 12
) -> DataFrame:
    """Compute monthly returns and the sample standard deviation of the last ``months`` returns, not annualised."""
    volatility = window_feature(
        f"vol_{months}m", indicators.rolling_deviation, RETURN_COLUMN, months
    )
    return add_features(
        compute_price_returns(panels_df, keys), keys, [volatility]
    ).drop(PRICE)


def find_extreme_returns(
    panels_df: DataFrame, keys: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Find the months whose return is more than ``threshold`` standard deviations from the panel's mean return."""
    full_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    zscores_df = compute_price_returns(panels_df, keys).withColumn(
        "zscore", indicators.zscore(F.col(RETURN_COLUMN), full_window)
    )
    return zscores_df.where(F.abs("zscore") > threshold)


def flag_iqr_outliers(panels_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute returns with their panel's quartiles, flagging 1.5 * IQR outliers as low or high in ``side``."""
    returns_df = compute_price_returns(panels_df, keys).where(
        F.isnotnull(RETURN_COLUMN)
    )
    quartiles = F.percentile(RETURN_COLUMN, list(QUARTILES.values())).over(
        Window.partitionBy(*keys)
    )
    iqr_margin = 1.5 * (F.col("q75") - F.col("q25"))
    side = F.when(F.col(RETURN_COLUMN) < F.col("q25") - iqr_margin, "low").when(
        F.col(RETURN_COLUMN) > F.col("q75") + iqr_margin, "high"
    )
    return (
        returns_df.withColumn("quartiles", quartiles)
        .withColumns(
            {name: F.col("quartiles")[index] for index, name in enumerate(QUARTILES)}
        )
        .withColumn("side", side)
    )


def compute_boxplot_stats(flagged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each panel's quartiles, whiskers and outlier counts from the output of ``flag_iqr_outliers``."""
    inlier_return = F.when(F.isnull("side"), F.col(RETURN_COLUMN))
    return flagged_df.groupBy(*keys).agg(
        F.count("*").alias("return_count"),
        *[F.first(name).alias(name) for name in QUARTILES],
        F.min(inlier_return).alias("whisker_low"),
        F.max(inlier_return).alias("whisker_high"),
        *[
            F.count_if(F.col("side") == side).alias(f"{side}_outliers")
            for side in ("low", "high")
        ],
    )


def get_boxplot_outliers(flagged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the months and returns flagged as outliers by ``flag_iqr_outliers``."""
    return flagged_df.where(F.isnotnull("side")).select(
        *keys, MONTH, RETURN_COLUMN, "side"
    )
