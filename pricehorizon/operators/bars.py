"""Indicators, forward fills and summary statistics for market bars at their native frequency.

Bars may be heavily skewed towards one source, so no operator here processes an entire source in a single task.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from pricehorizon.functions import indicators, rolling
from pricehorizon.functions.arithmetic import nullify_non_finite
from pricehorizon.functions.statistics import sample_deviation, has_variation
from pricehorizon.operators.distribution import (
    QUARTILES,
    binned_density,
    exact_quantiles,
)
from pricehorizon.operators.feeds import MARKET
from pricehorizon.operators.long_history import (
    asof_join,
    forward_fill_blocks,
    assign_blocks,
    apply_with_lookback,
)
from pricehorizon.operators.rolling import RollingFeature, compute_rolling_over_blocks
from pricehorizon.operators.skew import count_rows_per_key, salted_join
from pricehorizon.operators.versions import get_latest_versions
from pricehorizon.runtime import materialize

TICKER = ("source_id",)
TIME = "bar_ts"
CLOSE = "close_price"
BAR_KEY = (*TICKER, TIME)

# Number of preceding bars needed to compute a bar's indicators.
INDICATOR_LOOKBACK = 12


def current_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the close from the latest version of each."""
    # Joins infer this filter anyway; making it explicit lets all uses within a query reuse the same shuffle.
    return get_latest_versions(
        bars.where("source_id IS NOT NULL AND bar_ts IS NOT NULL"),
        BAR_KEY,
        "loaded_at",
        [CLOSE],
    )


def _current_blocks(bars: DataFrame) -> DataFrame:
    return assign_blocks(current_bars(bars), TICKER, TIME, like=bars)


def _with_return(bars: DataFrame, window: WindowSpec) -> DataFrame:
    return nullify_non_finite(
        bars.withColumn("return_1", indicators.growth(F.col(CLOSE), window)),
        ["return_1"],
    )


def with_indicators(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each bar's return, volatility, relative strength, z-score and percentile rank."""
    close = F.col(CLOSE)
    return _with_return(bars, window).withColumns(
        {
            "vol_12": indicators.rolling_deviation(F.col("return_1"), window, 12),
            "rsi_6": indicators.relative_strength(close, window, 6),
            "zscore_12": indicators.rolling_zscore(close, window, 12),
            "pctile_12": indicators.percentile_rank(close, window, 12),
        }
    )


def rolling_indicators(bars: DataFrame) -> DataFrame:
    """Compute indicators for the latest version of each bar."""
    return apply_with_lookback(
        _current_blocks(bars), TICKER, TIME, INDICATOR_LOOKBACK, with_indicators
    )


def rolling_risk(bars: DataFrame, window_size: int = 12) -> DataFrame:
    """Compute the median absolute deviation and max drawdown over each current bar's last ``window_size`` closes."""
    features = [
        RollingFeature("median_deviation", rolling.median_deviation, window_size),
        RollingFeature("max_drawdown", rolling.max_drawdown, window_size),
    ]
    return compute_rolling_over_blocks(
        _current_blocks(bars), TICKER, TIME, CLOSE, features
    )


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill missing closes in the current bars and record the timestamp each close came from."""
    filled_df = forward_fill_blocks(_current_blocks(bars), TICKER, TIME, CLOSE)
    return filled_df.select(
        *BAR_KEY, F.col("filled_value").alias("filled_close"), "filled_from"
    )


def return_outliers(bars: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Find bars whose return is more than ``threshold`` standard deviations from their source's mean return."""
    closes_df = _current_blocks(bars).where(F.isnotnull(CLOSE))
    returns_df = materialize(
        apply_with_lookback(closes_df, TICKER, TIME, 1, _with_return).withColumnRenamed(
            "return_1", "bar_return"
        )
    )
    stats_df = returns_df.groupBy(*TICKER).agg(
        F.avg("bar_return").alias("mean"),
        F.when(has_variation("bar_return"), F.stddev_samp("bar_return")).alias(
            "deviation"
        ),
    )
    zscore = F.try_divide(F.col("bar_return") - F.col("mean"), "deviation")
    return (
        salted_join(
            returns_df,
            stats_df,
            TICKER,
            spread_by=TIME,
            loads=count_rows_per_key(bars, TICKER),
        )
        .select(*BAR_KEY, CLOSE, "bar_return", zscore.alias("zscore"))
        .where(F.abs("zscore") > threshold)
    )


def close_summary(bars: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each source's closes."""
    closes_df = current_bars(bars)
    stats_df = closes_df.groupBy(*TICKER).agg(
        F.count(CLOSE).alias("value_count"),
        F.avg(CLOSE).alias("mean_close"),
        sample_deviation(CLOSE).alias("std_dev"),
        F.min(CLOSE).alias("min_close"),
        F.max(CLOSE).alias("max_close"),
    )
    quartiles_df = exact_quantiles(
        closes_df, TICKER, CLOSE, QUARTILES, loads=count_rows_per_key(bars, TICKER)
    )
    return stats_df.join(quartiles_df, list(TICKER), "left").select(
        *TICKER,
        "value_count",
        "mean_close",
        "std_dev",
        "min_close",
        *QUARTILES,
        "max_close",
    )


def approx_close_quantiles(bars: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate each source's quartiles and 1st/99th percentiles in one pass, within ``relative_error`` in rank."""
    probabilities = {"q01": 0.01, **QUARTILES, "q99": 0.99}
    estimates = F.percentile_approx(
        CLOSE, list(probabilities.values()), round(1 / relative_error)
    )
    return (
        current_bars(bars)
        .where(F.isnotnull(CLOSE))
        .groupBy(*TICKER)
        .agg(
            F.count("*").alias("value_count"),
            F.min(CLOSE).alias("min_close"),
            F.max(CLOSE).alias("max_close"),
            *[estimates[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def close_density(bars: DataFrame) -> DataFrame:
    """Estimate the density of each source's closes, with an error of at most 1% of the peak density."""
    return binned_density(
        current_bars(bars),
        TICKER,
        CLOSE,
        spread_by=TIME,
        loads=count_rows_per_key(bars, TICKER),
    )


def study_bars_asof(
    bars: DataFrame,
    catalog_df: DataFrame,
    series: str = "price",
    quote_series: str = "equity",
) -> DataFrame:
    """As-of join each study's ``series`` bars to the latest close of its ``quote_series`` and add their ratio."""
    closes_df = current_bars(bars).where(F.isnotnull(CLOSE))
    studies_df = (
        catalog_df.where(
            (F.col("feed") == MARKET) & F.col("series").isin(series, quote_series)
        )
        .groupBy("study_id")
        .agg(
            F.max(F.when(F.col("series") == series, F.col("source_id"))).alias(
                "source_id"
            ),
            F.max(F.when(F.col("series") == quote_series, F.col("source_id"))).alias(
                "quoted_id"
            ),
        )
    )
    study_counts_df = studies_df.groupBy(*TICKER).agg(F.count("*").alias("studies"))
    row_counts_df = (
        count_rows_per_key(bars, TICKER)
        .join(study_counts_df, list(TICKER))
        .selectExpr(*TICKER, "load * studies AS load")
    )
    study_bars_df = salted_join(
        closes_df, studies_df, TICKER, spread_by=TIME, loads=row_counts_df
    )
    quotes_df = closes_df.selectExpr(
        "source_id AS quoted_id", TIME, f"{CLOSE} AS quote"
    )
    return asof_join(study_bars_df, quotes_df, ["quoted_id"], TIME, "quote").select(
        "study_id",
        TIME,
        CLOSE,
        F.col("filled_from").alias(f"{quote_series}_ts"),
        F.col("filled_value").alias(f"{quote_series}_close"),
        F.try_divide(CLOSE, "filled_value").alias(f"{series}_ratio"),
    )
