"""Queries over market bars at their native frequency."""

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.columns import MONTH
from pricehorizon.functions.arithmetic import relative_change
from pricehorizon.jobs.bar_diagnostics import run_bar_diagnostics
from pricehorizon.operators import bars
from pricehorizon.operators.bars import CLOSE, TICKER, TIME
from pricehorizon.operators.monthly import compare_consecutive_months
from pricehorizon.operators.similarity import find_correlated_pairs
from pricehorizon.runtime import new_work_dir
from pricehorizon.sources.tables import read_table


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_bars")


def bar_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing close prices for each source."""
    return bars.forward_fill_closes(_read_bars(spark, data_dir))


def bar_rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, volatility, RSI, z-score and percentile rank for each bar."""
    return bars.rolling_indicators(_read_bars(spark, data_dir))


def bar_rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 12-bar median absolute deviation and maximum drawdown for each source."""
    return bars.rolling_risk(_read_bars(spark, data_dir))


def bar_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bad ticks and shocks: returns more than three standard deviations from their source's mean."""
    return bars.return_outliers(_read_bars(spark, data_dir))


def bar_close_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of close prices for each source, with exact quartiles."""
    return bars.close_summary(_read_bars(spark, data_dir))


def price_bars_asof_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each study's price bars to the latest quote of its equity index."""
    return bars.study_bars_asof(
        _read_bars(spark, data_dir), read_table(spark, data_dir, "series_catalog")
    )


def diagnose_bar_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unit-root tests and compute autocorrelation and partial autocorrelation over each source's bars."""
    return run_bar_diagnostics(spark, data_dir, new_work_dir(spark, "bar-diagnostics"))


def approx_bar_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of each source's close prices, with at most 0.1% rank error."""
    return bars.approx_close_quantiles(_read_bars(spark, data_dir))


def approx_bar_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each source's close prices, with error within 1% of the peak density."""
    return bars.close_density(_read_bars(spark, data_dir))


def approx_correlated_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sources whose monthly returns correlate at 0.9 or more over at least five years."""
    monthly_df = compare_consecutive_months(
        bars.current_bars(_read_bars(spark, data_dir)), TICKER, TIME, CLOSE
    )
    returns_df = monthly_df.select(
        *TICKER,
        MONTH,
        relative_change("mean_value", "previous_mean").alias("monthly_return")
    )
    pairs_df = find_correlated_pairs(returns_df, "source_id", "monthly_return")
    return pairs_df.withColumnsRenamed({"key_a": "source_a", "key_b": "source_b"})
