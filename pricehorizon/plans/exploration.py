"""Queries that profile and diagnose the monthly panels."""

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.columns import PANEL, PRICE
from pricehorizon.jobs.added_series import run_catalog_exploration
from pricehorizon.jobs.explore import run_exploration
from pricehorizon.operators import correlation, distribution, profile
from pricehorizon.operators.autocorrelation import (
    autocorrelation,
    partial_autocorrelation,
)
from pricehorizon.operators.seasonality import decompose
from pricehorizon.operators.stationarity import unit_root_tests
from pricehorizon.runtime import new_work_dir
from pricehorizon.sources.tables import read_table, table_path, write_table


def _read_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_panels")


def explore_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job, writing all diagnostics and returning a summary for each panel."""
    return run_exploration(
        spark, table_path(data_dir, "raw_panels"), new_work_dir(spark, "exploration")
    )


def explore_catalog_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and explore every series in a study's catalog, returning one summary row per series."""
    return run_catalog_exploration(spark, data_dir, new_work_dir(spark, "catalog"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values per series, distinguishing leading nulls from later gaps."""
    return profile.missing_values(_read_panels(spark, data_dir), PANEL)


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each series, including exact quartiles, skewness and excess kurtosis."""
    return profile.describe(_read_panels(spark, data_dir), PANEL)


def panel_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five months of each panel."""
    return profile.get_head_and_tail(_read_panels(spark, data_dir), PANEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of series levels within each panel."""
    return correlation.level_correlations(_read_panels(spark, data_dir), PANEL)


def rank_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each panel's series by their correlation with the price."""
    return correlation.rank_by_correlation(_read_panels(spark, data_dir), PANEL)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each panel's monthly prices with 50 equal-width bins."""
    return distribution.histogram(_read_panels(spark, data_dir), PANEL, PRICE)


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each panel's prices, also scaled to overlay the histogram."""
    return distribution.kernel_density(_read_panels(spark, data_dir), PANEL, PRICE)


def return_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boxplot statistics of each panel's monthly returns and write the IQR outliers to a table."""
    flagged_df = profile.flag_iqr_outliers(_read_panels(spark, data_dir), PANEL)
    write_table(
        profile.get_boxplot_outliers(flagged_df, PANEL),
        new_work_dir(spark, "boxplot"),
        "boxplot_outliers",
    )
    return profile.compute_boxplot_stats(flagged_df, PANEL)


def extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose return is more than three standard deviations from the panel's mean return."""
    return profile.find_extreme_returns(_read_panels(spark, data_dir), PANEL)


def yearly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 12-month volatility of each panel's returns."""
    return profile.compute_rolling_volatility(_read_panels(spark, data_dir), PANEL)


def stationarity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a unit-root test on each series, in levels and in first differences."""
    return unit_root_tests(_read_panels(spark, data_dir), PANEL)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each panel's price into trend, annual seasonality and residual."""
    return decompose(_read_panels(spark, data_dir), PANEL)


def common_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair monthly price changes with those of every other series, for months where both are non-null."""
    return correlation.common_changes(_read_panels(spark, data_dir), PANEL)


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate price changes with those of every other series at lags of -12 to 12 months."""
    return correlation.lead_lag(_read_panels(spark, data_dir), PANEL)


def best_leading_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lead at which each series best predicts price changes, and rank the series within each panel."""
    return correlation.best_leads(
        correlation.lead_lag(_read_panels(spark, data_dir), PANEL), PANEL
    )


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of monthly price changes up to lag 40, with a 95% confidence band."""
    return autocorrelation(_read_panels(spark, data_dir), PANEL)


def price_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of monthly price changes to identify significant individual lags."""
    return partial_autocorrelation(price_autocorrelation(spark, data_dir), PANEL)
