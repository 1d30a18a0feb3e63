"""Queries that audit the market and macro feeds and aggregate them into monthly series."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH
from pricehorizon.jobs.ingest import read_catalog_entries, read_feeds, run_ingest
from pricehorizon.jobs.refresh import run_macro_upsert, run_panel_refresh
from pricehorizon.operators import feed_history, feeds
from pricehorizon.operators.correlation import screen_leads
from pricehorizon.operators.monthly import compare_consecutive_months
from pricehorizon.runtime import new_work_dir
from pricehorizon.sources.tables import read_table


def _read_market_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.normalize_market_feed(read_table(spark, data_dir, "market_bars"))


def _read_macro_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.normalize_macro_feed(read_table(spark, data_dir, "macro_observations"))


def _compute_monthly_changes(feed_df: DataFrame) -> DataFrame:
    monthly_df = compare_consecutive_months(
        feeds.get_latest_observations(feed_df), ["source_id"], "observed_at", "value"
    )
    return monthly_df.selectExpr(
        "source_id", MONTH, "mean_value - previous_mean AS change"
    )


def ingest_monthly_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return each study's twelve series, aligned by month and forward-filled."""
    return run_ingest(spark, data_dir, new_work_dir(spark, "ingest"))


def market_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per market source and month, using the adjusted close if the source has one."""
    return feeds.compute_monthly_source_prices(_read_market_feed(spark, data_dir))


def macro_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means of each study's macro indicators within its date range, in long format."""
    entries_df = read_catalog_entries(spark, data_dir).where(
        F.col("feed") == feeds.MACRO
    )
    return feeds.compute_entry_means(
        entries_df, feeds.aggregate_source_months(_read_macro_feed(spark, data_dir))
    )


def market_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means of each study's market series within its date range, in long format."""
    entries_df = read_catalog_entries(spark, data_dir).where(
        F.col("feed") == feeds.MARKET
    )
    return feeds.compute_entry_means(
        entries_df, feeds.aggregate_source_months(_read_market_feed(spark, data_dir))
    )


def aligned_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's twelve series in wide format, with observed values only (no forward fill)."""
    monthly_df = feeds.aggregate_source_months(read_feeds(spark, data_dir))
    return feeds.align_monthly_series(
        read_catalog_entries(spark, data_dir), monthly_df
    ).drop("first_day")


def missing_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog entries that yield no data for their study, with the reason for each."""
    return feeds.silent_entries(
        read_catalog_entries(spark, data_dir),
        feeds.aggregate_source_months(read_feeds(spark, data_dir)),
    )


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, corrections, missing values and delivery delays for each source."""
    return feed_history.audit_sources(read_feeds(spark, data_dir))


def feed_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months that a forward fill would hide, along with the fill value."""
    return feed_history.find_monthly_gaps(read_feeds(spark, data_dir))


def macro_known_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's latest known value as of each month end, ignoring later revisions."""
    return feed_history.get_observations_asof_month_end(
        read_table(spark, data_dir, "macro_observations")
    )


def macro_driver_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank macro indicators by their lagged correlation with the market source used by the most studies."""
    top_source_rows = (
        read_table(spark, data_dir, "series_catalog")
        .where(F.col("feed") == feeds.MARKET)
        .groupBy("source_id")
        .agg(F.count_distinct("study_id").alias("studies"))
        .orderBy(F.desc("studies"), "source_id")
        .take(1)
    )
    benchmark_df = _read_market_feed(spark, data_dir).where(
        F.col("source_id").isin([row.source_id for row in top_source_rows])
    )
    return screen_leads(
        _compute_monthly_changes(_read_macro_feed(spark, data_dir)),
        "source_id",
        _compute_monthly_changes(benchmark_df),
    )


def upsert_macro_revisions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2024, 1, 1),
) -> DataFrame:
    """Snapshot the macro values as of ``cutoff``, then upsert later loads in quarterly batches."""
    return run_macro_upsert(spark, data_dir, new_work_dir(spark, "macro"), cutoff)


def refresh_panels_incrementally(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Snapshot the monthly panels as of ``cutoff``, then refresh them incrementally with all later loads."""
    work_dir = new_work_dir(spark, "panels")
    run_panel_refresh(spark, data_dir, work_dir, until=cutoff)
    return run_panel_refresh(spark, data_dir, work_dir)
