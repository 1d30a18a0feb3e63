"""Queries that backfill a streaming job from the stored tables and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.plans.inputs import split_features, fit_and_persist_linear_model
from pricehorizon.runtime import new_work_dir
from pricehorizon.streaming.accuracy import live_accuracy
from pricehorizon.streaming.catalog import WatchedCatalog
from pricehorizon.streaming.feeds import (
    live_indicator_board,
    live_monthly_closes,
    live_panels,
)
from pricehorizon.streaming.panels import (
    live_file_months,
    live_forecasts,
    live_return_alerts,
)
from pricehorizon.streaming.replay import replay_table


def _read_replay_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_table(spark, data_dir, name, new_work_dir(spark, "replay"))


def stream_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each market source's monthly mean close, handling duplicates and late corrections."""
    return live_monthly_closes(
        _read_replay_stream(spark, data_dir, "market_bars"),
        new_work_dir(spark, "stream"),
    ).catch_up()


def stream_monthly_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds as streams and return each study's forward-filled monthly panel."""
    bars_df, observations_df = (
        _read_replay_stream(spark, data_dir, name)
        for name in ("market_bars", "macro_observations")
    )
    return live_panels(
        bars_df,
        observations_df,
        WatchedCatalog(spark, data_dir),
        new_work_dir(spark, "stream"),
    ).catch_up()


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest close and its indicators for each market source."""
    indicator_stream = live_indicator_board(
        _read_replay_stream(spark, data_dir, "market_bars"),
        new_work_dir(spark, "stream"),
    )
    return indicator_stream.catch_up().drop("recent_bars")


def stream_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load panel CSV files as they arrive; a redelivered file replaces its previous version."""
    return live_file_months(
        _read_replay_stream(spark, data_dir, "panel_files"),
        new_work_dir(spark, "stream"),
    ).catch_up()


def stream_extreme_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for monthly returns that are outliers relative to the panel's prior history."""
    return live_return_alerts(
        _read_replay_stream(spark, data_dir, "raw_panels"),
        new_work_dir(spark, "stream"),
    ).catch_up()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update accuracy metrics per model and target month as forecasts and actuals arrive."""
    forecast_log_df, panels_df = (
        _read_replay_stream(spark, data_dir, name)
        for name in ("forecast_log", "raw_panels")
    )
    return live_accuracy(
        forecast_log_df, panels_df, new_work_dir(spark, "stream")
    ).catch_up()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each panel's latest three-month forecast with a persisted elastic net as new months arrive."""
    work_dir = new_work_dir(spark, "stream")
    model = fit_and_persist_linear_model(
        split_features(spark, data_dir).train, work_dir
    )
    return live_forecasts(
        _read_replay_stream(spark, data_dir, "raw_panels"), model, work_dir
    ).catch_up()
