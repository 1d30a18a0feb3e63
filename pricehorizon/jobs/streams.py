"""Streaming jobs that ingest Parquet files as they arrive in the input table directories."""

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.models.elastic_net import LinearModel
from pricehorizon.sources.tables import stream_table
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

# Maps each output table to its stream builder and its streaming source tables.
LIVE_TABLES = {
    "monthly_closes": (live_monthly_closes, ["market_bars"]),
    "indicator_board": (live_indicator_board, ["market_bars"]),
    "current_panels": (live_panels, ["market_bars", "macro_observations"]),
    "file_months": (live_file_months, ["panel_files"]),
    "return_alerts": (live_return_alerts, ["raw_panels"]),
    "newest_forecasts": (live_forecasts, ["raw_panels"]),
    "monthly_accuracy": (live_accuracy, ["forecast_log", "raw_panels"]),
}


def run_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update an output table from new files in the input table directories.

    Processes all available data and stops, unless ``every`` sets a processing-time trigger interval. A later
    run resumes where this one ended. ``newest_forecasts`` scores with the linear model saved in the output
    directory, and ``current_panels`` also picks up changes to the studies and the catalog.
    """
    build_stream, source_tables = LIVE_TABLES[table]
    inputs = [stream_table(spark, input_dir, name) for name in source_tables]
    if build_stream is live_panels:
        inputs.append(WatchedCatalog(spark, input_dir))
    if build_stream is live_forecasts:
        inputs.append(LinearModel.load(spark, output_dir))
    stream = build_stream(*inputs, output_dir)
    if every is None:
        return stream.catch_up()
    stream.attend(stream.start(processingTime=every))
    return stream.table.read()
