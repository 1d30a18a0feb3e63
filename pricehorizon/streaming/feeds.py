"""Streaming jobs for the market and macro feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, double_columns_ddl
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.functions.months import truncate_to_month
from pricehorizon.jobs.panel_store import OBSERVED, PanelStore
from pricehorizon.operators.bars import (
    BAR_KEY,
    CLOSE,
    INDICATOR_LOOKBACK,
    TICKER,
    TIME,
    with_indicators,
)
from pricehorizon.operators.feeds import union_feeds
from pricehorizon.operators.monthly import compute_monthly_means
from pricehorizon.operators.versions import get_latest_versions
from pricehorizon.sources.stored_table import StoredTable
from pricehorizon.streaming.catalog import WatchedCatalog
from pricehorizon.streaming.live_table import LiveTable


def _get_latest_closes(bars: DataFrame) -> DataFrame:
    return get_latest_versions(bars, BAR_KEY, "loaded_at", [CLOSE, "loaded_at"])


def live_monthly_closes(bars: DataFrame, output_dir: str) -> LiveTable:
    """Build a live table of bar count and mean close per source and month, recomputing only affected months."""
    spark = bars.sparkSession
    month_key = (*TICKER, MONTH)
    bars_table = StoredTable(
        spark,
        f"{output_dir}/current_bars",
        f"source_id string, {MONTH} date, {TIME} timestamp_ntz, {CLOSE} double, loaded_at timestamp_ntz",
        (*month_key, TIME),
        version="loaded_at",
        dated_by=MONTH,
    )
    monthly_table = StoredTable(
        spark,
        f"{output_dir}/monthly_closes",
        f"source_id string, {MONTH} date, bar_count bigint, value_count bigint, mean_close double",
        month_key,
        dated_by=MONTH,
    )

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        month = truncate_to_month(TIME).alias(MONTH)
        bars_table.upsert(batch_name, _get_latest_closes(batch_df).select("*", month))
        affected_bars = bars_table.read(
            matching=batch_df.select(*TICKER, month).distinct()
        )
        means = compute_monthly_means(affected_bars, TICKER, TIME, CLOSE)
        monthly_table.upsert(
            batch_name,
            means.withColumnsRenamed(
                {"row_count": "bar_count", "mean_value": "mean_close"}
            ),
        )

    return LiveTable(
        monthly_table, bars.select(*BAR_KEY, CLOSE, "loaded_at"), merge_batch
    )


def live_indicator_board(bars: DataFrame, output_dir: str) -> LiveTable:
    """Build a live table with one row per source, holding the indicators for its latest bar.

    Bars can be corrected but are never deleted, so a bar cannot re-enter the window of the latest 13.
    Those 13 bars, stored in the ``recent_bars`` column, are the only state needed per source.
    """
    indicators_ddl = double_columns_ddl(
        [CLOSE, "return_1", "vol_12", "rsi_6", "zscore_12", "pctile_12"]
    )
    state_ddl = f"recent_bars array<struct<{TIME}: timestamp_ntz, {CLOSE}: double, loaded_at: timestamp_ntz>>"
    schema = f"source_id string, {TIME} timestamp_ntz, {indicators_ddl}, {state_ddl}"
    indicators_table = StoredTable(
        bars.sparkSession, f"{output_dir}/indicator_board", schema, TICKER
    )

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        stored_bars = indicators_table.read(
            matching=batch_df.select(*TICKER).distinct()
        ).select(*TICKER, F.inline("recent_bars"))
        # Spark also applies this top-N limit before the shuffle, so a skewed source cannot overload one task.
        recency_rank = F.row_number().over(
            Window.partitionBy(*TICKER).orderBy(F.desc(TIME))
        )
        lookback_bars = (
            _get_latest_closes(batch_df.unionByName(stored_bars))
            .withColumn("age", recency_rank)
            .where(f"age <= {INDICATOR_LOOKBACK + 1}")
        )
        window = time_ordered_window(TICKER, TIME)
        recent_bars = F.collect_list(F.struct(TIME, CLOSE, "loaded_at")).over(window)
        indicators_table.upsert(
            batch_name,
            with_indicators(lookback_bars, window)
            .withColumn("recent_bars", recent_bars)
            .where("age = 1"),
        )

    return LiveTable(
        indicators_table, bars.select(*BAR_KEY, CLOSE, "loaded_at"), merge_batch
    )


def live_panels(
    bars: DataFrame, observations: DataFrame, catalog: WatchedCatalog, output_dir: str
) -> LiveTable:
    """Build a live table of each study's gap-filled monthly panel from both feeds; either feed may lag the other.

    Changes to the studies and catalog are also applied while the stream runs. Affected studies are rebuilt
    from the stored observations before the next batch, or during periodic maintenance if the feeds are idle.
    """
    store, applied_entries = PanelStore(bars.sparkSession, output_dir), None

    def sync_catalog() -> None:
        nonlocal applied_entries
        if (entries := catalog.poll()) is not applied_entries:
            store.follow(entries)
            applied_entries = entries

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        store.merge(batch_name, batch_df, applied_entries)

    return LiveTable(
        store.panels,
        union_feeds(bars, observations),
        merge_batch,
        (OBSERVED,),
        upkeep=sync_catalog,
    )
