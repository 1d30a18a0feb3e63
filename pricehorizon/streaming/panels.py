"""Streaming jobs for monthly panels delivered as rows or CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, PANEL, PRICE, SERIES, double_columns_ddl
from pricehorizon.models.learner import Model, forecast
from pricehorizon.operators.alerts import (
    RETURN_SUMMARY_SCHEMA,
    return_alerts,
    summarise_returns,
)
from pricehorizon.operators.features import (
    FEATURE_NAMES,
    FEATURE_LOOKBACK_MONTHS,
    compute_incremental_features,
    compute_feature_table,
)
from pricehorizon.runtime import materialize, run_concurrently, spread
from pricehorizon.sources import panel_files
from pricehorizon.sources.stored_table import StoredTable
from pricehorizon.streaming.live_table import LiveTable


class _PanelHistoryStore:
    """Each panel's full history (``months``) and fixed-size state (``tails``) for incremental updates.

    The full history is reread only for panels whose new rows cannot be applied incrementally.
    State is written last, so a replayed batch sees the same state as its first attempt.
    """

    def __init__(self, table: StoredTable, series: Sequence[str], state_ddl: str):
        self.series = series
        history_schema = f"panel_id bigint, {MONTH} date, {double_columns_ddl(series)}"
        self.months = StoredTable(
            table.spark,
            f"{table.folder}_months",
            history_schema,
            (*PANEL, MONTH),
            dated_by=MONTH,
        )
        self.tails = StoredTable(
            table.spark,
            f"{table.folder}_tails",
            f"panel_id bigint, newest date, {state_ddl}",
            PANEL,
        )

    def take_in(
        self, batch_name: str, batch_df: DataFrame, is_state_compatible: Column
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Upsert a batch. Return the state and new rows of its incremental panels, and the full history of the rest."""
        batch_df = batch_df.select(*PANEL, MONTH, *self.series).distinct()
        self.months.upsert(batch_name, batch_df)
        state = self.tails.read(matching=batch_df.select(*PANEL).distinct())
        is_incremental = F.coalesce(
            (F.col(MONTH) > F.col("newest")) & is_state_compatible, F.lit(False)
        )
        panel_flags = (
            batch_df.join(state, list(PANEL), "left")
            .groupBy(*PANEL)
            .agg(F.every(is_incremental).alias("follows_on"))
        )
        panel_flags = materialize(panel_flags)
        incremental_keys, recompute_keys = (
            panel_flags.where(F.col("follows_on") == flag).select(*PANEL)
            for flag in (True, False)
        )
        full_history = (
            batch_df.limit(0)
            if recompute_keys.isEmpty()
            else self.months.read(matching=recompute_keys)
        )
        return (
            state.join(incremental_keys, list(PANEL)),
            batch_df.join(incremental_keys, list(PANEL)),
            full_history,
        )


def live_return_alerts(panels: DataFrame, output_dir: str) -> LiveTable:
    """Build a live table of return outliers relative to each panel's history. Late data can add or retract alerts."""
    schema = f"panel_id bigint, {MONTH} date, return_1m double, history_count bigint, zscore double"
    alerts_table = StoredTable(
        panels.sparkSession,
        f"{output_dir}/return_alerts",
        schema,
        (*PANEL, MONTH),
        dated_by=MONTH,
    )
    history_store = _PanelHistoryStore(alerts_table, [PRICE], RETURN_SUMMARY_SCHEMA)

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        state, new_months, full_history = history_store.take_in(
            batch_name, batch_df, F.lit(True)
        )
        months = materialize(
            new_months.unionByName(full_history).join(
                state.drop("newest"), list(PANEL), "left"
            )
        )
        alerts_table.synchronise(
            batch_name, return_alerts(months, PANEL), scope=months.select(*PANEL, MONTH)
        )
        history_store.tails.upsert(batch_name, summarise_returns(months, PANEL))

    return LiveTable(alerts_table, panels, merge_batch)


def live_forecasts(panels: DataFrame, model: Model, output_dir: str) -> LiveTable:
    """Build a live table of three-month price forecasts from each panel's latest complete month, using a fixed model.

    Each panel's state holds its latest feature row and the lookback months needed to compute later features.
    """
    schema = f"panel_id bigint, {MONTH} date, target_date date, current_price double, predicted_price double"
    forecasts_table = StoredTable(
        panels.sparkSession, f"{output_dir}/newest_forecasts", schema, PANEL
    )
    state_columns = (*SERIES, *FEATURE_NAMES)
    state_ddl = f"recent array<struct<{MONTH} date, {double_columns_ddl(SERIES)}>>, last struct<{MONTH} date, {double_columns_ddl(state_columns)}>"
    history_store = _PanelHistoryStore(forecasts_table, SERIES, state_ddl)
    # A newly populated series makes earlier feature rows incomplete, which forces a full recompute.
    has_no_new_series = F.expr(
        " AND ".join(f"({name} IS NULL OR last.{name} IS NOT NULL)" for name in SERIES)
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*PANEL).orderBy(F.desc(MONTH))
    )

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        state, new_months, full_history = map(
            materialize, history_store.take_in(batch_name, batch_df, has_no_new_series)
        )
        recent_months = state.select(*PANEL, F.inline("recent")).unionByName(new_months)
        incremental_features = compute_incremental_features(
            recent_months, state.select(*PANEL, "last.*"), PANEL
        )
        features = incremental_features.unionByName(
            compute_feature_table(full_history, PANEL)
        )
        latest_features = materialize(
            features.withColumn("age", recency_rank).where("age = 1")
        )
        forecasts_table.synchronise(
            batch_name,
            forecast(model, latest_features),
            scope=batch_df.select(*PANEL).distinct(),
        )

        feature_state = latest_features.select(
            *PANEL, F.struct(MONTH, *state_columns).alias("last")
        )
        ranked_months = (
            recent_months.unionByName(full_history)
            .join(feature_state, list(PANEL))
            .withColumn("age", recency_rank)
        )
        lookback_by_panel = ranked_months.where(
            f"age <= {FEATURE_LOOKBACK_MONTHS} OR {MONTH} = last.{MONTH}"
        ).groupBy(*PANEL, "last")
        new_state = lookback_by_panel.agg(
            F.max(MONTH).alias("newest"),
            F.collect_list(F.struct(MONTH, *SERIES)).alias("recent"),
        )
        history_store.tails.synchronise(
            batch_name, new_state, scope=batch_df.select(*PANEL).distinct()
        )

    return LiveTable(forecasts_table, panels, merge_batch)


def quarantine_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table where ``live_file_months`` stores rejected files and lines."""
    schema = "file_id bigint, file_path string, line_no int, reason string, text string"
    return StoredTable(
        spark, f"{output_dir}/quarantined", schema, ("file_id", "line_no")
    )


def live_file_months(deliveries: DataFrame, output_dir: str) -> LiveTable:
    """Build a live table of monthly rows from each path's latest accepted CSV, fully replacing earlier versions."""
    spark = deliveries.sparkSession
    rejected_table = quarantine_table(spark, output_dir)
    delivery_schema = "file_path string, received_at timestamp_ntz, file_id bigint"
    latest_files_table = StoredTable(
        spark, f"{output_dir}/counted_files", delivery_schema, ["file_path"]
    )
    monthly_table = StoredTable(
        spark,
        f"{output_dir}/file_months",
        f"file_path string, {MONTH} date, file_id bigint, {double_columns_ddl(SERIES)}",
        ("file_path", MONTH),
        dated_by=MONTH,
    )

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        lines = materialize(panel_files.check_lines(batch_df))
        incoming_files = panel_files.counted_files(batch_df)
        candidate_files = incoming_files.unionByName(
            latest_files_table.read(matching=incoming_files.select("file_path"))
        )
        files_to_apply = panel_files.newest_deliveries(candidate_files).join(
            incoming_files.select("file_id"), "file_id", "left_semi"
        )
        run_concurrently(
            spark,
            [
                lambda: rejected_table.upsert(
                    batch_name, panel_files.quarantine(batch_df, lines)
                ),
                lambda: monthly_table.synchronise(
                    batch_name,
                    panel_files.file_months(lines, files_to_apply),
                    files_to_apply.select("file_path"),
                ),
                lambda: latest_files_table.upsert(batch_name, files_to_apply),
            ],
        )

    return LiveTable(
        monthly_table,
        panel_files.check_files(spread(deliveries, ["file_id"])),
        merge_batch,
    )
