"""Score streaming forecasts against actual prices that arrive months later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehorizon.columns import HORIZON, MONTH, PRICE, double_columns_ddl
from pricehorizon.functions.months import target_date
from pricehorizon.operators.scoring import (
    FORECAST_KEYS,
    ORIGIN_KEYS,
    compute_return_error_metrics,
    get_scored_forecasts,
)
from pricehorizon.operators.versions import get_latest_versions
from pricehorizon.runtime import materialize, run_concurrently
from pricehorizon.sources.stored_table import StoredTable
from pricehorizon.sources.tables import SCHEMAS
from pricehorizon.streaming.live_table import LiveTable


def live_accuracy(log: DataFrame, panels: DataFrame, output_dir: str) -> LiveTable:
    """Build a live table of return error metrics per model and target month, across all panels.

    A stream-stream join cannot retract a reissued or withdrawn forecast. Both sides are stored
    instead, and each micro-batch rescores the affected target months.
    """
    spark = log.sparkSession
    accuracy_key = ("model_name", "target_date")
    metrics_ddl = f"forecast_count bigint, {double_columns_ddl(['mean_error', 'mae_return', 'rmse_return'])}"
    forecasts_table = StoredTable(
        spark,
        f"{output_dir}/current_forecasts",
        SCHEMAS["forecast_log"],
        FORECAST_KEYS,
        version="issued_at",
        dated_by=MONTH,
    )
    prices_table = StoredTable(
        spark,
        f"{output_dir}/prices",
        f"panel_id bigint, {MONTH} date, {PRICE} double",
        ORIGIN_KEYS,
        dated_by=MONTH,
    )
    accuracy_table = StoredTable(
        spark,
        f"{output_dir}/monthly_accuracy",
        f"model_name string, target_date date, {metrics_ddl}",
        accuracy_key,
    )

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        is_price = F.isnull("model_name")
        latest_forecasts = get_latest_versions(
            batch_df.where(~is_price),
            FORECAST_KEYS,
            "issued_at",
            ["predicted_return", "issued_at"],
        )
        # A price is both the base for its own month's forecasts and the actual for an earlier month's.
        affected_dates = F.array(target_date(), F.when(is_price, F.col(MONTH)))
        target_months, _, _ = run_concurrently(
            spark,
            [
                lambda: materialize(
                    batch_df.select(F.explode(affected_dates).alias("target_date"))
                    .dropna()
                    .distinct()
                ),
                lambda: forecasts_table.upsert(batch_name, latest_forecasts),
                lambda: prices_table.upsert(
                    batch_name,
                    batch_df.where(is_price).dropDuplicates(list(ORIGIN_KEYS)),
                ),
            ],
        )
        # Small enough to broadcast: at most one origin row and one target row per calendar month.
        origin_months = F.broadcast(
            target_months.select(F.add_months("target_date", -HORIZON).alias(MONTH))
        )
        price_months = F.broadcast(origin_months.union(target_months))
        active_forecasts = forecasts_table.read(matching=origin_months).where(
            F.isnotnull("predicted_return")
        )
        scored_forecasts = get_scored_forecasts(
            active_forecasts, prices_table.read(matching=price_months)
        )
        accuracy_table.synchronise(
            batch_name,
            compute_return_error_metrics(scored_forecasts, accuracy_key),
            scope=target_months,
        )

    return LiveTable(
        accuracy_table,
        log.unionByName(panels.select(*ORIGIN_KEYS, PRICE), allowMissingColumns=True),
        merge_batch,
    )
