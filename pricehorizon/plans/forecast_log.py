"""Queries that score, correct and blend the forecasts in the forecast log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehorizon.columns import PANEL
from pricehorizon.models.stacking import blends_table, ridge_blends
from pricehorizon.operators import correction, scoring
from pricehorizon.operators.scoring import FORECAST_KEYS, ORIGIN_KEYS
from pricehorizon.sources.tables import read_table


def _load_forecasts_and_panels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    forecast_log_df = read_table(spark, data_dir, "forecast_log")
    panels_df = read_table(spark, data_dir, "raw_panels")
    return scoring.get_latest_forecasts(forecast_log_df), panels_df


def _load_priced_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.join_price_outcomes(*_load_forecasts_and_panels(spark, data_dir))


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.get_scored_forecasts(*_load_forecasts_and_panels(spark, data_dir))


def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest version of each forecast with the actual price and report the error."""
    with_actuals_df = _load_priced_forecasts(spark, data_dir).where(
        F.isnotnull("actual_price")
    )
    return scoring.with_price_errors(
        with_actuals_df.select(
            *FORECAST_KEYS,
            "target_date",
            "current_price",
            "actual_price",
            "predicted_price"
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE, MAE and R2 on returns and RMSE and MAE on prices, across all panels."""
    return scoring.compute_accuracy_metrics(
        _load_scored_forecasts(spark, data_dir), ["model_name"]
    )


def model_ranking_per_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models within each panel by skill score against a no-change baseline."""
    return scoring.rank_models(_load_scored_forecasts(spark, data_dir), PANEL)


def forecasts_side_by_side(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("trend", "demand", "carry", "trial"),
) -> DataFrame:
    """Pivot the price forecasts to one column per model, alongside the current and actual prices."""
    return scoring.compare_model_forecasts(
        *_load_forecasts_and_panels(spark, data_dir), models
    )


def momentum_corrected_forecasts(
    spark: SparkSession, data_dir: str, weight: float = correction.DEFAULT_WEIGHT
) -> DataFrame:
    """Adjust each forecast for recent price acceleration to reduce lag at turning points."""
    return correction.correct(_load_priced_forecasts(spark, data_dir), weight).select(
        *FORECAST_KEYS,
        "current_price",
        "momentum_signal",
        "correction",
        "corrected_return",
        "corrected_price"
    )


def correction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the momentum corrections by panel and model."""
    return correction.summarise_corrections(
        momentum_corrected_forecasts(spark, data_dir), [*PANEL, "model_name"]
    )


def correction_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search seventeen correction weights per model and flag the one with the lowest validation error."""
    return correction.search_weights(
        _load_scored_forecasts(spark, data_dir), ["model_name"]
    )


def ridge_blend_weights(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("trend", "demand", "carry"),
) -> DataFrame:
    """Fit ridge weights that blend the models' forecasts, scoring four penalties by leave-one-out error."""
    predictions_df = scoring.pivot_by_model(
        _load_scored_forecasts(spark, data_dir),
        [*ORIGIN_KEYS, "actual_return"],
        models,
        "predicted_return",
        "return",
    )
    return blends_table(
        spark, ridge_blends(predictions_df, models, "actual_return"), models
    )
