"""Forecast evaluation against actual prices, and the related reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import (
    HORIZON,
    MONTH,
    PANEL,
    PRICE,
    TARGET_PRICE,
    TARGET_RETURN,
)
from pricehorizon.functions.arithmetic import apply_return, relative_change
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.functions.months import month_number, target_date
from pricehorizon.functions.statistics import has_variation
from pricehorizon.operators.correction import with_momentum_signal
from pricehorizon.operators.features import MOMENTUM, add_features
from pricehorizon.operators.versions import get_latest_versions

ORIGIN_KEYS = (*PANEL, MONTH)
FORECAST_KEYS = (*ORIGIN_KEYS, "model_name")


def get_latest_forecasts(log_df: DataFrame) -> DataFrame:
    """Return the latest version of each logged forecast, excluding forecasts whose latest version is a withdrawal."""
    return get_latest_versions(
        log_df, FORECAST_KEYS, "issued_at", ["predicted_return"]
    ).where(F.isnotnull("predicted_return"))


def compute_price_outcomes(panels_df: DataFrame) -> DataFrame:
    """Return ``current_price``, its momentum signal and the ``actual_price`` at ``target_date`` per panel and month.

    Outcomes are matched by calendar month, so panels with missing months are still scored correctly.
    """
    window = time_ordered_window(PANEL)
    candidate_prices = [
        F.when(
            F.lead(MONTH, offset).over(window) == F.col("target_date"),
            F.lead(PRICE, offset).over(window),
        )
        for offset in range(1, HORIZON + 1)
    ]
    prices_df = panels_df.select(*ORIGIN_KEYS, PRICE, target_date()).withColumn(
        "actual_price", F.coalesce(*candidate_prices)
    )
    return with_momentum_signal(add_features(prices_df, PANEL, MOMENTUM), PANEL).select(
        *ORIGIN_KEYS,
        "target_date",
        F.col(PRICE).alias("current_price"),
        "actual_price",
        "momentum_signal",
    )


def join_price_outcomes(forecasts_df: DataFrame, panels_df: DataFrame) -> DataFrame:
    """Join forecasts to their outcomes and add ``predicted_price``, dropping those whose origin month has no price."""
    return (
        forecasts_df.join(
            compute_price_outcomes(panels_df).where(F.isnotnull("current_price")),
            list(ORIGIN_KEYS),
        )
        .withColumn("actual_return", relative_change("actual_price", "current_price"))
        .withColumn(
            "predicted_price", apply_return("current_price", "predicted_return")
        )
    )


def get_scored_forecasts(forecasts_df: DataFrame, panels_df: DataFrame) -> DataFrame:
    """Return the rows of ``join_price_outcomes`` whose actual return is known."""
    return join_price_outcomes(forecasts_df, panels_df).where(
        F.isnotnull("actual_return")
    )


def with_outcome_columns(features_df: DataFrame) -> DataFrame:
    """Add the price, targets and target month under the column names used in reports."""
    return features_df.withColumns(
        {
            "target_date": target_date(),
            "current_price": F.col(PRICE),
            "actual_price": F.col(TARGET_PRICE),
            "actual_return": F.col(TARGET_RETURN),
        }
    )


def select_scoring_columns(
    features_df: DataFrame, keys: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Select the columns needed to correct and score a forecast, plus ``extra_cols``."""
    return with_momentum_signal(with_outcome_columns(features_df), keys).select(
        *keys,
        MONTH,
        "target_date",
        "current_price",
        "actual_price",
        "actual_return",
        "momentum_signal",
        *extra_cols,
    )


def with_price_errors(forecasts_df: DataFrame) -> DataFrame:
    """Add ``price_error``, positive for a forecast that was too high, and the signed ``error_fraction``."""
    error = F.col("predicted_price") - F.col("actual_price")
    return forecasts_df.withColumns(
        {"price_error": error, "error_fraction": F.try_divide(error, "actual_price")}
    )


def root_mean_square(error: Column) -> Column:
    """Return the RMSE aggregate expression for ``error``."""
    return F.sqrt(F.avg(error * error))


def compute_accuracy_metrics(
    scored_df: DataFrame, keys: Sequence[str], prediction_col: str = "predicted_return"
) -> DataFrame:
    """Compute RMSE, MAE and R2 of the returns, and RMSE and MAE of the prices, for each group."""
    error = F.col(prediction_col) - F.col("actual_return")
    price_error = apply_return("current_price", prediction_col) - F.col("actual_price")
    r_squared = 1 - F.try_divide(F.avg(error * error), F.var_pop("actual_return"))
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("forecast_count"),
        root_mean_square(error).alias("rmse_return"),
        F.avg(F.abs(error)).alias("mae_return"),
        F.when(has_variation("actual_return"), r_squared).alias("r2_return"),
        root_mean_square(price_error).alias("rmse_price"),
        F.avg(F.abs(price_error)).alias("mae_price"),
    )


def compute_return_error_metrics(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the bias, MAE and RMSE of the predicted returns for each group."""
    error = F.col("predicted_return") - F.col("actual_return")
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("forecast_count"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mae_return"),
        root_mean_square(error).alias("rmse_return"),
    )


def rank_models(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each group's models by ``skill``: the relative reduction in price RMSE versus the no-change baseline."""
    actual_price = F.col("actual_price")
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("skill", 9).desc_nulls_last(), "model_name"
    )
    return (
        scored_df.groupBy(*keys, "model_name")
        .agg(
            F.count("*").alias("forecast_count"),
            root_mean_square(F.col("predicted_price") - actual_price).alias(
                "rmse_price"
            ),
            root_mean_square(F.col("current_price") - actual_price).alias(
                "no_change_rmse"
            ),
        )
        .withColumn("skill", 1 - F.try_divide("rmse_price", "no_change_rmse"))
        .withColumn("model_rank", F.row_number().over(rank_window))
    )


def pivot_by_model(
    forecasts_df: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    value_col: str,
    suffix: str,
) -> DataFrame:
    """Pivot ``value_col`` into ``<model>_<suffix>`` columns, with one row per key forecast by any of ``models``."""
    model_name = F.col("model_name")
    pivot_cols = [
        F.max(F.when(model_name == model, F.col(value_col))).alias(f"{model}_{suffix}")
        for model in models
    ]
    return forecasts_df.where(model_name.isin(*models)).groupBy(*keys).agg(*pivot_cols)


def compare_model_forecasts(
    forecasts_df: DataFrame, panels_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return each model's price forecast per panel and month, alongside the current and actual prices.

    The two prices are joined separately, since a panel may have the target month but not the origin month.
    """
    returns_df = pivot_by_model(
        forecasts_df, ORIGIN_KEYS, models, "predicted_return", "return"
    )
    current_df = panels_df.select(*ORIGIN_KEYS, F.col(PRICE).alias("current_price"))
    actual_df = panels_df.select(
        *PANEL,
        F.add_months(MONTH, -HORIZON).alias(MONTH),
        F.col(PRICE).alias("actual_price"),
    )
    price_cols = [
        apply_return("current_price", f"{model}_return").alias(f"{model}_price")
        for model in models
    ]
    return (
        returns_df.join(current_df, list(ORIGIN_KEYS), "left")
        .join(actual_df, list(ORIGIN_KEYS), "left")
        .select(
            *ORIGIN_KEYS, target_date(), "current_price", "actual_price", *price_cols
        )
    )


def extend_forecasts(
    forecasts_df: DataFrame,
    last_months_df: DataFrame,
    keys: Sequence[str],
    months: int = 12,
) -> DataFrame:
    """Extrapolate the forecasts made in each panel's last three months to a path of ``months`` prices.

    Each later price is the price three months earlier, compounded by the latest predicted return.
    ``last_months_df`` provides each panel's ``last_month``. Panels missing any of the three forecasts are dropped.
    """
    panel_window = Window.partitionBy(*keys)
    lead_time = month_number("target_date") - month_number("last_month")
    recent_df = (
        forecasts_df.join(last_months_df, list(keys))
        .withColumn("lead_time", lead_time)
        .where("lead_time > 0")
        .withColumns(
            {
                "forecasts": F.count("*").over(panel_window),
                "last_price": F.max_by("current_price", MONTH).over(panel_window),
                "held_return": F.max_by("predicted_return", MONTH).over(panel_window),
            }
        )
        .where((F.col("forecasts") == HORIZON) & (F.col("lead_time") <= months))
    )
    compounding_periods = (F.col("months_ahead") - F.col("lead_time")) / HORIZON
    return recent_df.withColumn(
        "months_ahead",
        F.explode(F.sequence("lead_time", F.lit(months), F.lit(HORIZON))),
    ).select(
        *keys,
        "months_ahead",
        F.add_months("last_month", F.col("months_ahead")).alias("target_date"),
        "last_price",
        "held_return",
        (
            F.col("predicted_price")
            * F.pow(1 + F.col("held_return"), compounding_periods)
        ).alias("price_forecast"),
    )
