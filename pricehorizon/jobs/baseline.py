"""Baseline random forest jobs: forecast, validation, one-year backtest and twelve-month outlook."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehorizon.columns import HORIZON, MONTH
from pricehorizon.jobs.features import read_features
from pricehorizon.models.learner import Learner, fit_if_possible, forecast
from pricehorizon.models.trees import Forest
from pricehorizon.operators.scoring import extend_forecasts, with_price_errors
from pricehorizon.operators.splits import Period, Split, shift_month
from pricehorizon.sources.csv_folders import write_csv

_PREDICTION_COLUMNS = ("predicted_return", "predicted_price")


def _forecast_unlabelled_rows(features_df: DataFrame, learner: Learner) -> DataFrame:
    split = Split.of(features_df)
    return forecast(fit_if_possible(learner, split.known), split.future)


def run_baseline_forecast(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    key: str = "panel_id",
    learner: Learner = Forest(),
) -> DataFrame:
    """Fit the random forest on all labelled months and forecast the unlabelled ones.

    Writes and returns ``baseline_forecast`` (CSV).
    """
    forecasts = _forecast_unlabelled_rows(
        read_features(spark, features_path, key), learner
    )
    report = forecasts.select(
        key, MONTH, "target_date", "current_price", *_PREDICTION_COLUMNS
    )
    return write_csv(report, output_dir, "baseline_forecast")


def run_validation(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    key: str = "panel_id",
    learner: Learner = Forest(),
) -> DataFrame:
    """Fit the random forest on the training months and report its price error for each holdout month.

    Writes and returns ``validation`` (CSV).
    """
    split = Split.of(read_features(spark, features_path, key))
    forecasts = forecast(fit_if_possible(learner, split.train), split.test.rows)
    report = forecasts.select(
        key, MONTH, "target_date", "current_price", "actual_price", *_PREDICTION_COLUMNS
    )
    return write_csv(with_price_errors(report), output_dir, "validation")


def run_year_backtest(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    year: int,
    key: str = "panel_id",
    learner: Learner = Forest(),
) -> DataFrame:
    """Forecast one calendar year's prices with a random forest trained only on earlier outcomes.

    Writes and returns ``backtest`` (CSV), dated by target month.
    """
    labelled = Period.of(read_features(spark, features_path, key))
    first_origin = shift_month(datetime.date(year, 1, 1), -HORIZON)
    model = fit_if_possible(learner, labelled.up_to(shift_month(first_origin, -1)))
    forecasts = forecast(
        model,
        labelled.rows.where(
            F.col(MONTH).between(first_origin, shift_month(first_origin, 11))
        ),
    )
    report = forecasts.select(
        key, "target_date", MONTH, "current_price", "actual_price", *_PREDICTION_COLUMNS
    )
    return write_csv(report, output_dir, "backtest", date="target_date")


def run_outlook(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    key: str = "panel_id",
    learner: Learner = Forest(),
) -> DataFrame:
    """Extrapolate each panel's last three random forest forecasts to a twelve-month price path.

    Writes and returns ``outlook`` (CSV), dated by target month.
    """
    features_df = read_features(spark, features_path, key)
    last_months = features_df.groupBy(key).agg(F.max(MONTH).alias("last_month"))
    outlook_df = extend_forecasts(
        _forecast_unlabelled_rows(features_df, learner), last_months, [key]
    )
    return write_csv(outlook_df, output_dir, "outlook", date="target_date")
