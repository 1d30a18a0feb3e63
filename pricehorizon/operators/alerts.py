"""Alerts for returns that are outliers relative to prior returns.

For incremental processing, the input may contain only a panel's latest months. Those rows carry a summary
of all earlier months in the ``RETURN_SUMMARY_SCHEMA`` columns, which are null when the full history is given.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, PRICE
from pricehorizon.functions.arithmetic import nullify_non_finite, relative_change
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.operators.profile import RETURN_COLUMN

RETURN_SUMMARY_SCHEMA = "last_price double, history_count bigint, mean double, squares double, lowest double, highest double"


def return_alerts(
    monthly_df: DataFrame,
    keys: Sequence[str],
    threshold: float = 3.0,
    min_history: int = 12,
) -> DataFrame:
    """Find months whose return is more than ``threshold`` standard deviations from the mean of prior returns."""
    stddev = F.sqrt(F.try_divide("squares", F.col("history_count") - 1))
    zscore = F.when(
        F.col("highest") > F.col("lowest"),
        F.try_divide(F.col(RETURN_COLUMN) - F.col("mean"), stddev),
    )
    scored_df = _with_running_stats(monthly_df, keys, last_row=-1).withColumn(
        "zscore", zscore
    )
    alerts_df = scored_df.where(
        (F.col("history_count") >= min_history) & (F.abs("zscore") > threshold)
    )
    return alerts_df.select(*keys, MONTH, RETURN_COLUMN, "history_count", "zscore")


def summarise_returns(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each panel's latest month (``newest``) and its summary statistics up to and including that month."""
    stats_df = _with_running_stats(monthly_df, keys, last_row=0).withColumn(
        "next", F.lead(MONTH).over(time_ordered_window(keys))
    )
    latest_df = stats_df.where(F.isnull("next")).drop(
        "next", "last_price", RETURN_COLUMN
    )
    return latest_df.withColumnsRenamed({MONTH: "newest", PRICE: "last_price"})


def _with_running_stats(
    monthly_df: DataFrame, keys: Sequence[str], last_row: int
) -> DataFrame:
    """Add monthly returns and merge the prior summary with running statistics up to row offset ``last_row``."""
    window = time_ordered_window(keys)
    previous_price = F.when(
        F.row_number().over(window) == 1, F.col("last_price")
    ).otherwise(F.lag(PRICE).over(window))
    returns_df = nullify_non_finite(
        monthly_df.withColumn(RETURN_COLUMN, relative_change(PRICE, previous_price)),
        [RETURN_COLUMN],
    )

    def accumulate(aggregate: Column) -> Column:
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, last_row))

    old_count = F.zeroifnull("history_count")
    old_mean = F.zeroifnull("mean")
    new_count = accumulate(F.count(RETURN_COLUMN))
    mean_delta = F.zeroifnull(accumulate(F.avg(RETURN_COLUMN)) - old_mean)
    new_weight = F.zeroifnull(F.try_divide(new_count, old_count + new_count))
    new_sum_squares = F.zeroifnull(new_count * accumulate(F.var_pop(RETURN_COLUMN)))
    return returns_df.withColumns(
        {
            "history_count": old_count + new_count,
            "mean": old_mean + new_weight * mean_delta,
            "squares": F.zeroifnull("squares")
            + new_sum_squares
            + old_count * new_weight * mean_delta**2,
            "lowest": F.least("lowest", accumulate(F.min(RETURN_COLUMN))),
            "highest": F.greatest("highest", accumulate(F.max(RETURN_COLUMN))),
        }
    )
