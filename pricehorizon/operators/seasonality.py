"""Classical additive decomposition into trend, seasonal and residual components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, PRICE
from pricehorizon.functions.indicators import time_ordered_window


def decompose(
    panels_df: DataFrame, keys: Sequence[str], value_col: str = PRICE, period: int = 12
) -> DataFrame:
    """Decompose the non-null values of a series, dropping panels with fewer than two full periods.

    The trend is a centred moving average over one period. For an even period it is the mean of
    two averages offset by one row, which gives the two outermost rows half weight.
    """
    window = time_ordered_window(keys)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outer_offset = period // 2
    inner_offset = (period - 1) // 2
    left_avg, right_avg = (
        F.avg(value_col).over(window.rowsBetween(*frame))
        for frame in ((-outer_offset, inner_offset), (-inner_offset, outer_offset))
    )
    row_index = F.col("number")
    trend_df = (
        panels_df.select(*keys, MONTH, value_col)
        .where(F.isnotnull(value_col))
        .withColumns(
            {
                "number": F.row_number().over(window) - 1,
                "size": F.count("*").over(full_window),
                "trend": (left_avg + right_avg) / 2,
            }
        )
        .where(F.col("size") >= 2 * period)
        .withColumn(
            "trend",
            F.when(
                (row_index >= outer_offset)
                & (row_index < F.col("size") - outer_offset),
                F.col("trend"),
            ),
        )
    )
    detrended = F.col(value_col) - F.col("trend")
    phase_mean = F.avg(detrended).over(Window.partitionBy(*keys, row_index % period))
    mean_of_phases = F.avg(F.when(row_index < period, F.col("phase_mean"))).over(
        Window.partitionBy(*keys)
    )
    return (
        trend_df.withColumn("phase_mean", phase_mean)
        .withColumn("seasonal", F.col("phase_mean") - mean_of_phases)
        .select(
            *keys,
            MONTH,
            value_col,
            "trend",
            "seasonal",
            (detrended - F.col("seasonal")).alias("residual")
        )
    )
