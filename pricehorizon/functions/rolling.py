"""Apply custom functions over rolling windows.

A frame is an array of a series' trailing values, oldest first, ending at the current row. A frame function
takes that array as a Column and returns a Column, so Spark evaluates it entirely in the JVM.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from pricehorizon.functions.statistics import sorted_quantile

FrameFunction = Callable[[Column], Column]


def rolling_frame(value: Column, window: WindowSpec, rows: int) -> Column:
    """Collect the non-null values of the last ``rows`` rows into an array. A complete frame has ``rows`` elements."""
    if rows < 1:
        raise ValueError("A rolling window needs at least one row.")
    return F.collect_list(value).over(window.rowsBetween(1 - rows, Window.currentRow))


def if_complete(frame: Column, rows: int, function: FrameFunction) -> Column:
    """Apply ``function`` if the frame has exactly ``rows`` values; otherwise return null."""
    return F.when(F.size(frame) == rows, function(F.when(F.size(frame) == rows, frame)))


def rolling_apply(
    value: Column, window: WindowSpec, rows: int, function: FrameFunction
) -> Column:
    """Apply ``function`` to the last ``rows`` values, or return null if any is missing. Usable as an indicator."""
    return if_complete(rolling_frame(value, window, rows), rows, function)


def from_numpy(function: Callable[[np.ndarray], float]) -> FrameFunction:
    """Wrap a NumPy function as a frame function. The UDF runs in Python workers, so prefer Spark's array functions."""

    def apply_to_batch(frames: pd.Series) -> pd.Series:
        return frames.map(function, na_action="ignore").astype(float)

    return lambda frame: F.pandas_udf(apply_to_batch, "double")(frame)


def last_value_rank(frame: Column) -> Column:
    """Return the rank of the last value, divided by the frame size. Ties get their average rank."""
    last_value = F.element_at(frame, -1)
    sign_sum = F.aggregate(
        frame, F.lit(0.0), lambda acc, value: acc + F.signum(last_value - value)
    )
    return (sign_sum + F.size(frame) + 1) / (2 * F.size(frame))


def median(frame: Column) -> Column:
    """Return the median, averaging the two middle values if the frame size is even."""
    return F.transform(
        F.array(F.sort_array(frame)),
        lambda sorted_values: sorted_quantile(sorted_values, 0.5),
    )[0]


def median_deviation(frame: Column) -> Column:
    """Return the median absolute deviation (MAD), a measure of spread that is robust to outliers."""
    centers = F.array_repeat(median(frame), F.size(frame))
    return median(
        F.zip_with(frame, centers, lambda value, center: F.abs(value - center))
    )


def max_drawdown(frame: Column) -> Column:
    """Return the largest relative peak-to-trough decline, or null if any value is zero or negative."""

    def update_drawdown(acc: Column, value: Column) -> Column:
        peak = F.greatest(acc["peak"], value)
        return F.struct(
            peak.alias("peak"),
            F.greatest(acc["fall"], 1 - F.try_divide(value, peak)).alias("fall"),
        )

    initial_state = F.struct(F.lit(0.0).alias("peak"), F.lit(0.0).alias("fall"))
    return F.when(
        F.array_min(frame) > 0,
        F.aggregate(frame, initial_state, update_drawdown)["fall"],
    )
