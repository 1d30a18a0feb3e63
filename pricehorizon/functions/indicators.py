"""Technical indicators over an ordered window. Offsets and window sizes are measured in rows.

Rolling windows end at the current row. A rolling indicator is null unless its window is full and has no nulls.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH
from pricehorizon.functions.arithmetic import relative_change
from pricehorizon.functions.statistics import has_spread


def time_ordered_window(keys: Sequence[str], time_col: str = MONTH) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by time. Assumes the time grain keeps partitions small."""
    return Window.partitionBy(*keys).orderBy(time_col)


def _trailing_window(window: WindowSpec, rows: int) -> WindowSpec:
    return window.rowsBetween(1 - rows, Window.currentRow)


def _if_complete(value: Column, frame: WindowSpec, rows: int, result: Column) -> Column:
    return F.when(F.count(value).over(frame) == rows, result)


def future_value(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the value ``rows`` rows ahead."""
    return F.lead(value, rows).over(window)


def future_growth(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the relative change over the next ``rows`` rows."""
    return relative_change(future_value(value, window, rows), value)


def difference(value: Column, window: WindowSpec, rows: int = 1) -> Column:
    """Return the current value minus the value ``rows`` rows earlier."""
    return value - F.lag(value, rows).over(window)


def growth(value: Column, window: WindowSpec, rows: int = 1) -> Column:
    """Return the relative change over the last ``rows`` rows."""
    return relative_change(value, F.lag(value, rows).over(window))


def rolling_mean(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the simple moving average."""
    frame = _trailing_window(window, rows)
    return _if_complete(value, frame, rows, F.avg(value).over(frame))


def rolling_deviation(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the rolling sample standard deviation (volatility, when applied to returns)."""
    frame = _trailing_window(window, rows)
    return _if_complete(value, frame, rows, F.stddev_samp(value).over(frame))


def rolling_skewness(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the rolling bias-corrected skewness, or 0 if all values in the window are equal."""
    frame = _trailing_window(window, rows)
    corrected = F.skewness(value).over(frame) * (
        math.sqrt(rows * (rows - 1)) / (rows - 2)
    )
    is_nonconstant = has_spread(F.min(value).over(frame), F.max(value).over(frame))
    return _if_complete(
        value, frame, rows, F.when(is_nonconstant, corrected).otherwise(0.0)
    )


def zscore(value: Column, frame: WindowSpec, min_span: float = 0.0) -> Column:
    """Return the z-score within the frame using the sample standard deviation, or null if the frame is constant."""
    is_nonconstant = has_spread(
        F.min(value).over(frame), F.max(value).over(frame), min_span
    )
    return F.when(
        is_nonconstant,
        F.try_divide(
            value - F.avg(value).over(frame), F.stddev_samp(value).over(frame)
        ),
    )


def rolling_zscore(
    value: Column, window: WindowSpec, rows: int, min_span: float = 0.0
) -> Column:
    """Return the z-score relative to the last ``rows`` values."""
    frame = _trailing_window(window, rows)
    return _if_complete(value, frame, rows, zscore(value, frame, min_span))


def mean_ratio(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the ratio of the value to its moving average. A ratio above 1 indicates an uptrend."""
    return F.try_divide(value, rolling_mean(value, window, rows))


def mean_convergence(
    value: Column, window: WindowSpec, short: int, long: int
) -> Column:
    """Return the short moving average minus the long one, as a fraction of the long one."""
    return relative_change(
        rolling_mean(value, window, short), rolling_mean(value, window, long)
    )


def relative_strength(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the relative strength index (RSI) from unsmoothed gains and losses, or null if there are no losses."""
    frame = _trailing_window(window, rows)
    change = difference(value, window)
    gain = F.sum(F.greatest(change, F.lit(0.0))).over(frame)
    loss = F.sum(F.greatest(-change, F.lit(0.0))).over(frame)
    return _if_complete(change, frame, rows, 100 - 100 / (1 + F.try_divide(gain, loss)))


def percentile_rank(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the value's rank among the last ``rows`` values, divided by ``rows``. Ties get their average rank."""
    sign_sum = sum(F.signum(difference(value, window, lag)) for lag in range(1, rows))
    return (sign_sum + (rows + 1)) / (2 * rows)


def distance_from_high(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the relative distance from the rolling maximum."""
    frame = _trailing_window(window, rows)
    return _if_complete(
        value, frame, rows, relative_change(value, F.max(value).over(frame))
    )


def distance_from_low(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the relative distance from the rolling minimum."""
    frame = _trailing_window(window, rows)
    return _if_complete(
        value, frame, rows, relative_change(value, F.min(value).over(frame))
    )
