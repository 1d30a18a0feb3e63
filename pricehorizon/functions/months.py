"""Calendar-month expressions that are independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricehorizon.columns import HORIZON, MONTH


def truncate_to_month(time_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(time_col), "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_range(start_col: str, end_col: str) -> Column:
    """Return the array of months from ``start_col`` to ``end_col``, inclusive. The end must not precede the start."""
    offsets = F.sequence(F.lit(0), month_number(end_col) - month_number(start_col))
    return F.transform(offsets, lambda offset: F.add_months(start_col, offset))


def target_date(horizon: int = HORIZON) -> Column:
    """Return the forecast target month, ``horizon`` months after the row's month."""
    return F.add_months(MONTH, horizon).alias("target_date")


def month_angle(date_col: Column | str) -> Column:
    """Return the month as an angle for cyclical encoding, so that December is adjacent to January."""
    return 2 * math.pi * F.month(date_col) / 12
