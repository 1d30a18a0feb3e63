"""Aggregate statistics that safely handle short series, constant series and nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_spread(low: Column, high: Column, min_span: float = 0.0) -> Column:
    """Check whether the range ``high - low`` is at least ``min_span``, or positive if ``min_span`` is zero."""
    return high - low >= min_span if min_span else high > low


def has_variation(value: Column | str, min_span: float = 0.0) -> Column:
    """Check whether a group's values are non-constant.

    The standard deviation is unreliable here: merging partial aggregates leaves floating-point noise instead of zero.
    """
    return has_spread(F.min(value), F.max(value), min_span)


def sample_deviation(value: Column | str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for a constant series."""
    return F.when(
        F.count(value) >= 2,
        F.when(has_variation(value), F.stddev_samp(value)).otherwise(0.0),
    )


def sample_skewness(value: Column | str) -> Column:
    """Return the bias-corrected skewness: null for fewer than three values, 0 for a constant series."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(has_variation(value), corrected).otherwise(0.0))


def sample_kurtosis(value: Column | str) -> Column:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, 0 for a constant series."""
    n = F.count(value).cast("double")
    corrected = ((n + 1) * F.kurtosis(value) + 6) * F.try_divide(
        n - 1, (n - 2) * (n - 3)
    )
    return F.when(n >= 4, F.when(has_variation(value), corrected).otherwise(0.0))


def sorted_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if the array is empty."""
    position = quantile * (F.size(sorted_values) - 1)
    lower, upper = (
        F.get(sorted_values, index.cast("int"))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))


def pair_statistics(x: str, y: str, min_span: float = 0.0) -> list[Column]:
    """Return ``pair_count`` and the Pearson ``correlation`` over rows where both columns are non-null.

    The correlation is null if either column is constant, where the built-in ``corr`` would raise.
    """
    paired_x = F.when(F.isnotnull(y), F.col(x))
    paired_y = F.when(F.isnotnull(x), F.col(y))
    pearson = F.try_divide(
        F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    )
    return [
        F.count(paired_x).alias("pair_count"),
        F.when(
            has_variation(paired_x, min_span) & has_variation(paired_y, min_span),
            pearson,
        ).alias("correlation"),
    ]


def correlation_strength(correlation_col: str = "correlation") -> Column:
    """Return the absolute correlation, rounded to nine decimals so floating-point noise cannot affect rankings."""
    return F.round(F.abs(correlation_col), 9)
