"""Monthly resampling, insertion of missing months and gap filling.

After resampling a key has one row per month, so its window partition is bounded by the number of
months, regardless of its raw row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH
from pricehorizon.functions.arithmetic import rewrite_columns
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.functions.months import month_number, truncate_to_month


def compute_monthly_means(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return ``row_count``, the non-null ``value_count`` and ``mean_value`` for each key and month that has rows."""
    return df.groupBy(*keys, truncate_to_month(time_col).alias(MONTH)).agg(
        F.count("*").alias("row_count"),
        F.count(value_col).alias("value_count"),
        F.avg(value_col).alias("mean_value"),
    )


def add_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], blank: Sequence[str] = ()
) -> DataFrame:
    """Insert the months missing between each key's first and last month, flagged with ``is_added``.

    Each inserted row copies the preceding row, with the ``blank`` columns set to null.
    """
    month_index = month_number(MONTH)
    gap_length = F.coalesce(
        F.lead(month_index).over(time_ordered_window(keys)) - month_index - 1, F.lit(0)
    )
    month_offset = F.col("_step")
    expanded_df = (
        monthly_df.withColumn("_missing", gap_length)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_missing")))
        .withColumns(
            {MONTH: F.add_months(MONTH, month_offset), "is_added": month_offset > 0}
        )
    )
    return rewrite_columns(expanded_df, blank, "if(is_added, NULL, {0})").drop(
        "_missing", "_step"
    )


def forward_fill(
    monthly_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the key's last non-null value. Leading nulls are left unfilled."""
    window_sql = f"PARTITION BY {', '.join(f'`{key}`' for key in keys)} ORDER BY {MONTH} ROWS UNBOUNDED PRECEDING"
    return rewrite_columns(
        monthly_df, columns, f"last({{0}}) IGNORE NULLS OVER ({window_sql})"
    )


def compare_consecutive_months(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return each month's ``mean_value`` with the prior calendar month's as ``previous_mean``, where both exist."""
    window = time_ordered_window(keys)
    is_consecutive = F.lag(MONTH).over(window) == F.add_months(MONTH, -1)
    return (
        compute_monthly_means(
            df.where(F.isnotnull(value_col)), keys, time_col, value_col
        )
        .withColumn(
            "previous_mean", F.when(is_consecutive, F.lag("mean_value").over(window))
        )
        .where(F.isnotnull("previous_mean"))
        .select(*keys, MONTH, "mean_value", "previous_mean")
    )
