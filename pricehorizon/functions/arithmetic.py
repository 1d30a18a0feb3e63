"""Arithmetic helpers that represent all missing or undefined values as null."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rewrite_columns(
    df: DataFrame, columns: Collection[str], template: str
) -> DataFrame:
    """Replace each of ``columns`` with the SQL expression ``template``, where ``{0}`` is the column placeholder.

    On wide tables this builds the plan several times faster than creating a Column object for each column.
    """
    aliased_template = template + " AS {0}"
    return df.selectExpr(
        *[
            (aliased_template if name in columns else "{0}").format(f"`{name}`")
            for name in df.columns
        ]
    )


def nullify_non_finite(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns`` (default: all double columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return rewrite_columns(df, columns, "if(abs({0}) < double('Infinity'), {0}, NULL)")


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if ``base`` is zero."""
    return F.try_divide(value, base) - 1


def apply_return(price_col: str, return_col: str) -> Column:
    """Compute the price implied by a current price and a return."""
    return F.col(price_col) * (1 + F.col(return_col))
