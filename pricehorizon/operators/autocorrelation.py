"""Autocorrelation (ACF) and partial autocorrelation (PACF) of a series' monthly first differences."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, NOISE_TOLERANCE, PRICE
from pricehorizon.functions.indicators import difference, time_ordered_window
from pricehorizon.functions.statistics import has_spread

MAX_LAG = 40
NORMAL_95 = 1.96


def autocorrelation(
    panels_df: DataFrame,
    keys: Sequence[str],
    value_col: str = PRICE,
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Compute the ACF of a series' first differences at each lag, with Bartlett's 95% confidence ``band``."""
    window = time_ordered_window(keys)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = panels_df.select(
        *keys, MONTH, difference(F.col(value_col), window).alias("change")
    ).dropna(subset="change")
    centered_df = changes_df.withColumns(
        {
            "centred": F.col("change") - F.avg("change").over(full_window),
            "moves": has_spread(
                F.min("change").over(full_window),
                F.max("change").over(full_window),
                NOISE_TOLERANCE,
            ),
        }
    ).where("moves")
    lag_products_df = (
        centered_df.withColumn(
            "past",
            F.array(
                *[F.lag("centred", lag).over(window) for lag in range(max_lag + 1)]
            ),
        )
        .select(*keys, "centred", F.posexplode("past").alias("lag_months", "earlier"))
        .groupBy(*keys, "lag_months")
        .agg(
            F.count("*").alias("change_count"),
            F.sum(F.col("centred") * F.col("earlier")).alias("product"),
        )
        .where("lag_months < change_count")
    )
    lag_window = time_ordered_window(keys, "lag_months")
    is_positive_lag = F.col("lag_months") > 0
    preceding_lags_window = lag_window.rowsBetween(Window.unboundedPreceding, -1)
    sum_squares = F.sum(F.when(is_positive_lag, F.col("acf") ** 2).otherwise(0.0)).over(
        preceding_lags_window
    )
    band = F.when(
        is_positive_lag,
        NORMAL_95 * F.sqrt((1 + 2 * sum_squares) / F.col("change_count")),
    ).otherwise(0.0)
    acf = F.try_divide("product", F.first("product").over(lag_window))
    return (
        lag_products_df.withColumn("acf", acf).withColumn("band", band).drop("product")
    )


def durbin_levinson(acf: np.ndarray) -> list[float]:
    """Compute the PACF from the ACF as the last Yule-Walker coefficient of each order."""
    pacf, coefficients = [1.0], np.empty(0)
    for order in range(1, len(acf)):
        preceding_acf = acf[1:order]
        last_coefficient = (acf[order] - coefficients @ preceding_acf[::-1]) / (
            1 - coefficients @ preceding_acf
        )
        coefficients = np.append(
            coefficients - last_coefficient * coefficients[::-1], last_coefficient
        )
        pacf.append(last_coefficient)
    return pacf


def partial_autocorrelation(acf_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the PACF from the output of ``autocorrelation`` for lags below half the sample size."""

    @F.pandas_udf("array<double>")
    def compute_pacf(acf: pd.Series) -> pd.Series:
        return acf.map(durbin_levinson)

    acf_arrays_df = (
        acf_df.where("change_count >= 4 AND lag_months < change_count DIV 2")
        .groupBy(*keys, "change_count")
        .agg(
            F.sort_array(F.collect_list(F.struct("lag_months", "acf")))["acf"].alias(
                "acf"
            )
        )
    )
    band = F.when(
        F.col("lag_months") > 0, NORMAL_95 / F.sqrt("change_count")
    ).otherwise(0.0)
    return acf_arrays_df.select(
        *keys,
        "change_count",
        F.posexplode(compute_pacf("acf")).alias("lag_months", "pacf")
    ).select(*keys, "lag_months", "change_count", "pacf", band.alias("band"))
