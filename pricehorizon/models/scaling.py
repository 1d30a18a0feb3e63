"""Feature standardisation using the mean and population standard deviation of the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehorizon.columns import NOISE_TOLERANCE
from pricehorizon.runtime import create_small_dataframe


def double_literal(value: float) -> str:
    """Return a SQL expression for the double without loss of precision."""
    return f"double('{float(value)!r}')"


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and divisors. The mean is NaN for a feature with no non-null training values."""

    features: Sequence[str]
    means: np.ndarray
    divisors: np.ndarray

    @classmethod
    def from_figures(cls, features: Sequence[str], means, stddevs, ranges) -> "Scaling":
        """Build a scaling from summary statistics, using a divisor of 1 for constant features."""
        return cls(features, means, np.where(ranges >= NOISE_TOLERANCE, stddevs, 1.0))

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit a scaling to the non-null values of each feature in ``df``."""
        stats_df = (
            df.select(F.posexplode(F.array(*features)).alias("place", "value"))
            .groupBy("place")
            .agg(F.avg("value"), F.stddev_pop("value"), F.max("value") - F.min("value"))
        )
        stats = np.full((len(features), 3), np.nan)
        for index, *values in stats_df.collect():
            stats[index] = values
        return cls.from_figures(features, *stats.T)

    @property
    def factors(self) -> np.ndarray:
        """The multiplier for each centered feature, or 0 where the mean is undefined."""
        return np.where(np.isnan(self.means), 0.0, 1 / self.divisors)

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Scale a feature matrix, filling missing values with 0."""
        return np.nan_to_num((values - self.means) * self.factors)

    def expressions(self) -> list[str]:
        """Return one SQL expression per feature, equivalent to ``apply``."""
        return [
            (
                "0D"
                if mean is None
                else f"coalesce((`{name}` - {double_literal(mean)}) / {double_literal(divisor)}, 0D)"
            )
            for name, mean, divisor in self.records()
        ]

    def records(self) -> list[tuple]:
        """Return a (name, mean, divisor) tuple per feature, with None for an undefined mean."""
        means = [None if np.isnan(mean) else float(mean) for mean in self.means]
        return list(zip(self.features, means, self.divisors.tolist()))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``records`` as a DataFrame."""
        return create_small_dataframe(
            spark, self.records(), "feature_name string, mean double, divisor double"
        )
