"""Sufficient statistics (second moments) for all linear fits.

A single pass over the feature table computes them for each group of months. They are additive, so the
scaling, fit and validation error for any fold and penalty can be derived without rescanning the data.
"""

import datetime
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.models.scaling import Scaling
from pricehorizon.operators.splits import Period
from pricehorizon.runtime import materialize

# Maximum number of partial aggregates merged by one task.
_FAN_IN = 256
_PARTIALS_SCHEMA = "run int, part int, packed binary"


@dataclass(frozen=True)
class Moments:
    """Second moments of a set of features and their non-null label, which is the last column.

    ``products`` is the Gram matrix of the columns centered on ``center`` (0 where missing),
    followed by a non-null indicator for each column. The indicators allow recentering later.
    """

    center: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of a matrix, treating NaN as missing."""
        not_null = ~np.isnan(values)
        center = np.nansum(values, axis=0) / np.maximum(not_null.sum(axis=0), 1)
        augmented = np.hstack([np.where(not_null, values - center, 0.0), not_null])
        return cls(
            center,
            np.fmin.reduce(values),
            np.fmax.reduce(values),
            augmented.T @ augmented,
        )

    @classmethod
    def total(cls, partials: Iterable["Moments"]) -> "Moments":
        """Merge partial moments into the moments of their combined rows."""
        partials = list(partials)
        center = sum(m.center * m.counts for m in partials) / np.maximum(
            sum(m.counts for m in partials), 1
        )
        return cls(
            center,
            np.fmin.reduce([m.low for m in partials]),
            np.fmax.reduce([m.high for m in partials]),
            sum(m._products_about(center) for m in partials),
        )

    @classmethod
    def unpack(cls, packed: bytes, num_columns: int) -> "Moments":
        """Deserialize the output of ``pack`` for moments with ``num_columns`` columns."""
        center, low, high, products = np.split(
            np.frombuffer(packed), [num_columns, 2 * num_columns, 3 * num_columns]
        )
        return cls(
            center, low, high, products.reshape(2 * num_columns, 2 * num_columns)
        )

    def pack(self) -> bytes:
        """Serialize all statistics into a single binary value."""
        return np.concatenate(
            [self.center, self.low, self.high, self.products.ravel()]
        ).tobytes()

    @property
    def counts(self) -> np.ndarray:
        """The number of non-null values in each column."""
        return np.diag(self.products)[len(self.center) :]

    def of_features(self, indices: Sequence[int]) -> "Moments":
        """Return the moments restricted to the features at ``indices`` and the label."""
        num_columns = len(self.center)
        cols = np.array([*indices, num_columns - 1])
        gram_cols = np.concatenate([cols, num_columns + cols])
        return Moments(
            self.center[cols],
            self.low[cols],
            self.high[cols],
            self.products[np.ix_(gram_cols, gram_cols)],
        )

    def scaling(self, features: Sequence[str]) -> Scaling:
        """Derive the feature scaling from these moments."""
        num_features = len(features)
        counts = np.where(
            self.counts[:num_features] > 0, self.counts[:num_features], np.nan
        )
        stddevs = np.sqrt(np.abs(np.diag(self.products)[:num_features]) / counts)
        means = np.where(np.isnan(counts), np.nan, self.center[:num_features])
        return Scaling.from_figures(
            features, means, stddevs, (self.high - self.low)[:num_features]
        )

    def mean_products(self, scaling: Scaling) -> np.ndarray:
        """Return the mean cross-products of the scaled features, the label and the constant 1, in that order."""
        indices = [*range(len(self.center)), -1]
        products = self._products_about(np.append(np.nan_to_num(scaling.means), 0.0))[
            np.ix_(indices, indices)
        ]
        factors = np.append(scaling.factors, [1.0, 1.0])
        return products * np.outer(factors, factors) / self.counts[-1]

    def _products_about(self, center: np.ndarray) -> np.ndarray:
        num_columns = len(center)
        shift = self.center - center
        recentered = self.products.copy()
        recentered[:, :num_columns] += recentered[:, num_columns:] * shift
        recentered[:num_columns] += recentered[num_columns:] * shift[:, None]
        return recentered


def _aggregate_moments_by_run(
    df: DataFrame, run_by_month: Mapping[datetime.date, int], fan_in: int
) -> dict[int, Moments]:
    """Compute moments per run (group of months) in each partition, then tree-reduce them with bounded fan-in."""
    num_columns = len(df.columns) - 1

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            values = batch.drop(columns=MONTH).to_numpy(float)
            for run_id, indices in batch.groupby(
                batch[MONTH].map(run_by_month)
            ).indices.items():
                moments = Moments.of(values[indices])
                totals[run_id] = (
                    Moments.total([totals[run_id], moments])
                    if run_id in totals
                    else moments
                )
        for run_id, moments in totals.items():
            yield pd.DataFrame(
                [(run_id, TaskContext.get().partitionId(), moments.pack())]
            )

    return _tree_reduce_moments(
        df.mapInPandas(aggregate_partition, _PARTIALS_SCHEMA),
        df.rdd.getNumPartitions(),
        num_columns,
        fan_in,
    )


def _tree_reduce_moments(
    partials_df: DataFrame, num_partitions: int, num_columns: int, fan_in: int
) -> dict[int, Moments]:
    def merge_partials(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        partials = (
            Moments.unpack(packed, num_columns) for packed in sorted(pdf["packed"])
        )
        return pd.DataFrame([(*key, Moments.total(partials).pack())])

    while num_partitions > 1:
        partials_df = partials_df.withColumn("part", F.expr(f"int(part DIV {fan_in})"))
        partials_df = partials_df.groupBy("run", "part").applyInPandas(
            merge_partials, _PARTIALS_SCHEMA
        )
        num_partitions = math.ceil(num_partitions / fan_in)
    return {
        run_id: Moments.unpack(packed, num_columns)
        for run_id, _, packed in partials_df.collect()
    }


def period_moments(
    periods: Sequence[Period], features: Sequence[str], fan_in: int = _FAN_IN
) -> list[Moments]:
    """Compute the moments of each non-empty period of one table in a single pass.

    Months that belong to the same set of periods are grouped into one run. The driver collects
    one fixed-size matrix per run, regardless of the row count.
    """
    if not periods:
        return []
    month_rows = dict(
        sorted(item for period in periods for item in period.month_rows.items())
    )
    run_ids: dict[tuple, int] = {}
    run_by_month = {
        month: run_ids.setdefault(
            tuple(month in period.month_rows for period in periods), len(run_ids)
        )
        for month in month_rows
    }
    df = Period(periods[0].table, month_rows).rows.selectExpr(
        MONTH, *features, TARGET_RETURN
    )
    moments_by_run = _aggregate_moments_by_run(df, run_by_month, fan_in)
    return [
        Moments.total(
            moments_by_run[run_id]
            for run_id in sorted(set(map(run_by_month.get, period.months)))
        )
        for period in periods
    ]


def compute_moments_and_filter(
    df: DataFrame,
    run_col: Column,
    features: Sequence[str],
    predicate: Column,
    fan_in: int = _FAN_IN,
) -> tuple[dict[int, Moments], DataFrame]:
    """Return the moments of the labelled rows grouped by ``run_col``, and the rows matching ``predicate``.

    ``df`` is evaluated once, and only the matching rows and the partial aggregates are materialized.
    """
    null_columns = {
        "part": F.lit(None).cast("int"),
        "packed": F.lit(None).cast("binary"),
    }
    tagged_df = df.withColumns(
        {"run": run_col.cast("int"), "_keep": predicate} | null_columns
    )
    columns = [*features, TARGET_RETURN]
    null_row = dict.fromkeys(tagged_df.columns)

    def aggregate_and_filter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, Moments] = {}
        for batch in batches:
            labelled = batch[batch[TARGET_RETURN].notna()]
            values = labelled[columns].to_numpy(float)
            for run_id, indices in labelled.groupby("run").indices.items():
                moments = Moments.of(values[indices])
                totals[run_id] = (
                    Moments.total([totals[run_id], moments])
                    if run_id in totals
                    else moments
                )
            yield batch[batch["_keep"]]
        partition_id = TaskContext.get().partitionId()
        for run_id, moments in totals.items():
            yield pd.DataFrame(
                [
                    null_row
                    | {"run": run_id, "part": partition_id, "packed": moments.pack()}
                ]
            )

    materialized_df = materialize(
        tagged_df.mapInPandas(aggregate_and_filter, tagged_df.schema.toNullable())
    )
    partials_df = materialized_df.where(F.isnotnull("packed")).select(
        "run", *null_columns
    )
    moments_by_run = _tree_reduce_moments(
        partials_df, materialized_df.rdd.getNumPartitions(), len(columns), fan_in
    )
    return moments_by_run, materialized_df.where("_keep").select(*df.columns)
