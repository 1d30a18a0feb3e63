"""Chronological train/test split and expanding-window validation folds for feature rows.

All panels share one cutoff, computed from their distinct months. Only per-month row counts are
collected, so every subset is a plain date filter and requires no ranking or shuffle.
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.runtime import SingleFlightCache, create_small_dataframe

TRAIN_PERCENT = 85
NUM_FOLDS = 5


def shift_month(month: datetime.date, num_months: int) -> datetime.date:
    """Return the first day of the month ``num_months`` calendar months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return datetime.date(year, month_index + 1, 1)


def fold_bounds(num_months: int, num_folds: int = NUM_FOLDS) -> list[tuple[int, int]]:
    """Return each fold's ``(start, end)`` validation indices; the fold trains on all months before ``start``.

    Validation windows are equal in size and end at the last month. The result is empty if there are too few months.
    """
    size = num_months // (num_folds + 1)
    return (
        [
            (start, start + size)
            for start in range(num_months - num_folds * size, num_months, size)
        ]
        if size
        else []
    )


def fold_number(
    month_index: Column, num_months: Column, num_folds: int = NUM_FOLDS
) -> Column:
    """Return the validation fold for a 0-based month index, or null. Column equivalent of ``fold_bounds``."""
    fold_size = F.floor(num_months / (num_folds + 1))
    fold_index = F.floor(
        F.try_divide(month_index - (num_months - num_folds * fold_size), fold_size)
    )
    return F.when(fold_index >= 0, fold_index.cast("int"))


@dataclass(frozen=True)
class Period:
    """The labeled rows of ``table`` within a range of months, with per-month row counts.

    Targets look three months ahead, so those just before a validation period overlap it.
    ``gap`` excludes that many months from the end of each preceding training period. All subsets of a period
    use the same ``shared`` cache, so fits on the same months only need to prepare their data once.
    """

    table: DataFrame
    month_rows: Mapping[datetime.date, int]
    gap: int = 0
    shared: SingleFlightCache = field(
        default_factory=SingleFlightCache, compare=False, repr=False
    )

    @classmethod
    def of(cls, df: DataFrame, gap: int = 0) -> "Period":
        """Create a period from all rows of ``df`` with a non-null target."""
        month_counts = (
            df.where(F.isnotnull(TARGET_RETURN)).groupBy(MONTH).count().collect()
        )
        return cls(df, dict(sorted(month_counts)), gap)

    @property
    def months(self) -> list[datetime.date]:
        return list(self.month_rows)

    @property
    def size(self) -> int:
        return sum(self.month_rows.values())

    @property
    def condition(self) -> Column:
        """Filter predicate matching the rows of this period."""
        if not self.month_rows:
            return F.lit(False)
        return F.isnotnull(TARGET_RETURN) & F.col(MONTH).between(
            self.months[0], self.months[-1]
        )

    @property
    def rows(self) -> DataFrame:
        return self.table.where(self.condition)

    def part(self, start: int, end: int | None = None) -> "Period":
        """Slice the period by month index, from ``start`` (inclusive) to ``end`` (exclusive)."""
        return Period(
            self.table,
            dict(list(self.month_rows.items())[start:end]),
            self.gap,
            self.shared,
        )

    def before(self, month_index: int) -> "Period":
        """Return the training period for a test period starting at ``month_index``, excluding the gap."""
        return self.part(0, max(0, month_index - self.gap))

    def up_to(self, last_month: datetime.date) -> "Period":
        """Return the period up to and including ``last_month``."""
        return self.part(0, sum(month <= last_month for month in self.month_rows))

    def folds(self, num_folds: int = NUM_FOLDS) -> list["Fold"]:
        """Return the expanding-window validation folds for this period."""
        bounds = [
            (start, end)
            for start, end in fold_bounds(len(self.month_rows), num_folds)
            if start > self.gap
        ]
        return [
            Fold(number, self.before(start), self.part(start, end))
            for number, (start, end) in enumerate(bounds)
        ]


@dataclass(frozen=True)
class Fold:
    """A training period and the validation period that follows it."""

    number: int
    fit: Period
    validate: Period


@dataclass(frozen=True)
class Split:
    """A feature table split into a training period, a holdout period and unlabeled rows to forecast."""

    known: Period
    train: Period
    test: Period

    @classmethod
    def of(
        cls, df: DataFrame, train_percent: int = TRAIN_PERCENT, gap: int = 0
    ) -> "Split":
        """Split ``df`` chronologically. It should be stored or materialised, as each use of a subset rereads it."""
        labeled = Period.of(df, gap)
        split_index = len(labeled.months) * train_percent // 100
        return cls(labeled, labeled.before(split_index), labeled.part(split_index))

    @property
    def future(self) -> DataFrame:
        """The rows whose target is not known yet."""
        return self.known.table.where(F.isnull(TARGET_RETURN))

    @property
    def named_rows(self) -> DataFrame:
        """All rows with a ``split_name`` column: train, test, future or gap (between train and test)."""
        split_name = (
            F.when(F.isnull(TARGET_RETURN), "future")
            .when(self.train.condition, "train")
            .when(self.test.condition, "test")
            .otherwise("gap")
        )
        return self.known.table.withColumn("split_name", split_name)


def assign_folds(period: Period, folds: Sequence[Fold]) -> DataFrame:
    """Return the period's rows once per fold they belong to, with ``fold_no`` and ``fold_role`` columns."""
    roles = [
        (month, fold.number, role)
        for fold in folds
        for role, subset in (("fit", fold.fit), ("validate", fold.validate))
        for month in subset.months
    ]
    roles_df = create_small_dataframe(
        period.table.sparkSession, roles, f"{MONTH} date, fold_no int, fold_role string"
    )
    return period.rows.join(F.broadcast(roles_df), MONTH)
