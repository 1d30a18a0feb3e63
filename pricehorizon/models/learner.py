"""What all learners and models have in common, and time-ordered cross-validation on top of it."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from statistics import fmean
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.functions.arithmetic import apply_return
from pricehorizon.operators.scoring import with_outcome_columns
from pricehorizon.operators.splits import Fold, Period, assign_folds
from pricehorizon.runtime import MAX_CONCURRENT_ACTIONS, run_concurrently

# With more rows per core than this, one fit keeps a cluster busy on its own.
_SATURATING_ROWS = 100_000


class Model(Protocol):
    """A fitted predictor of the three-month return."""

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the predicted return of each row as the column ``output``."""


class Learner(ABC):
    """A way of fitting a model, pooled over all panels, to the target return."""

    # Whether fitting several periods in one call saves passes over the rows.
    shares_passes: ClassVar[bool] = True

    @abstractmethod
    def fit_each(self, periods: Sequence[Period]) -> list[Model]:
        """One model for each non-empty period of one table, sharing as much work as the learner can."""

    def fit(self, period: Period) -> Model:
        """The model of one non-empty period."""
        return self.fit_each([period])[0]

    def fit_folds(self, period: Period) -> list[Model]:
        """One model per validation fold, each from the months before it."""
        return self.fit_each([fold.fit for fold in period.folds()])

    def cross_fit(self, period: Period) -> "CrossFit":
        """``fit_folds`` and ``fit`` in one go."""
        *fold_models, model = self.fit_each(
            [*(fold.fit for fold in period.folds()), period]
        )
        return CrossFit(fold_models, model)


@dataclass(frozen=True)
class CrossFit:
    """A learner's model for each fold of a period, and its model for the whole period."""

    fold_models: Sequence[Model]
    model: Model


class LazyModel:
    """Stands in for a model that is made or loaded only if it is ever used."""

    def __init__(self, make: Callable[[], Model]):
        self.get = cache(make)

    def __getattr__(self, name: str):
        return getattr(self.get(), name)


class NullModel:
    """Stands in where there was nothing to learn from: it predicts no row."""

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        return rows.where(F.lit(False)).withColumn(output, F.lit(None).cast("double"))


class NaiveBaseline:
    """The yardstick forecast that the price stays where it is."""

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        return rows.withColumn(output, F.lit(0.0))


def fit_parallelism(period: Period) -> int:
    """How many fits on ``period`` to run at once: several if one alone would leave executors idle.

    A tree fit is a long chain of short jobs and caches its own copy of the rows. On small data
    overlapping them hides the waiting; on large data it would only multiply the copies.
    """
    cores = period.table.sparkSession.sparkContext.defaultParallelism
    return 1 if period.size > _SATURATING_ROWS * cores else MAX_CONCURRENT_ACTIONS


def fit_concurrently(period: Period, fits: Sequence[Callable]) -> list:
    """Run independent fits on ``period``, as many at once as is useful, and return their results in order."""
    return run_concurrently(period.table.sparkSession, fits, fit_parallelism(period))


def fit_if_possible(learner: Learner, period: Period) -> Model:
    """The fitted model, or ``NoModel`` for an empty period."""
    return learner.fit(period) if period.size else NullModel()


def forecast(model: Model, feature_rows: DataFrame) -> DataFrame:
    """Feature rows with their outcome columns, ``predicted_return`` and ``predicted_price``."""
    predicted = with_outcome_columns(model.predict(feature_rows, "predicted_return"))
    return predicted.withColumn(
        "predicted_price", apply_return("current_price", "predicted_return")
    )


def predict_out_of_fold(
    period: Period, fold_models: Mapping[str, Sequence[Model]]
) -> DataFrame:
    """The validation rows of every fold with ``fold_no`` and one named prediction column per learner."""

    def predicted(fold: Fold) -> DataFrame:
        rows = fold.validate.rows.withColumn("fold_no", F.lit(fold.number))
        for name, models in fold_models.items():
            rows = models[fold.number].predict(rows, name)
        return rows

    no_predictions = {name: F.lit(None).cast("double") for name in fold_models}
    no_rows = period.part(0, 0).rows.withColumns({"fold_no": F.lit(0)} | no_predictions)
    # A deferred model runs jobs when it first predicts.
    parts = run_concurrently(
        period.table.sparkSession, [partial(predicted, fold) for fold in period.folds()]
    )
    return reduce(DataFrame.unionByName, parts, no_rows)


def baseline_errors(period: Period) -> list[float]:
    """In each of the folds, of which there must be some, the MSE of predicting its mean fit target."""

    def error(fold: Fold) -> Column:
        fit, validate = (
            F.when(part.condition, F.col(TARGET_RETURN))
            for part in (fold.fit, fold.validate)
        )
        return F.var_pop(validate) + (F.avg(validate) - F.avg(fit)) ** 2

    return list(period.rows.agg(*map(error, period.folds())).first())


def baseline_mse(period: Period) -> float:
    """The unweighted mean of the ``baseline_errors``."""
    return fmean(baseline_errors(period))


def score_folds(period: Period, fold_models: Sequence[Model]) -> DataFrame:
    """Per fold: its size, span and ``fold_mse``, the ``baseline_mse`` of predicting its mean fit target,
    and as ``cv_mse`` the unweighted mean over the folds."""
    target = F.col(TARGET_RETURN)
    fitted = (
        assign_folds(period, period.folds())
        .where("fold_role = 'fit'")
        .groupBy("fold_no")
        .agg(F.count("*").alias("fit_rows"), F.avg(target).alias("fit_mean"))
    )
    validated = (
        predict_out_of_fold(period, {"predicted_return": fold_models})
        .groupBy("fold_no")
        .agg(
            F.count("*").alias("validation_rows"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            F.avg(target).alias("mean"),
            F.var_pop(target).alias("variance"),
            F.avg((F.col("predicted_return") - target) ** 2).alias("fold_mse"),
        )
    )
    return fitted.join(validated, "fold_no").select(
        "fold_no",
        "fit_rows",
        "validation_rows",
        "first_month",
        "last_month",
        (F.col("variance") + (F.col("mean") - F.col("fit_mean")) ** 2).alias(
            "baseline_mse"
        ),
        "fold_mse",
        F.avg("fold_mse").over(Window.partitionBy()).alias("cv_mse"),
    )
