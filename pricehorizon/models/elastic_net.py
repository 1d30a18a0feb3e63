"""Elastic net regression: fixed-parameter fits, cross-validated search, persistence and walk-forward backtesting.

A fit on n rows minimises ``SSE / 2n + penalty * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2) / 2)``
over the weights of the scaled features and an unpenalised intercept. Spark aggregates the rows into
moments, so the 1,500 fits of a search cost one pass over the data instead of one or more each.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehorizon.columns import HORIZON, MONTH
from pricehorizon.models.learner import Learner
from pricehorizon.models.moments import Moments, period_moments
from pricehorizon.models.penalty_paths import follow_paths
from pricehorizon.models.scaling import Scaling, double_literal
from pricehorizon.operators.features import FEATURE_NAMES
from pricehorizon.operators.splits import NUM_FOLDS, Period, Split, shift_month
from pricehorizon.runtime import create_small_dataframe
from pricehorizon.sources.folders import InputError, is_write_complete, require_columns
from pricehorizon.sources.tables import write_table

# Some features are perfectly collinear; this small ridge term keeps a pure lasso solvable.
_JITTER = 1e-10
_TOLERANCE = 1e-8
_MAX_STEPS = 2_000

_MODEL_TABLE = "linear_model"
_MODEL_SCHEMA = (
    "place int, feature_name string, mean double, divisor double, weight double, "
    "intercept double, penalty double, l1_ratio double, converged boolean"
)


class _LeastSquaresProblem:
    """A least-squares problem defined by a dataset's moments."""

    def __init__(self, mean_products: np.ndarray):
        self.means = mean_products[-1, :-1]
        covariance = mean_products[:-1, :-1] - np.outer(self.means, self.means)
        self.gram = covariance[:-1, :-1]
        self.pull = covariance[:-1, -1]
        self.weights = np.zeros(len(self.pull))

    @property
    def intercept(self) -> float:
        return float(self.means[-1] - self.means[:-1] @ self.weights)

    def solve(self, penalty: float, l1_ratio: float) -> bool:
        """Optimise the weights in place with an active-set method and return whether it converged.

        With the signs of the non-zero weights fixed, the minimiser solves a linear system. A weight that
        would cross zero leaves the active set; then the feature with the largest absolute gradient enters.
        """
        l1_penalty = penalty * l1_ratio
        hessian = self.gram + (penalty - l1_penalty + _JITTER) * np.eye(len(self.pull))
        threshold = l1_penalty + _TOLERANCE * np.abs(self.pull).max()
        weights = self.weights
        signs = np.sign(self.weights)
        for _ in range(_MAX_STEPS):
            active = signs.nonzero()[0]
            current = weights[active]
            hessian_rows = hessian[active]
            candidate = np.linalg.solve(
                hessian_rows[:, active], (self.pull - l1_penalty * signs)[active]
            )
            flipped = (candidate * signs[active] < 0).nonzero()[0]
            if flipped.size:
                step_sizes = current[flipped] / (current - candidate)[flipped]
                weights[active] = current + step_sizes.min() * (candidate - current)
                leaving = active[flipped[step_sizes.argmin()]]
                weights[leaving] = signs[leaving] = 0.0
                continue
            weights[active] = candidate
            neg_gradient = self.pull - candidate @ hessian_rows
            neg_gradient[active] = 0.0
            entering = np.abs(neg_gradient).argmax()
            if abs(neg_gradient[entering]) <= threshold:
                return True
            signs[entering] = np.sign(neg_gradient[entering])
        return False

    def errors_on(self, mean_products: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MSE of each solution in ``weights`` on the held-out data summarised by ``mean_products``."""
        intercepts = self.means[-1] - weights @ self.means[:-1]
        residual_coefs = np.column_stack(
            [weights, np.full(len(weights), -1.0), intercepts]
        )
        return np.maximum(
            0.0, (residual_coefs @ mean_products * residual_coefs).sum(axis=1)
        )


def _mean_squared_error(
    weights: np.ndarray, intercept: float, mean_products: np.ndarray
) -> float:
    residual_coefs = np.append(weights, [-1.0, intercept])
    return max(0.0, float(residual_coefs @ mean_products @ residual_coefs))


@dataclass(frozen=True)
class LinearModel:
    """A linear model on scaled features, with the hyperparameters used to fit it."""

    scaling: Scaling
    weights: np.ndarray
    intercept: float
    penalty: float
    l1_ratio: float
    converged: bool

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's predicted return. Null features contribute zero; a missing column raises an error."""
        require_columns(df.columns, self.scaling.features, "the rows to score")
        terms = [
            f"{double_literal(w)} * {scaled}"
            for w, scaled in zip(self.weights, self.scaling.expressions())
            if w
        ]
        return df.withColumn(
            output_col, F.expr(" + ".join([double_literal(self.intercept), *terms]))
        )

    def predict_values(self, values: np.ndarray) -> np.ndarray:
        """Predict from a NumPy feature matrix, for use inside a task."""
        return self.intercept + self.scaling.apply(values) @ self.weights

    def mean_squared_error(self, moments: Moments) -> float:
        """Return the MSE on the data summarised by ``moments``."""
        return _mean_squared_error(
            self.weights, self.intercept, moments.mean_products(self.scaling)
        )

    def coefficients(self) -> list[tuple[str, float]]:
        """Return the intercept and feature weights as (name, value) pairs."""
        return [
            ("intercept", self.intercept),
            *zip(self.scaling.features, self.weights.tolist()),
        ]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row with the hyperparameters, the number of non-zero weights and whether the fit converged."""
        record = (
            self.penalty,
            self.l1_ratio,
            int(np.count_nonzero(self.weights)),
            self.converged,
        )
        return create_small_dataframe(
            spark,
            [record],
            "penalty double, l1_ratio double, nonzero_weights int, converged boolean",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the feature names, scaling and weights as a table under ``model_dir``."""
        model_fields = (self.intercept, self.penalty, self.l1_ratio, self.converged)
        records = [
            (i, *scaling_fields, weight, *model_fields)
            for i, (scaling_fields, weight) in enumerate(
                zip(self.scaling.records(), self.weights.tolist())
            )
        ]
        write_table(
            create_small_dataframe(spark, records, _MODEL_SCHEMA).coalesce(1),
            model_dir,
            _MODEL_TABLE,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load a model written by ``save``."""
        path = f"{model_dir}/{_MODEL_TABLE}"
        if not is_write_complete(spark, path):
            raise InputError(f"Cannot find a saved model in {model_dir}.")
        records = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        means, divisors, weights = np.array(
            [record[2:5] for record in records], dtype=float
        ).T
        return cls(
            Scaling([record.feature_name for record in records], means, divisors),
            weights,
            *records[0][5:],
        )


@dataclass(frozen=True)
class ElasticNet(Learner):
    """An elastic net with fixed hyperparameters. Feature scaling is computed from the training data."""

    features: Sequence[str] = FEATURE_NAMES
    penalty: float = 0.001
    l1_ratio: float = 0.5

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model to the data summarised by ``moments``."""
        scaling = moments.scaling(self.features)
        problem = _LeastSquaresProblem(moments.mean_products(scaling))
        converged = problem.solve(self.penalty, self.l1_ratio)
        return LinearModel(
            scaling,
            problem.weights,
            problem.intercept,
            self.penalty,
            self.l1_ratio,
            converged,
        )

    def fit_each(self, periods: Sequence[Period]) -> list[LinearModel]:
        return [
            self.solve(moments) for moments in period_moments(periods, self.features)
        ]


class GridPoint(NamedTuple):
    """A point in the search grid and its cross-validation error."""

    l1_percent: int
    penalty_step: int
    penalty: float
    cv_mse: float


@dataclass(frozen=True)
class SearchResult:
    """All evaluated grid points, the best one and its refitted model. Without folds, the defaults are used.

    The model is marked as converged only if every fit in the search converged.
    """

    settings: Sequence[GridPoint]
    best: GridPoint | None
    model: LinearModel


@dataclass(frozen=True)
class ElasticNetSearch(Learner):
    """An elastic net tuned by expanding-window cross-validation on the training data.

    For each L1 ratio, the penalties decrease geometrically from the smallest one that zeroes every
    weight to ``smallest_share`` times that value (Friedman, Hastie and Tibshirani, 2010).
    """

    features: Sequence[str] = FEATURE_NAMES
    l1_percents: Sequence[int] = (10, 30, 50, 70, 90, 100)
    penalties: int = 50
    smallest_share: float = 0.001
    folds: int = NUM_FOLDS

    def solve(
        self, full_moments: Moments, folds: Sequence[tuple[Moments, Moments]]
    ) -> SearchResult:
        """Run the grid search on each fold's training and validation moments, using the scaling of ``full_moments``."""
        if not folds:
            return SearchResult([], None, ElasticNet(self.features).solve(full_moments))
        scaling = full_moments.scaling(self.features)
        max_l1_penalty = np.abs(
            _LeastSquaresProblem(full_moments.mean_products(scaling)).pull
        ).max()
        problems = [
            _LeastSquaresProblem(train.mean_products(scaling)) for train, _ in folds
        ]
        l1_ratios = np.array(self.l1_percents)[:, None] / 100
        penalties = (
            max_l1_penalty
            / l1_ratios
            * self.smallest_share ** np.linspace(0, 1, self.penalties)
        )
        weights, converged = follow_paths(
            np.repeat([problem.gram for problem in problems], len(l1_ratios), axis=0),
            np.repeat([problem.pull for problem in problems], len(l1_ratios), axis=0),
            np.tile(penalties * l1_ratios, (len(folds), 1)),
            np.tile(penalties - penalties * l1_ratios + _JITTER, (len(folds), 1)),
            _TOLERANCE,
            _MAX_STEPS,
        )
        weights_by_fold = weights.reshape(len(folds), penalties.size, -1)
        errors = sum(
            problem.errors_on(validation.mean_products(scaling), solutions).reshape(
                penalties.shape
            )
            / len(folds)
            for problem, (_, validation), solutions in zip(
                problems, folds, weights_by_fold
            )
        )
        grid_points = [
            GridPoint(percent, step, *penalty_and_mse)
            for percent, path, path_errors in zip(
                self.l1_percents, penalties.tolist(), errors.tolist()
            )
            for step, penalty_and_mse in enumerate(zip(path, path_errors))
        ]
        best = min(grid_points, key=lambda point: point.cv_mse)
        model = ElasticNet(self.features, best.penalty, best.l1_percent / 100).solve(
            full_moments
        )
        return SearchResult(
            grid_points, best, replace(model, converged=model.converged and converged)
        )

    def search_each(self, periods: Sequence[Period]) -> list[SearchResult]:
        """Run one search per period, using a single pass over their table."""
        folds_by_period = [period.folds(self.folds) for period in periods]
        fold_periods = [
            part
            for folds in folds_by_period
            for fold in folds
            for part in (fold.fit, fold.validate)
        ]
        moments_iter = iter(period_moments([*periods, *fold_periods], self.features))
        full_moments = [next(moments_iter) for _ in periods]
        fold_moments = [
            [(next(moments_iter), next(moments_iter)) for _ in folds]
            for folds in folds_by_period
        ]
        return list(map(self.solve, full_moments, fold_moments))

    def fit_each(self, periods: Sequence[Period]) -> list[LinearModel]:
        return [result.model for result in self.search_each(periods)]


@dataclass(frozen=True)
class MonthlyRefits:
    """One linear model per month, each fitted only on the outcomes known as of that month."""

    features: Sequence[str]
    fits: Sequence[tuple[datetime.date, int, LinearModel]]
    month_column: str = MONTH

    @classmethod
    def of(cls, learner: ElasticNet, split: Split) -> "MonthlyRefits":
        """Refit for every test month. All fits share a single pass over the table."""
        history_by_month = {
            month: split.known.up_to(shift_month(month, -HORIZON))
            for month in split.test.months
        }
        periods = {
            month: period for month, period in history_by_month.items() if period.size
        }
        models = learner.fit_each(list(periods.values()))
        return cls(
            learner.features,
            [
                (month, periods[month].size, model)
                for month, model in zip(periods, models)
            ],
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Score each row with its month's model and add that model's ``fit_rows``. Months without a model are dropped."""
        records = [
            (
                month,
                size,
                model.intercept,
                np.nan_to_num(model.scaling.means),
                model.weights * model.scaling.factors,
            )
            for month, size, model in self.fits
        ]
        model_schema = "fit_rows bigint, _intercept double, _means array<double>, _slopes array<double>"
        models_df = create_small_dataframe(
            df.sparkSession, records, f"{self.month_column} date, {model_schema}"
        )
        terms = [
            f"coalesce((`{name}` - _means[{i}]) * _slopes[{i}], 0D)"
            for i, name in enumerate(self.features)
        ]
        return (
            df.join(F.broadcast(models_df), self.month_column)
            .withColumn(output_col, F.expr(" + ".join(["_intercept", *terms])))
            .drop("_intercept", "_means", "_slopes")
        )
