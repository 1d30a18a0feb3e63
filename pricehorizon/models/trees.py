"""Gradient-boosted trees and random forests, trained on all panels jointly and represented as MLlib models."""

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml import Estimator, PredictionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehorizon.columns import TARGET_RETURN
from pricehorizon.models.binned_boosting import (
    EDGE_SAMPLE_ROWS,
    GRADIENT_SCALE,
    BinnedRows,
    as_model,
    bin_rows,
    bin_validation_rows,
    binned_validation_errors,
    fit_binned,
    save_trees,
)
from pricehorizon.models.binned_forest import fit_forest, trees_per_pass
from pricehorizon.models.leaf_limit import first_trees, limit_leaves
from pricehorizon.models.learner import LazyModel, Learner, fit_concurrently
from pricehorizon.operators.features import FEATURE_NAMES
from pricehorizon.operators.splits import Fold, Period
from pricehorizon.runtime import materialize, create_small_dataframe, new_work_dir

SELECTED_FEATURES = 15

_VECTOR_COL = "_features"
_PREDICTION_COL = "_prediction"
_IS_VALIDATION_COL = "_validates"
_COLUMN_PARAMS = {
    "featuresCol": _VECTOR_COL,
    "labelCol": TARGET_RETURN,
    "predictionCol": _PREDICTION_COL,
}

# Training runs one job per tree level, and every task sends histograms for all active nodes regardless of its row
# count. Partitions therefore stay at the minimum size until the target task count is reached, then grow to the maximum.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 64_000, 750_000
_TARGET_TASK_COUNT = 12

# Minimum size of a binned block, in one-byte feature values. Below this, task startup takes longer than
# the aggregation itself.
_BLOCK_VALUES = 8_000_000


def _is_vector(rows: DataFrame, features: Sequence[str]) -> bool:
    return len(features) == 1 and isinstance(
        rows.schema[features[0]].dataType, VectorUDT
    )


def _with_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into a vector if needed. Nulls become 0 because MLlib trees reject missing values."""
    if _is_vector(rows, features):
        return rows.withColumn(_VECTOR_COL, F.col(features[0]))
    features_sql = ", ".join(f"coalesce(`{name}`, 0D)" for name in features)
    return rows.withColumn(
        _VECTOR_COL, array_to_vector(F.expr(f"array({features_sql})"))
    )


def _select_examples(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return _with_vector(rows, features).select(_VECTOR_COL, TARGET_RETURN)


def _task_count(size: int, min_task_rows: float) -> int:
    return max(
        min(math.ceil(size / min_task_rows), _TARGET_TASK_COUNT),
        math.ceil(size / _MAX_TASK_ROWS),
    )


def repartition_deterministically(
    examples_df: DataFrame, size: int, min_task_rows: int = _MIN_TASK_ROWS
) -> DataFrame:
    """Repartition and sort by content hash, since MLlib's sampling depends on partitioning and row order.

    The result is materialized. Otherwise each of a fit's thousands of tasks would carry the full lineage.
    """
    num_tasks = _task_count(size, min_task_rows)
    hashed_df = examples_df.withColumn("_content", F.xxhash64(*examples_df.columns))
    return materialize(
        hashed_df.repartition(num_tasks, "_content")
        .sortWithinPartitions("_content")
        .drop("_content")
    )


def _stored_examples(period: Period, features: Sequence[str]) -> DataFrame:
    """Return the period's examples, materialized once and shared across fits."""
    cache_key = ("examples", tuple(period.months), tuple(features))
    return period.shared.get(
        cache_key,
        lambda: repartition_deterministically(
            _select_examples(period.rows, features), period.size
        ),
    )


def _binned_rows(
    features: Sequence[str], max_bins: int, *periods: Period
) -> BinnedRows:
    """Return binned blocks for a training period and an optional validation period, cached across fits."""
    cache_key = (
        "blocks",
        tuple(tuple(period.months) for period in periods),
        tuple(features),
        max_bins,
    )
    num_tasks = _task_count(
        sum(period.size for period in periods), _BLOCK_VALUES / len(features)
    )
    return periods[0].shared.get(
        (*cache_key, num_tasks),
        partial(bin_rows, features, max_bins, num_tasks, *periods),
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib ensemble and its feature names."""

    features: Sequence[str]
    ensemble: PredictionModel

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add each row's predicted return as the ``output`` column."""
        predictions_df = self.ensemble.transform(_with_vector(rows, self.features))
        return predictions_df.drop(_VECTOR_COL).withColumnRenamed(
            _PREDICTION_COL, output
        )

    def save(self, path: str) -> None:
        """Save the ensemble in MLlib format to a new directory at ``path``."""
        self.ensemble.save(path)


class BoostedModel(TreeModel):
    """A fitted booster. Truncating it is equivalent to training with fewer trees."""

    def errors_by_trees(self, rows: DataFrame) -> list[float]:
        """Compute the mean squared error on ``rows`` after each boosting iteration in a single pass."""
        return self.ensemble.evaluateEachIteration(
            _select_examples(rows, self.features), "squared"
        )

    def first_trees(self, count: int) -> "BoostedModel":
        """Return the booster truncated to its first ``count`` trees."""
        return BoostedModel(self.features, first_trees(self.ensemble, count))


@dataclass(frozen=True, eq=False, repr=False)
class _BinnedModel(BoostedModel):
    """A booster trained on the binned ``rows`` of ``periods`` and lazily converted to an MLlib ensemble.

    Conversion takes as long as a short fit, and a hyperparameter search only needs the errors of most candidates.
    """

    ensemble: PredictionModel = field(init=False)
    settings: GBTRegressor
    trees: Sequence
    rows: BinnedRows
    periods: Sequence[Period]

    def __post_init__(self):
        object.__setattr__(self, "ensemble", LazyModel(partial(as_model, *self._parts)))

    @property
    def _parts(self) -> tuple:
        return (
            self.periods[0].table.sparkSession,
            GBTRegressionModel,
            self.settings,
            self.trees,
            self.rows.edges,
        )

    def save(self, path: str) -> None:
        save_trees(*self._parts, path)

    def errors_from_bins(self, period: Period) -> list[float]:
        rows = self.rows
        if not (rows.validation_rows and period is self.periods[-1]):
            cache_key = ("validation blocks", tuple(period.months), rows.blocks)
            num_tasks = _task_count(period.size, _BLOCK_VALUES / len(self.features))
            rows = period.shared.get(
                cache_key,
                partial(bin_validation_rows, self.features, rows, num_tasks, period),
            )
        return binned_validation_errors(self.settings, self.trees, rows)

    def first_trees(self, count: int) -> BoostedModel:
        return replace(self, trees=self.trees[:count])


def validation_errors(model: BoostedModel, period: Period) -> list[float]:
    """Compute ``errors_by_trees`` on a non-empty period. Boosters with the same bins share its binned rows."""
    return (
        model.errors_from_bins(period)
        if isinstance(model, _BinnedModel)
        else model.errors_by_trees(period.rows)
    )


@dataclass(frozen=True)
class _TreeLearner(Learner):
    shares_passes = False

    features: Sequence[str] = FEATURE_NAMES

    @abstractmethod
    def estimator(self) -> Estimator:
        """Build an MLlib estimator with this learner's hyperparameters."""

    def fit(self, period: Period) -> TreeModel:
        return TreeModel(
            self.features, self._fit(_stored_examples(period, self.features))
        )

    def fit_each(self, periods: Sequence[Period]) -> list[TreeModel]:
        if not periods:
            return []
        largest_period = max(periods, key=lambda period: period.size)
        return fit_concurrently(
            largest_period, [partial(self.fit, period) for period in periods]
        )

    def _fit(self, examples_df: DataFrame, **params) -> PredictionModel:
        return self.estimator().setParams(**_COLUMN_PARAMS, **params).fit(examples_df)

    def _is_large(self, period: Period) -> bool:
        """Check whether binned training is worthwhile. Vector features may be sparse, so they always use MLlib.

        MLlib runs one job per tree level even for a single task, so it is used only when it bins without sampling.
        """
        has_many_rows = period.size > min(EDGE_SAMPLE_ROWS, _MIN_TASK_ROWS)
        has_many_values = (
            has_many_rows or period.size * len(self.features) > _BLOCK_VALUES
        )
        return has_many_values and not _is_vector(period.table, self.features)


@dataclass(frozen=True)
class Booster(_TreeLearner):
    """Gradient-boosted regression trees with squared error loss, a depth limit and an optional leaf limit.

    With ``max_leaves``, depth is capped at the minimum needed for that many leaves, and the weakest splits
    are then pruned. ``row_share`` is the sampling rate per tree and ``feature_share`` the rate per split.
    """

    trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 5
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    max_leaves: int | None = None
    seed: int = 42

    @property
    def depth(self) -> int:
        """The effective maximum tree depth."""
        return (
            min(self.max_depth, (self.max_leaves - 1).bit_length())
            if self.max_leaves
            else self.max_depth
        )

    def fit(self, period: Period) -> BoostedModel:
        if self._is_large(period):
            return self._fit_binned(period)
        return self._model(super().fit(period).ensemble)

    def fit_until_flat(self, fold: Fold, tolerance: float) -> BoostedModel:
        """Fit on ``fold.fit``, stopping early when a tree's relative drop in validation error is below ``tolerance``.

        That tree is discarded and no more are trained. MLlib measures the drop against an error of at least 0.01.
        """
        if self._is_large(fold.fit):
            return self._fit_binned(fold.fit, fold.validate, validationTol=tolerance)
        train_df, validation_df = (
            _stored_examples(period, self.features).withColumn(
                _IS_VALIDATION_COL, F.lit(period is fold.validate)
            )
            for period in (fold.fit, fold.validate)
        )
        return self._model(
            self._fit(
                train_df.union(validation_df),
                validationIndicatorCol=_IS_VALIDATION_COL,
                validationTol=tolerance,
            )
        )

    def _fit_binned(self, *periods: Period, **params) -> BoostedModel:
        estimator = self.estimator().setParams(**_COLUMN_PARAMS, **params)
        rows = _binned_rows(self.features, estimator.getMaxBins(), *periods)
        trees = fit_binned(
            periods[0].table.sparkSession, estimator, rows, self.max_leaves
        )
        return _BinnedModel(self.features, estimator, trees, rows, periods)

    def _model(self, ensemble: PredictionModel) -> BoostedModel:
        if self.max_leaves and self.max_leaves < 2**self.depth:
            ensemble = limit_leaves(ensemble, self.max_leaves)
        return BoostedModel(self.features, ensemble)

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            maxIter=self.trees,
            stepSize=self.learning_rate / GRADIENT_SCALE,
            maxDepth=self.depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Forest(_TreeLearner):
    """A random forest of regression trees."""

    trees: int = 50
    max_depth: int = 7
    min_leaf_rows: int = 10
    seed: int = 42

    def fit(self, period: Period) -> TreeModel:
        estimator = self.estimator().setParams(**_COLUMN_PARAMS)
        num_features = len(self.features)
        if (
            period.size * num_features > _BLOCK_VALUES
            and self._is_large(period)
            and trees_per_pass(estimator, num_features)
        ):
            rows = _binned_rows(self.features, estimator.getMaxBins(), period)
            return TreeModel(
                self.features, fit_forest(period.table.sparkSession, estimator, rows)
            )
        return super().fit(period)

    def estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


# Default booster configurations, before hyperparameter tuning.
DEPTHWISE = Booster()
LEAFWISE = Booster(min_leaf_rows=20, max_leaves=31)


def split_gains(spark: SparkSession, booster: TreeModel) -> DataFrame:
    """Return the total squared error reduction (``gain``) for each feature index (``input_no``) used in a split.

    The gains are read from the saved trees because MLlib's built-in feature importances overweight
    every tree after the first by a factor of four.
    """
    model_dir = new_work_dir(spark, "booster")
    booster.save(model_dir)
    scale = F.when(F.col("treeID") == 0, 1).otherwise(GRADIENT_SCALE**2)
    splits_df = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .where("split.featureIndex >= 0")
    )
    gain = F.sum(F.col("gain") * F.col("rawCount") / scale)
    return splits_df.groupBy(F.col("split.featureIndex").alias("input_no")).agg(
        gain.alias("gain")
    )


def gain_shares(spark: SparkSession, booster: TreeModel) -> dict[str, float]:
    """Return each feature's share of the total ``split_gains`` in descending order, breaking ties by name."""
    gains = dict(split_gains(spark, booster).collect())
    total_gain = sum(gains.values()) or 1.0
    shares = {
        name: gains.get(index, 0.0) / total_gain
        for index, name in enumerate(booster.features)
    }
    return dict(sorted(shares.items(), key=lambda item: (-item[1], item[0])))


def top_features(
    shares: dict[str, float], count: int = SELECTED_FEATURES
) -> tuple[str, ...]:
    """Return the ``count`` most important features from the output of ``gain_shares``."""
    return tuple(shares)[:count]


def importance_table(
    spark: SparkSession, shares: dict[str, float], selected: int = SELECTED_FEATURES
) -> DataFrame:
    """Convert the output of ``gain_shares`` to a ranked DataFrame, flagging the top ``selected`` features."""
    records = [
        (name, share, rank, rank <= selected)
        for rank, (name, share) in enumerate(shares.items(), 1)
    ]
    return create_small_dataframe(
        spark,
        records,
        "feature_name string, importance double, feature_rank int, is_selected boolean",
    )
