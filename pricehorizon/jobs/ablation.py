"""Ablation job: measure the loss in forecast accuracy when each driver series is removed."""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import batched
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.columns import DRIVERS
from pricehorizon.jobs.features import read_features
from pricehorizon.models.elastic_net import ElasticNet
from pricehorizon.models.moments import Moments, period_moments
from pricehorizon.operators.features import get_dependent_features
from pricehorizon.operators.splits import Split
from pricehorizon.runtime import create_small_dataframe
from pricehorizon.sources.tables import write_table

NO_ABLATION = "none"

_IMPACT_SCHEMA = "left_out string, feature_count int, cv_mse double, test_rmse double, cv_ratio double, test_ratio double"


def run_driver_ablation(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    key: str = "panel_id",
    learner: ElasticNet = ElasticNet(),
    gap: int = 0,
) -> DataFrame:
    """Refit the elastic net without each driver's features to show which feeds the forecast needs.

    Moments for any feature subset can be sliced from the full set, so all fits and errors need only one pass.
    Writes ``removed_features`` and ``impact``, where an error ratio above 1 means the series improves accuracy.
    Returns the impact table, which is empty if there are too few months for validation folds.
    """
    split = Split.of(read_features(spark, features_path, key), gap=gap)
    removed = {NO_ABLATION: []} | {
        series: get_dependent_features(series, learner.features) for series in DRIVERS
    }
    removed_records = [
        (series, feature)
        for series, features in removed.items()
        for feature in features
    ]
    removed_df = create_small_dataframe(
        spark, removed_records, "left_out string, feature_name string"
    )
    write_table(removed_df.coalesce(1), output_dir, "removed_features")

    records = []
    if folds := split.train.folds():
        fold_periods = [
            period for fold in folds for period in (fold.fit, fold.validate)
        ]
        moments = period_moments(
            [*fold_periods, split.train, split.test], learner.features
        )
        errors = {
            series: _compute_ablation_errors(features, learner, moments)
            for series, features in removed.items()
        }
        for series, series_errors in errors.items():
            ratios = [
                error / base if base else None
                for error, base in zip(series_errors, errors[NO_ABLATION])
            ]
            records.append(
                (
                    series,
                    len(learner.features) - len(removed[series]),
                    *series_errors,
                    *ratios,
                )
            )
    return write_table(
        create_small_dataframe(spark, records, _IMPACT_SCHEMA).coalesce(1),
        output_dir,
        "impact",
    )


def _compute_ablation_errors(
    removed: Sequence[str], learner: ElasticNet, moments: Sequence[Moments]
) -> tuple[float, float]:
    """Return the mean validation MSE and the test RMSE. ``moments`` alternates training and evaluation periods."""
    retained_features = {
        index: name
        for index, name in enumerate(learner.features)
        if name not in removed
    }
    ablated_learner = replace(learner, features=list(retained_features.values()))
    pairs = batched(
        (full_moments.of_features(list(retained_features)) for full_moments in moments),
        2,
    )
    *fold_errors, test_error = (
        ablated_learner.solve(train).mean_squared_error(holdout)
        for train, holdout in pairs
    )
    return fmean(fold_errors), math.sqrt(test_error)
