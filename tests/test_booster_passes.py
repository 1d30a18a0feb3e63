"""Tests for the overhead of boosting on binned blocks, beyond histogram aggregation."""

import gc
import uuid
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.models import binned_boosting, trees
from pricehorizon.models.trees import Booster
from pricehorizon.operators.splits import Period
from pricehorizon.runtime import materialize
from tests.support import collect_sorted_tuples

BOOSTER = Booster(["a", "b", "c"], trees=2, learning_rate=0.5, max_depth=3)


@pytest.fixture
def period(spark, monkeypatch):
    """Training data that exceeds the patched row threshold for a single MLlib task."""
    monkeypatch.setattr(trees, "_MIN_TASK_ROWS", 1000)
    features = "randn(1) AS a", "randn(10) AS b", "randn(20) AS c"
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "id", f"DATE '2020-01-01' AS {MONTH}", *features
    )
    return Period.of(
        materialize(
            df.withColumn(TARGET_RETURN, F.expr("a - abs(b) + 0.5 * randn(30)"))
        )
    )


@pytest.mark.parametrize("features", [1, 4, 5])
@pytest.mark.parametrize("size", [50, 9000])
def test_single_and_paired_feature_histograms_match_bincount(features, size):
    rng = np.random.default_rng(1)
    bins = rng.integers(32, size=(features, size), dtype=np.uint8)
    residuals = rng.integers(-99, 99, size) / 8
    groups = [np.arange(0, size, 3), np.arange(0), np.arange(1, size, 3)]
    expected = [
        [
            [np.bincount(column[row_indices], weights, 32) for column in bins]
            for weights in (None, residuals[row_indices])
        ]
        for row_indices in groups
    ]
    np.testing.assert_array_equal(
        binned_boosting.build_histograms(bins, residuals, groups, 32), expected
    )


def test_worker_excludes_imported_objects_from_gc_scans(spark):
    def count_tracked_objects(_) -> int:
        binned_boosting._after_tree(
            [None],
            [0.0],
            (np.zeros((1, 1)), np.zeros(1), np.zeros(1), np.ones(1, bool)),
        )
        return len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_tracked_objects).first()
        < 50_000
    )


def test_trees_are_pruned_before_transfer_to_jvm(period, monkeypatch):
    monkeypatch.setattr(trees, "_BLOCK_VALUES", 4000)
    with mock.patch.object(trees, "limit_leaves") as mock_limit_leaves:
        model = replace(BOOSTER, max_leaves=5).fit(period)
    mock_limit_leaves.assert_not_called()
    assert [tree.numNodes for tree in model.ensemble.trees] == [9, 9]


def test_single_block_fit_runs_fewer_jobs_than_trees(spark, period):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert replace(BOOSTER, trees=60).fit(period).ensemble.getNumTrees == 60
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group_id)) < 60


def test_single_block_fit_matches_multi_block_fit(period, monkeypatch):
    booster = replace(BOOSTER, row_share=0.8, feature_share=0.6)
    with mock.patch.object(GBTRegressor, "fit", side_effect=AssertionError):
        single_block_model = booster.fit(period)
        monkeypatch.setattr(trees, "_BLOCK_VALUES", 4000)
        multi_block_model = booster.fit(period)
    assert collect_sorted_tuples(
        single_block_model.predict(period.rows, "guess")
    ) == collect_sorted_tuples(multi_block_model.predict(period.rows, "guess"))


def test_fits_on_same_period_reuse_binned_blocks(period, monkeypatch):
    monkeypatch.setattr(trees, "_BLOCK_VALUES", 4000)
    with mock.patch.object(
        binned_boosting, "_blocks", wraps=binned_boosting._blocks
    ) as blocks_spy:
        shallow_model, deeper_model, refit_model = (
            replace(BOOSTER, max_depth=depth).fit(period) for depth in (1, 2, 1)
        )
    assert blocks_spy.call_count == 1
    errors = [
        model.errors_by_trees(period.rows)[-1]
        for model in (shallow_model, deeper_model, refit_model)
    ]
    assert errors[1] < errors[0] == pytest.approx(errors[2])
