"""Tests that gradient boosting on binned blocks, used for large tables, produces the same trees as MLlib."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.models import binned_boosting, trees
from pricehorizon.models.trees import Booster, gain_shares
from pricehorizon.operators.splits import Period
from pricehorizon.runtime import materialize
from tests.support import collect_sorted_tuples

BOOSTER = Booster(
    ["a", "b", "few", "absent"],
    trees=4,
    learning_rate=0.5,
    max_depth=3,
    min_leaf_rows=20,
)


@pytest.fixture(scope="module")
def period(spark):
    df = spark.range(0, 2400, 1, 2).selectExpr(
        "id",
        f"add_months(DATE '2020-01-01', int(id % 12)) AS {MONTH}",
        "randn(1) AS a",
        "randn(10) AS b",
        "double(nullif(id % 5, 3)) AS few",
        "double(NULL) AS absent",
    )
    target = F.expr("a - 0.5 * abs(b) + 0.3 * coalesce(few, 0) + 0.5 * randn(20)")
    return Period.of(materialize(df.withColumn(TARGET_RETURN, target)))


def fit_with_small_blocks(fit, *args):
    """Fit with a block size small enough to split the test data into several blocks."""
    with mock.patch.object(trees, "_BLOCK_VALUES", 4000), mock.patch.object(
        GBTRegressor, "fit"
    ) as mock_mllib_fit:
        model = fit(*args)
    mock_mllib_fit.assert_not_called()
    return model


def collect_predictions(model, period) -> list[tuple]:
    return collect_sorted_tuples(model.predict(period.rows, "guess"), "id", "guess")


@pytest.mark.parametrize(
    "booster", [BOOSTER, replace(BOOSTER, max_leaves=5)], ids=["by_depth", "by_leaves"]
)
def test_binned_boosting_matches_mllib(spark, period, booster, monkeypatch):
    monkeypatch.setattr(binned_boosting, "_TREES_PER_CHECKPOINT", 2)
    expected = booster.fit(period)
    actual = fit_with_small_blocks(booster.fit, period)
    np.testing.assert_allclose(
        collect_predictions(actual, period),
        collect_predictions(expected, period),
        atol=1e-9,
    )
    assert actual.errors_by_trees(period.rows) == pytest.approx(
        expected.errors_by_trees(period.rows)
    )
    assert gain_shares(spark, actual) == pytest.approx(gain_shares(spark, expected))


def test_early_stopping_matches_mllib(period):
    booster = replace(BOOSTER, trees=50, max_depth=1)
    fold = period.folds()[2]
    expected = booster.fit_until_flat(fold, 0.04)
    actual = fit_with_small_blocks(booster.fit_until_flat, fold, 0.04)
    assert 2 < actual.ensemble.getNumTrees == expected.ensemble.getNumTrees < 50
    np.testing.assert_allclose(
        collect_predictions(actual, period),
        collect_predictions(expected, period),
        atol=1e-9,
    )


def test_row_and_feature_subsampling_is_independent_of_partitioning(period):
    booster = replace(BOOSTER, trees=2, row_share=0.7, feature_share=0.6)
    repartitioned = Period.of(period.table.repartition(5))
    baseline_model, repartitioned_model = (
        fit_with_small_blocks(booster.fit, train) for train in (period, repartitioned)
    )
    assert collect_predictions(baseline_model, period) == collect_predictions(
        repartitioned_model, period
    )
    assert collect_predictions(baseline_model, period) != collect_predictions(
        fit_with_small_blocks(replace(booster, row_share=1.0).fit, period), period
    )
