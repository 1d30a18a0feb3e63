"""Tests for random forests trained on binned blocks, used for large tables."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.models import trees
from pricehorizon.models.trees import Forest
from pricehorizon.operators.splits import Period
from pricehorizon.runtime import materialize
from tests.brute_force import rmse
from tests.support import collect_sorted_tuples

FOREST = Forest(["a", "b", "c", "absent"], trees=40, max_depth=4)


@pytest.fixture(scope="module")
def period(spark):
    features = (
        "randn(1) AS a",
        "randn(10) AS b",
        "randn(20) AS c",
        "double(NULL) AS absent",
    )
    df = spark.range(0, 4800, 1, 2).selectExpr(
        "id", f"make_date(2020, id % 12 + 1, 1) AS {MONTH}", *features
    )
    return Period.of(
        materialize(df.withColumn(TARGET_RETURN, F.expr("a - b + c + randn(30)")))
    )


def fit_with_small_blocks(forest: Forest, period: Period):
    """Fit with the test data split into several small blocks. Full rows must not be shuffled or sorted."""
    with mock.patch.multiple(
        trees,
        _BLOCK_VALUES=8000,
        _stored_examples=mock.Mock(side_effect=AssertionError),
    ):
        return forest.fit(period)


def collect_predictions(model, period: Period) -> np.ndarray:
    return np.array(
        collect_sorted_tuples(model.predict(period.rows, "guess"), "id", "guess")
    )[:, 1]


def test_holdout_accuracy_is_comparable_to_mllib(period):
    train, test = period.part(0, 9), period.part(9)
    expected = collect_predictions(FOREST.fit(train), test)
    actual = collect_predictions(fit_with_small_blocks(FOREST, train), test)
    labels = np.array(collect_sorted_tuples(test.rows, "id", TARGET_RETURN))[:, 1]
    assert np.corrcoef(actual, expected)[0, 1] > 0.97
    assert rmse(actual - labels) < 1.02 * rmse(expected - labels)


def test_forest_is_independent_of_future_labels_and_partitioning(period):
    inflated_target = F.expr(
        f"if(month({MONTH}) > 9, 1000 * {TARGET_RETURN}, {TARGET_RETURN})"
    )
    perturbed = Period.of(
        period.table.withColumn(TARGET_RETURN, inflated_target).repartition(5)
    )
    baseline_model, perturbed_model = (
        fit_with_small_blocks(replace(FOREST, trees=3), dataset.part(0, 9))
        for dataset in (period, perturbed)
    )
    np.testing.assert_array_equal(
        collect_predictions(baseline_model, period),
        collect_predictions(perturbed_model, period),
    )
