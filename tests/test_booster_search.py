"""Tests for booster hyperparameter search: pilot fits that stop early on validation error, and follow-up trials."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.models import trees
from pricehorizon.models.trees import Booster
from pricehorizon.operators.splits import Period


@pytest.fixture
def noisy(spark):
    columns = f"add_months(DATE '2020-01-01', int(id % 12)) AS {MONTH}", "randn(1) AS f"
    df = spark.range(0, 600, 1, 1).selectExpr(*columns)
    return Period.of(df.withColumn(TARGET_RETURN, F.expr("f + 0.5 * randn(9)")))


class FakeBoosterModel:
    """Fake fitted booster whose error decays, at a speed set by the learning rate, to a floor that is lowest at depth 6."""

    def __init__(self, booster: Booster, tolerance: float = 0.0):
        error_floor = 1 + abs(booster.max_depth - 6) / 20
        errors = error_floor + 20 * (1 - booster.learning_rate / 10) ** np.arange(
            booster.trees
        )
        self.errors = errors[
            : 1 + (-np.diff(errors) >= tolerance * errors[1:]).sum()
        ].tolist()

    def errors_by_trees(self, df):
        return self.errors

    def first_trees(self, num_trees):
        return self


def test_early_stopped_fit_matches_full_fit_until_error_plateaus(noisy):
    booster = Booster(["f"], trees=25, learning_rate=0.5, max_depth=1, row_share=0.8)
    fold = noisy.folds()[2]
    full_fit_errors = np.array(
        booster.fit(fold.fit).errors_by_trees(fold.validate.rows)
    )
    expected_num_trees = 1 + np.argmax(
        -np.diff(full_fit_errors) < 0.01 * full_fit_errors[1:]
    )
    early_stopped_model = replace(booster, trees=500).fit_until_flat(fold, 0.01)
    assert 2 < expected_num_trees == early_stopped_model.ensemble.getNumTrees
    np.testing.assert_allclose(
        early_stopped_model.errors_by_trees(fold.validate.rows),
        full_fit_errors[:expected_num_trees],
    )
