"""Tests for batched solving of the regularization paths in an elastic-net search."""

import numpy as np
import pytest

from pricehorizon.models.elastic_net import ElasticNet, ElasticNetSearch
from pricehorizon.models.moments import Moments

NAMES = [f"f{i}" for i in range(12)]


@pytest.fixture
def history():
    values = np.random.default_rng(3).normal(size=(60, 13))
    values[:, 2], values[:, 3] = values[:, 0] - values[:, 1], np.nan
    values[:, -1] += values[:, 0]
    return values


@pytest.mark.parametrize("rows", [8, 40])
def test_regularization_path_matches_individual_fits(history, rows):
    train_moments = Moments.of(history[:rows])
    validation_moments = Moments.of(history[rows:])
    for candidate in (
        ElasticNetSearch(NAMES, penalties=10)
        .solve(train_moments, [(train_moments, validation_moments)])
        .settings
    ):
        reference_model = ElasticNet(
            NAMES, candidate.penalty, candidate.l1_percent / 100
        ).solve(train_moments)
        assert candidate.cv_mse == pytest.approx(
            reference_model.mean_squared_error(validation_moments), rel=1e-6
        )
