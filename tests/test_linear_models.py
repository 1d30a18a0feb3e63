import numpy as np
import pandas as pd
import pytest

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.models.elastic_net import ElasticNet, ElasticNetSearch, LinearModel
from pricehorizon.models.moments import Moments, period_moments
from pricehorizon.operators.features import FEATURE_NAMES
from pricehorizon.operators.splits import Period, Split, fold_bounds, shift_month
from pricehorizon.plans import forecast_log, forecast_log_sql
from pricehorizon.sources.folders import InputError
from tests import brute_force
from tests.support import assert_same_rows, to_pandas, query_duckdb

FEATURES = list(FEATURE_NAMES)


@pytest.fixture(scope="module")
def train(feature_rows):
    return feature_rows.query("split_name == 'train'")


def predict(
    train_df, test_df, penalty=0.001, l1_ratio=0.5, scaling_df=None
) -> np.ndarray:
    reference_df = (train_df if scaling_df is None else scaling_df)[FEATURES]
    scaled = brute_force.standardise(train_df[FEATURES], reference_df)
    weights, intercept = brute_force.elastic_net(
        scaled, train_df[TARGET_RETURN], penalty, l1_ratio
    )
    return (
        intercept + brute_force.standardise(test_df[FEATURES], reference_df) @ weights
    )


def split_folds(df: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    month_idx = df[MONTH].map(
        {month: idx for idx, month in enumerate(sorted(set(df[MONTH])))}
    )
    return [
        (df[month_idx < start], df[(month_idx >= start) & (month_idx < end)])
        for start, end in fold_bounds(month_idx.max() + 1)
    ]


def test_fold_bounds():
    assert fold_bounds(20) == [(5, 8), (8, 11), (11, 14), (14, 17), (17, 20)]
    assert fold_bounds(5) == []


def test_split_gap_prevents_target_leakage(split):
    gapped_split = Split.of(split.known.table, gap=3)
    assert gapped_split.test.months == split.test.months
    for training, holdout in [
        (gapped_split.train, gapped_split.test),
        *((fold.fit, fold.validate) for fold in gapped_split.train.folds()),
    ]:
        assert shift_month(training.months[-1], 3) < holdout.months[0]


def test_moments_are_independent_of_partitioning_and_aggregation_depth(split, train):
    repartitioned = Period(split.train.table.repartition(7), split.train.month_rows)
    actual, _ = period_moments(
        [repartitioned, repartitioned.part(3, 40)], FEATURES, fan_in=2
    )
    expected = Moments.of(train[[*FEATURES, TARGET_RETURN]].to_numpy())
    scaling = expected.scaling(FEATURES)
    np.testing.assert_allclose(
        actual.scaling(FEATURES).divisors, scaling.divisors, rtol=1e-10
    )
    np.testing.assert_allclose(
        actual.mean_products(scaling), expected.mean_products(scaling), atol=1e-10
    )


@pytest.mark.parametrize(
    "rows, l1_ratio", [(4, 1.0), (15, 1.0), (15, 0.1), (300, 1.0), (300, 0.5)]
)
def test_solver_satisfies_kkt_conditions_on_degenerate_features(rows, l1_ratio):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 30))
    y = x[:, 0] - x[:, 1] + rng.normal(0, 0.3, rows)
    x[:, 2], x[:, 3], x[:, 4], x[:, 5], x[::2, 6] = (
        x[:, 0],
        x[:, 0] - x[:, 1],
        0.1,
        np.nan,
        np.nan,
    )
    x[:, 7] = 1e9 + x[:, 7]
    model = ElasticNet(range(30), 1e-4, l1_ratio).solve(
        Moments.of(np.column_stack([x, y]))
    )
    residuals = y - model.predict_values(x)
    neg_gradient = (
        model.scaling.apply(x).T @ residuals / rows
        - 1e-4 * (1 - l1_ratio) * model.weights
    )
    is_active = model.weights != 0
    assert (
        model.converged and abs(residuals.mean()) < 1e-9 and not is_active[[4, 5]].any()
    )
    np.testing.assert_allclose(
        neg_gradient[is_active],
        1e-4 * l1_ratio * np.sign(model.weights[is_active]),
        atol=1e-7,
    )
    assert np.abs(neg_gradient).max() <= 1e-4 * l1_ratio + 1e-7


def test_search_without_folds_uses_default_penalty(split):
    assert (
        ElasticNetSearch().fit(split.train.part(0, 4)).penalty == ElasticNet().penalty
    )


def test_loaded_model_matches_saved_model_and_validates_input(spark, split, tmp_path):
    with pytest.raises(InputError, match="saved model"):
        LinearModel.load(spark, str(tmp_path))
    model = ElasticNet().fit(split.train)
    model.save(spark, str(tmp_path))
    loaded = LinearModel.load(spark, str(tmp_path))
    assert (loaded.coefficients(), loaded.scaling.records()) == (
        model.coefficients(),
        model.scaling.records(),
    )
    with pytest.raises(InputError, match="macd"):
        loaded.predict(split.future.drop("macd"), "predicted_return")


def test_ridge_blend_weights_match_brute_force_leave_one_out(spark, awkward_data):
    scored_df = query_duckdb(
        awkward_data, f"WITH {forecast_log_sql.FORECAST_OUTCOMES_CTE} FROM scored"
    )
    wide_df = scored_df.pivot(
        index=["panel_id", MONTH, "actual_return"],
        columns="model_name",
        values="predicted_return",
    )
    complete_df = wide_df[["trend", "demand", "carry"]].dropna()
    x = complete_df.to_numpy()
    y = complete_df.index.get_level_values("actual_return").to_numpy()
    actual = to_pandas(forecast_log.ridge_blend_weights(spark, awkward_data))
    expected_rows = [
        (
            step,
            penalty,
            len(x),
            *brute_force.ridge(x, y, penalty),
            brute_force.ridge_leave_one_out_mse(x, y, penalty),
        )
        for step, penalty in enumerate((0.01, 0.1, 1, 10))
    ]
    assert_same_rows(
        actual,
        pd.DataFrame(expected_rows, columns=actual.columns[:-1]).eval(
            "is_best = loo_mse == loo_mse.min()"
        ),
    )
