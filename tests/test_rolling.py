"""Compare custom rolling window functions with pandas ``rolling.apply``."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, PANEL
from pricehorizon.functions import rolling
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.operators.features import MOMENTUM, RANGE_FEATURES, add_features
from pricehorizon.operators.long_history import assign_blocks
from pricehorizon.operators.rolling import (
    RollingFeature,
    compute_rolling_features,
    compute_rolling_over_blocks,
)
from pricehorizon.plans.features import custom_rolling_features
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    to_pandas,
    panel_records,
    random_walk,
    table,
)


def weighted_by_age(values):
    weighted = F.transform(values, lambda x, i: x * (i + 1))
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def drawdown(values):
    return (
        max(
            1 - later / earlier
            for i, earlier in enumerate(values)
            for later in values[i:]
        )
        if values.min() > 0
        else NAN
    )


# Maps each rolling feature to its NumPy reference implementation.
FUNCTIONS = {
    RollingFeature("rank", rolling.last_value_rank): lambda values: pd.Series(values)
    .rank(pct=True)
    .iloc[-1],
    RollingFeature("spread", rolling.median_deviation, 6): lambda values: np.median(
        np.abs(values - np.median(values))
    ),
    RollingFeature("middle", rolling.median, 5): np.median,
    RollingFeature("drawdown", rolling.max_drawdown, 6): drawdown,
    RollingFeature("weighted", weighted_by_age, 3): lambda values: values @ [1, 2, 3],
    RollingFeature("third", lambda values: values[2], 3): lambda values: values[2],
    RollingFeature("itself", lambda values: values[0], 1): lambda values: values[0],
    RollingFeature("range", rolling.from_numpy(np.ptp), 4): np.ptp,
}


@pytest.fixture(scope="module")
def panels(spark):
    series_with_gaps = random_walk(1, 60)
    step_series = np.repeat([3.0, 0.0, -1.0, 2.0, 2.5], 12)
    series_with_gaps[[0, 20, 21, 47]] = NAN, NAN, INF, NAN
    records = panel_records(1, price=series_with_gaps, oil=step_series) + panel_records(
        2, 7, price=random_walk(2, 13)
    )
    return table(spark, "raw_panels", records[::-1]).select(
        *PANEL, MONTH, "price", "oil"
    )


def test_rolling_features_match_pandas_with_gaps_ties_and_mixed_window_sizes(panels):
    expected = (
        to_pandas(panels).melt([*PANEL, MONTH], var_name="series").sort_values(MONTH)
    )
    by_series = expected.groupby([*PANEL, "series"])["value"]
    for feature, reference_fn in FUNCTIONS.items():
        expected[feature.name] = (
            by_series.rolling(feature.rows)
            .apply(reference_fn, raw=True)
            .droplevel([0, 1])
        )
    actual = to_pandas(compute_rolling_features(panels, PANEL, list(FUNCTIONS)))
    assert actual.notna().any().all()
    assert_same_rows(actual, expected[actual.columns])


def test_add_features_accepts_custom_rolling_features(panels):
    custom_features = [
        RollingFeature("own_rank", rolling.last_value_rank).of("price"),
        RollingFeature("best", F.array_max, 3).of("return_1m"),
    ]
    features_df = to_pandas(
        add_features(
            panels, PANEL, [*MOMENTUM, *RANGE_FEATURES, *custom_features]
        ).where("panel_id = 1")
    ).sort_values(MONTH)
    np.testing.assert_allclose(features_df["own_rank"], features_df["pctile_12m"])
    np.testing.assert_allclose(
        features_df["best"], features_df["return_1m"].rolling(3).max()
    )


def test_blockwise_rolling_matches_full_history_window(spark):
    ticks_df = spark.range(600).selectExpr("id % 2 AS key", "id", "2 + sin(id) AS x")
    window = time_ordered_window(["key"], "id")
    features = [
        RollingFeature("fall", rolling.max_drawdown, 30),
        RollingFeature("weighted", weighted_by_age, 3),
    ]
    blockwise_df = compute_rolling_over_blocks(
        assign_blocks(ticks_df, ["key"], "id", block_rows=20),
        ["key"],
        "id",
        "x",
        features,
    )
    expected_columns = {
        feature.name: rolling.rolling_apply(
            F.col("x"), window, feature.rows, feature.function
        )
        for feature in features
    }
    assert_same_rows(
        to_pandas(blockwise_df),
        to_pandas(ticks_df.withColumns(expected_columns).drop("x")),
    )


def test_query_plan_has_no_python_udfs(spark, small_data, capsys):
    custom_rolling_features(spark, small_data).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "functions",
    [
        [],
        [RollingFeature("series", F.array_max)],
        [RollingFeature("a", F.array_max)] * 2,
        [RollingFeature("a", F.array_max, 0)],
    ],
)
def test_rejects_invalid_rolling_features(panels, functions):
    with pytest.raises(ValueError, match="rolling"):
        compute_rolling_features(panels, PANEL, functions)
