import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, PANEL, SERIES
from pricehorizon.operators.features import (
    FEATURE_NAMES,
    MOMENTUM,
    RANGE_FEATURES,
    TREND_FEATURES,
    add_features,
    compute_feature_table,
)
from pricehorizon.operators.monthly import (
    add_missing_months,
    forward_fill,
    compute_monthly_means,
)
from pricehorizon.runtime import create_small_dataframe
from tests.support import (
    NAN,
    assert_same_rows,
    parse_date,
    to_pandas,
    month,
    panel_records,
    random_walk,
    table,
    collect_sorted_tuples,
)

PRICES = st.lists(
    st.one_of(st.none(), st.just(NAN), st.integers(-2, 9)), min_size=14, max_size=20
)


def panels(spark, *records):
    return table(spark, "raw_panels", [row for panel in records for row in panel])


def test_features_match_hand_computed_values(spark):
    prices = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3]
    first_row = (
        compute_feature_table(panels(spark, panel_records(1, price=prices)), PANEL)
        .orderBy(MONTH)
        .first()
    )
    expected = {
        "target_price_3m": 3,
        "target_return_3m": -0.666667,
        "return_1m": 0.125,
        "return_3m": 2,
        "return_12m": 2,
        "accel_1m": -0.475,
        "return_mean_6m": 0.470833,
        "vol_3m": 0.295373,
        "skew_6m": 1.248128,
        "sma_ratio_3m": 1.227273,
        "rsi_6m": 76.923077,
        "macd": 0.517241,
        "band_position": 1.369306,
        "zscore_12m": 1.475937,
        "pctile_12m": 0.958333,
        "dist_from_high": 0,
        "dist_from_low": 8,
        "month_sin": 0.5,
    }
    assert first_row[MONTH] == month(12)
    assert {name: first_row[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_feature_table_filters_incomplete_rows(spark):
    complete_series = {name: random_walk(seed, 30) for seed, name in enumerate(SERIES)}
    df = panels(
        spark,
        panel_records(1, **complete_series),
        panel_records(2, **complete_series | {"stock": [None] * 20 + [1] * 10}),
        panel_records(3, price=complete_series["price"]),
        panel_records(4, price=[7] * 30),
        panel_records(5, price=range(1, 31)),
    )
    summary_df = (
        compute_feature_table(df, PANEL)
        .groupBy(*PANEL)
        .agg(F.min(MONTH), F.count("*"), F.count("oil_spread"))
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, month(12), 18, 18),
        (2, month(20), 10, 10),
        (3, month(12), 18, 0),
    ]


def test_feature_group_is_omitted_when_input_series_is_missing(spark):
    df = panels(spark, panel_records(1, price=[1]))
    assert len(FEATURE_NAMES) == len(set(FEATURE_NAMES)) == 65
    assert (
        len(compute_feature_table(df.select(*PANEL, MONTH, "price"), PANEL).columns)
        == 3 + 2 + 26
    )
    assert (
        "oil_manufacturing_interaction"
        not in compute_feature_table(df.drop("manufacturing"), PANEL).columns
    )


def test_overflow_becomes_null(spark):
    df = add_features(
        panels(spark, panel_records(1, price=[1e-300, 1e300], gold=[1, 1e-300])), PANEL
    )
    assert collect_sorted_tuples(df, MONTH, "return_1m", "gold_ratio") == [
        (month(0), None, 1e-300),
        (month(1), None, None),
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(PRICES, PRICES)
def test_features_are_independent_of_future_months_other_panels_and_row_order(
    spark, prices, extra_prices
):
    features = (*MOMENTUM, *TREND_FEATURES, *RANGE_FEATURES)
    expected_df = add_features(
        panels(spark, panel_records(1, price=prices)), PANEL, features
    )
    extended_df = panels(
        spark,
        panel_records(2, price=extra_prices),
        panel_records(1, price=prices + extra_prices)[::-1],
    )
    actual_df = (
        add_features(extended_df, PANEL, features)
        .where("panel_id = 1")
        .where(F.col(MONTH) < month(len(prices)))
    )
    assert_same_rows(to_pandas(actual_df), to_pandas(expected_df), tolerance=0)


def test_monthly_resampling_adds_missing_months_and_forward_fills(spark):
    records = [
        ("a", parse_date("2020-01-10"), 10.0),
        ("a", parse_date("2020-01-20"), 20.0),
        ("a", parse_date("2020-03-30"), 30.0),
    ]
    df = create_small_dataframe(
        spark,
        [*records, ("b", parse_date("2020-02-01"), None)],
        "key string, day date, value double",
    )
    monthly_df = add_missing_months(
        compute_monthly_means(df, ["key"], "day", "value"),
        ["key"],
        blank=["mean_value"],
    )
    filled_df = forward_fill(monthly_df, ["key"], ["mean_value"])
    assert [
        row[2] for row in collect_sorted_tuples(monthly_df, "key", MONTH, "mean_value")
    ] == [15, None, 30, None]
    assert [
        row[2] for row in collect_sorted_tuples(filled_df, "key", MONTH, "mean_value")
    ] == [15, 15, 30, None]
    assert collect_sorted_tuples(
        forward_fill(filled_df, ["key"], ["mean_value"])
    ) == collect_sorted_tuples(filled_df)
