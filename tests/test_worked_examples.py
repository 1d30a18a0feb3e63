"""Query tests on small inputs, with expected results computed by hand or with pandas, independently of the SQL."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from pricehorizon.columns import MONTH, SERIES, TARGET_RETURN
from pricehorizon.operators.features import FEATURE_NAMES
from pricehorizon.plans.catalog import QUERIES
from tests import brute_force
from tests.support import (
    NAN,
    parse_date,
    to_pandas,
    parse_timestamp,
    month,
    panel_records,
    random_walk,
    collect_sorted_tuples,
    write_inputs,
)

EARLY = parse_timestamp("2020-06-01")
LATE = parse_timestamp("2020-08-15")


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Return a query runner for one study (10 January to 20 April 2020) with a market source and a macro source."""
    input_dir = write_inputs(
        spark,
        tmp_path_factory.mktemp("feeds"),
        studies=[(1, None, parse_date("2020-01-10"), parse_date("2020-04-20"))],
        series_catalog=[(1, "price", "market", "A"), (1, "oil", "macro", "M")],
        market_bars=[
            ("A", parse_timestamp("2020-01-05"), 10.0, None, EARLY),
            ("A", parse_timestamp("2020-01-10"), 99.0, None, EARLY),
            *[("A", parse_timestamp("2020-01-10"), 20.0, None, LATE)] * 2,
            ("A", parse_timestamp("2020-04-19 23:59"), 30.0, None, EARLY),
            ("A", parse_timestamp("2020-04-20"), 50.0, None, EARLY),
            ("B", parse_timestamp("2020-01-01"), 8.0, 4.0, EARLY),
            ("B", parse_timestamp("2020-02-01"), 9.0, None, EARLY),
        ],
        macro_observations=[
            ("M", parse_date("2020-02-01"), 1.0, None, EARLY),
            ("M", parse_date("2020-04-20"), 2.0, None, EARLY),
            ("M", parse_date("2020-05-01"), 3.0, None, EARLY),
            ("M", parse_date("2020-05-01"), NAN, None, LATE),
        ],
    )
    return lambda name, *columns: collect_sorted_tuples(
        QUERIES[name](spark, input_dir), *columns
    )


def test_monthly_prices_use_only_adjusted_close_when_source_has_any(feeds):
    assert feeds("market_monthly_prices") == [
        ("A", month(0), "close_price", 2, 15),
        ("A", month(1), "close_price", 0, None),
        ("A", month(2), "close_price", 0, None),
        ("A", month(3), "close_price", 2, 40),
        ("B", month(0), "adj_close", 1, 4),
        ("B", month(1), "adj_close", 0, None),
    ]


def test_study_end_date_is_inclusive_for_macro_and_exclusive_for_market(feeds):
    columns = (MONTH, "value_count", "mean_value")
    empty_months = [(month(1), 0, None), (month(2), 0, None)]
    assert feeds("market_monthly_means", *columns) == [
        (month(0), 1, 20),
        *empty_months,
        (month(3), 1, 30),
    ]
    assert feeds("macro_monthly_means", *columns) == [
        (month(1), 1, 1),
        empty_months[1],
        (month(3), 1, 2),
    ]
    aligned = [(month(0), 20, None), (month(1), None, 1), (month(3), 30, 2)]
    assert feeds("aligned_monthly_series", MONTH, "price", "oil") == aligned


def test_feed_audits_report_quality_metrics_and_gaps(feeds):
    assert feeds("feed_quality_audit") == [
        (
            "macro",
            "M",
            4,
            0,
            3,
            1,
            1,
            parse_date("2020-02-01"),
            parse_date("2020-05-01"),
            121,
        ),
        (
            "market",
            "A",
            6,
            1,
            4,
            1,
            0,
            parse_date("2020-01-05"),
            parse_date("2020-04-20"),
            148,
        ),
        (
            "market",
            "B",
            2,
            0,
            2,
            0,
            0,
            parse_date("2020-01-01"),
            parse_date("2020-02-01"),
            152,
        ),
    ]
    assert feeds("feed_gap_runs") == [
        ("macro", "M", month(2), month(2), 1, 1, 2),
        ("market", "A", month(1), month(2), 2, 15, 40),
    ]


def test_withdrawn_value_falls_back_to_previous_observation(feeds):
    assert feeds("macro_known_at_month_end") == [
        ("M", month(5), parse_date("2020-05-01"), 3, None),
        ("M", month(6), parse_date("2020-05-01"), 3, None),
        ("M", month(7), parse_date("2020-04-20"), 2, 2),
    ]


def test_screening_identifies_leading_indicator(spark, tmp_path):
    levels = pd.Series(random_walk(1, 50))
    indicators = {
        "leads": -levels.shift(-4).dropna(),
        "noise": pd.Series(random_walk(2, 50)),
        "short": levels[:20],
    }
    input_dir = write_inputs(
        spark,
        tmp_path,
        series_catalog=[
            (1, "price", "market", "X"),
            (2, "gold", "market", "X"),
            *[(3, "price", "market", "A")] * 3,
        ],
        market_bars=[
            ("X", parse_timestamp(str(month(n))), level, None, LATE)
            for n, level in levels.items()
        ],
        macro_observations=[
            (name, month(n), x, None, LATE)
            for name, xs in indicators.items()
            for n, x in xs.items()
        ],
    )
    corr_by_lag = pd.Series(
        {
            lag: levels.diff().corr(indicators["noise"].diff().shift(lag))
            for lag in range(1, 13)
        }
    )
    lag = corr_by_lag.abs().idxmax()
    expected = [
        ("leads", 4, 45, approx(-1), 1),
        ("noise", lag, 49 - lag, approx(corr_by_lag[lag]), 2),
    ]
    assert (
        collect_sorted_tuples(QUERIES["macro_driver_screening"](spark, input_dir))
        == expected
    )


def test_file_audit_reports_malformed_rows_and_invalid_files(spark, tmp_path):
    # Synthetic CSV files, deliberately corrupted.
    valid_csv = "Date,price,oil\n2020-01-01,1,2\n2020-01-01,1,\n\n2020-04-01,3,4\n"
    texts = [
        valid_csv + "2020-05-02,1,1\n2020-06-01,x,1\n2020-07-01,1",
        None,
        "Date,price,price",
        "price",
        "Date,oil",
    ]
    input_dir = write_inputs(
        spark,
        tmp_path,
        panel_files=[(n, "a.csv", LATE, text) for n, text in enumerate(texts)],
    )
    missing_columns = (
        "aluminum,auto_sales,bond_yield,dollar,equity,fx,gold,manufacturing,ppi,stock"
    )
    accepted, *rejected = collect_sorted_tuples(
        QUERIES["panel_file_audit"](spark, input_dir)
    )
    assert accepted == (0, "ok", missing_columns, 3, 3, month(0), month(3), 1, 2)
    statuses = ["empty", "repeated_column", "no_date", "no_price"]
    assert rejected == [
        (n, status, *[None] * 7) for n, status in enumerate(statuses, 1)
    ]


def test_forecast_reports_use_latest_forecasts(spark, tmp_path):
    log = [
        (1, month(0), "trend", 0.9, EARLY),
        (1, month(0), "trend", 0.5, LATE),
        (1, month(0), "carry", 0.125, EARLY),
    ]
    log += [(1, month(0), "demand", 0.3, EARLY), (1, month(0), "demand", None, LATE)]
    log += [(1, month(1), "trend", 0.25, LATE)]
    input_dir = write_inputs(
        spark,
        tmp_path,
        forecast_log=log,
        raw_panels=panel_records(1, price=[16, 8, 1, 20]),
    )
    assert collect_sorted_tuples(
        QUERIES["forecast_error_report"](spark, input_dir)
    ) == [
        (1, month(0), "carry", month(3), 16, 20, 18, -2, -0.1),
        (1, month(0), "trend", month(3), 16, 20, 24, 4, 0.2),
    ]
    ranking = [(1, "carry", 1, 2, 4, 0.5, 1), (1, "trend", 1, 4, 4, 0, 2)]
    assert (
        collect_sorted_tuples(QUERIES["model_ranking_per_panel"](spark, input_dir))
        == ranking
    )
    assert collect_sorted_tuples(
        QUERIES["forecasts_side_by_side"](spark, input_dir)
    ) == [
        (1, month(0), month(3), 16, 20, 24, None, 18, None),
        (1, month(1), month(4), 8, None, 10, None, None, None),
    ]


@pytest.fixture(scope="module")
def panel():
    """Return a 60-month panel with a price shock, missing values, a late-starting series and an all-NaN series."""
    levels = pd.DataFrame(
        {name: random_walk(seed, 60) for seed, name in enumerate(SERIES)}
    )
    levels.loc[30:, "price"] *= 2
    levels.loc[[7, 41], "price"] = levels.loc[[9, 10], "oil"] = levels.loc[
        :19, "gold"
    ] = levels["stock"] = NAN
    return levels


@pytest.fixture(scope="module")
def result(spark, panel, tmp_path_factory):
    input_dir = write_inputs(
        spark,
        tmp_path_factory.mktemp("panel"),
        raw_panels=panel_records(1, **panel)[::-1],
    )
    return (
        lambda name, *key: to_pandas(QUERIES[name](spark, input_dir).drop("panel_id"))
        .set_index(list(key))
        .sort_index()
    )


def assert_close(actual, expected) -> None:
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9, atol=1e-12
    )


def growth(levels, months):
    return levels.pct_change(months, fill_method=None)


def test_cross_asset_and_macro_features(result, panel):
    ret_1m = growth(panel, 1)
    ret_3m = growth(panel, 3)
    assets = {"dollar_divergence": ret_3m["dollar"] + ret_3m["price"]}
    for name in ("oil", "gold", "equity", "aluminum", "fx", "dollar"):
        assets |= {f"{name}_return_1m": ret_1m[name], f"{name}_return_3m": ret_3m[name]}
        assets |= {
            f"{name}_accel_1m": ret_1m[name].diff(),
            f"{name}_spread": ret_3m[name] - ret_3m["price"],
        }
    actual = result("cross_asset_features", MONTH)
    assert_close(actual, pd.DataFrame(assets)[actual.columns])

    rate = panel["bond_yield"]
    output = ret_1m["manufacturing"]
    macro = [
        rate.diff(),
        rate.diff(3),
        rate.diff().diff(),
        output,
        ret_3m["manufacturing"],
        output.diff(),
    ]
    yoy_growth = growth(panel[["auto_sales", "ppi"]], 12)
    assert_close(
        result("macro_change_features", MONTH), pd.concat([*macro, yoy_growth], axis=1)
    )


def test_summaries_and_correlations(result, panel):
    summary = panel.describe().T.assign(skewness=panel.skew(), kurtosis=panel.kurt())
    assert_close(result("describe_series", "series"), summary.sort_index())
    matrix = result("correlation_matrix", "series_a", "series_b")[
        "correlation"
    ].unstack()
    assert_close(matrix, panel[sorted(SERIES)].corr())
    head_tail = result("panel_head_tail", "edge", "edge_rank")[list(SERIES)]
    assert_close(head_tail, pd.concat([panel.head(), panel.tail()[::-1]]))
    changes = result("common_month_changes", "series", MONTH)
    assert_close(changes.loc["oil"], panel[["price", "oil"]].diff().dropna())
    assert "stock" not in changes.index


def test_price_histogram_and_density(result, panel):
    prices = panel["price"].dropna().to_numpy()
    counts, edges = np.histogram(prices, 50)
    assert_close(
        result("price_histogram", "bin_no"),
        np.column_stack([edges[:-1], edges[1:], counts]),
    )
    grid = np.linspace(prices.min(), prices.max(), 200)
    density = brute_force.gaussian_kernel_density(prices, grid)
    expected = np.column_stack(
        [grid, density, density * len(prices) * np.diff(edges)[0]]
    )
    assert_close(
        result("price_density", "point_no").drop(columns="bandwidth"), expected
    )


def test_detects_return_outliers(result, panel):
    returns = growth(panel["price"], 1).dropna()
    q1, median, q3 = returns.quantile([0.25, 0.5, 0.75])
    inliers = returns[returns.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    outlier_counts = [(returns < inliers.min()).sum(), (returns > inliers.max()).sum()]
    boxplot = result("return_boxplot", "return_count").loc[len(returns)]
    assert_close(
        boxplot, [q1, median, q3, inliers.min(), inliers.max(), *outlier_counts]
    )
    extreme_months = result("extreme_months", MONTH)
    assert extreme_months.index.tolist() == [month(30)]
    assert_close(
        extreme_months,
        [
            [
                panel["price"][30],
                returns[30],
                (returns[30] - returns.mean()) / returns.std(),
            ]
        ],
    )


def test_autocorrelation(result, panel):
    changes = panel["price"].diff().dropna()
    products = np.correlate(changes - changes.mean(), changes - changes.mean(), "full")[
        len(changes) - 1 :
    ]
    acf = products[:41] / products[0]
    band = [
        0,
        *(
            1.96 * math.sqrt((1 + 2 * sum(acf[1:lag] ** 2)) / len(changes))
            for lag in range(1, 41)
        ),
    ]
    assert_close(
        result("price_autocorrelation", "lag_months")[["acf", "band"]],
        np.column_stack([acf, band]),
    )


def test_screening_and_scaling_fit_on_training_rows_only(spark, data, feature_rows):
    names = list(FEATURE_NAMES)
    train = feature_rows.query("split_name == 'train'")
    screened = (
        to_pandas(QUERIES["feature_screening"](spark, data))
        .set_index("feature_name")
        .loc[names]
    )
    correlations = train[names].corrwith(train[TARGET_RETURN])
    assert_close(
        screened[["pair_count", "correlation"]],
        pd.concat([train[names].count(), correlations], axis=1),
    )
    assert set(screened.query("is_selected").index) == set(
        correlations.abs().nlargest(15).index
    )
    scaled = to_pandas(QUERIES["scaled_design_matrix"](spark, data)).sort_values(
        ["panel_id", MONTH]
    )
    expected = brute_force.standardise(feature_rows[names], train[names])
    np.testing.assert_allclose(scaled["features"].tolist(), expected, atol=1e-9)
