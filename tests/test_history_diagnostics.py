"""Tests that diagnostics merged from tiles match those computed locally on the full series."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pricehorizon.jobs.bar_diagnostics import run_bar_diagnostics
from pricehorizon.operators.bars import current_bars
from pricehorizon.operators.history_diagnostics import (
    HistoryDiagnostics,
    autocorrelation_table,
    partial_autocorrelation_table,
    unit_root_table,
)
from pricehorizon.plans.bars import diagnose_bar_histories
from pricehorizon.sources.tables import read_table
from tests import brute_force
from tests.support import NAN, to_pandas, parse_timestamp, random_walk, write_inputs


def assert_equals_brute_force(actual, closes: pd.Series) -> None:
    changes = closes.diff().dropna().to_numpy()
    for form, values in (("level", closes.dropna().to_numpy()), ("change", changes)):
        expected_adf = brute_force.dickey_fuller(values - values[:1]) or (NAN, NAN)
        actual_stats = np.array(
            [actual[f"{form}_{name}"] for name in ("count", "lags", "adf_stat")], float
        )
        np.testing.assert_allclose(
            actual_stats, [len(values), *expected_adf], rtol=1e-9, atol=1e-9
        )
    if len(changes) < 2 or np.ptp(changes) < 1e-9:
        assert actual.acf is None and actual.pacf is None
        return
    centred = changes - changes.mean()
    count = len(changes)
    acf = np.array(
        [centred[lag:] @ centred[: count - lag] for lag in range(min(41, count))]
    ) / (centred @ centred)
    pacf = (
        [
            brute_force.yule_walker_last_coefficient(acf, lag)
            for lag in range(min(41, count // 2))
        ]
        if count >= 4
        else None
    )
    assert actual.acf == pytest.approx(acf, abs=1e-9) and actual.pacf == (
        pacf and pytest.approx(pacf, abs=1e-9)
    )


def assert_all_sources_match_brute_force(spark, data_dir: str, diagnostics_df) -> None:
    bars_by_source = (
        to_pandas(current_bars(read_table(spark, data_dir, "market_bars")))
        .sort_values("bar_ts")
        .groupby("source_id")
    )
    rows = diagnostics_df.collect()
    assert sorted(row.source_id for row in rows) == sorted(bars_by_source.groups)
    for row in rows:
        assert_equals_brute_force(
            row, bars_by_source.get_group(row.source_id)["close_price"]
        )


def test_all_sources_including_hot_key_match_brute_force(spark, data):
    assert_all_sources_match_brute_force(
        spark, data, diagnose_bar_histories(spark, data)
    )


def test_multi_tile_history_with_missing_values_matches_brute_force(spark):
    closes = pd.Series(
        1e9 + np.convolve(random_walk(3, 9000, 0.01), [1, 0.6, -0.4, 0.3], "valid")
    )
    closes = closes.mask(np.random.default_rng(4).random(len(closes)) < 0.05)
    df = spark.createDataFrame(
        closes.reset_index().assign(key=1), "time bigint, x double, key int"
    ).repartition(5)
    [actual] = (
        HistoryDiagnostics(["key"], "time", "x", tile_rows=300, fan_in=3)
        .of(df)
        .collect()
    )
    assert actual.level_lags > 0
    assert_equals_brute_force(actual, closes)


def test_untestable_sources_are_reported_without_blocking_others(spark, tmp_path):
    histories = {
        "GOOD": random_walk(1, 50),
        "EMPTY": [NAN, None],
        "ONE": [1.0],
        "SHORT": [1.0, 3.0, 2.0, 7.0],
        "FLAT": [2.5] * 40,
        "HOLED": [value for close in random_walk(2, 30) for value in (close, None)],
    }
    start = parse_timestamp("2020-01-01")
    bars = [
        (source_id, start + datetime.timedelta(hours=hour), close, None, start)
        for source_id, closes in histories.items()
        for hour, close in enumerate(closes)
    ]
    data_dir = write_inputs(spark, tmp_path, market_bars=bars)
    assert_all_sources_match_brute_force(
        spark, data_dir, run_bar_diagnostics(spark, data_dir, data_dir)
    )
    reasons_pdf = pd.read_parquet(tmp_path / "untested_sources").sort_values(
        "form", ascending=False
    )
    assert reasons_pdf.groupby("source_id")["reason"].agg(list).to_dict() == {
        "EMPTY": ["no_values"] * 2,
        "ONE": ["too_short", "no_values"],
        "SHORT": ["too_short"] * 2,
        "FLAT": ["constant_or_predictable"] * 2,
        "HOLED": ["no_values"],
    }
