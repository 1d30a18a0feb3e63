"""Tests that streams converge to the batch result despite out-of-order rows and mid-batch failures."""

import random

import pytest

from pricehorizon.columns import MONTH
from pricehorizon.jobs.streams import LIVE_TABLES, run_stream
from pricehorizon.plans import streams_sql
from pricehorizon.streaming.panels import live_return_alerts, quarantine_table
from pricehorizon.streaming.replay import replay_table
from tests.awkward_tables import generate_all_tables
from tests.support import (
    parse_timestamp,
    month,
    panel_records,
    collect_sorted_tuples,
    write_inputs,
)

REFERENCE_QUERIES = {
    "monthly_closes": streams_sql.STREAM_MONTHLY_BARS,
    "indicator_board": streams_sql.STREAM_LATEST_INDICATORS,
    "current_panels": streams_sql.STREAM_MONTHLY_PANELS,
    "file_months": streams_sql.STREAM_PANEL_FILES,
    "return_alerts": streams_sql.STREAM_EXTREME_RETURNS,
    "monthly_accuracy": streams_sql.STREAM_FORECAST_ERRORS,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows as new input files and runs the named stream until it catches up."""
    return lambda table_name, **rows_by_table: run_stream(
        spark,
        write_inputs(spark, tmp_path / "in", **rows_by_table),
        str(tmp_path),
        table_name,
    )


def get_latest_per_panel(df):
    return df.sort_values(MONTH).groupby("panel_id").tail(1)


def test_late_arriving_month_retracts_alert(deliver):
    records = panel_records(1, price=[10, *[100, 101] * 8, 120])
    assert collect_sorted_tuples(
        deliver("return_alerts", raw_panels=records[1:]), MONTH
    ) == [(month(17),)]
    assert deliver("return_alerts", raw_panels=records[:1]).isEmpty()


def test_forecast_is_scored_once_price_arrives_and_can_be_retracted(deliver):
    records = panel_records(1, price=[10, 10, 10, 15])
    forecast = (1, month(0), "trend", 0.25, parse_timestamp("2020-02-01"))
    assert deliver(
        "monthly_accuracy", forecast_log=[forecast], raw_panels=records[:3]
    ).isEmpty()
    assert collect_sorted_tuples(
        deliver("monthly_accuracy", raw_panels=records[3:])
    ) == [("trend", month(3), 1, -0.25, 0.25, 0.25)]
    assert deliver(
        "monthly_accuracy",
        forecast_log=[(*forecast[:3], None, parse_timestamp("2020-09-01"))],
    ).isEmpty()


def test_resent_file_replaces_previous_rows_and_invalid_input_is_quarantined(
    spark, deliver, tmp_path
):
    # Synthetic input files, some deliberately corrupted.
    contents = [
        "Date,price\n2020-01-01,1\n2020-02-01,2",
        "Date,price\n2020-02-01,3\n2020-03-01,x",
        "price\n4",
    ]
    original, resent, malformed = (
        (i, "a.csv", parse_timestamp(str(month(i))), content)
        for i, content in enumerate(contents)
    )
    assert deliver("file_months", panel_files=[original]).count() == 2
    assert collect_sorted_tuples(
        deliver("file_months", panel_files=[resent, malformed]), MONTH, "price"
    ) == [(month(1), 3.0)]
    assert collect_sorted_tuples(
        quarantine_table(spark, str(tmp_path)).read().drop("file_path")
    ) == [
        (1, 3, "bad_number", "2020-03-01,x"),
        (2, 0, "no_date", "price\n4"),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_produces_multiple_micro_batches(spark, tmp_path, files):
    rows = generate_all_tables()["raw_panels"]
    for file_idx in range(files):
        write_inputs(spark, tmp_path, raw_panels=rows[file_idx::files])
    stream_df = replay_table(
        spark, str(tmp_path), "raw_panels", str(tmp_path / "staging")
    )
    query = live_return_alerts(stream_df, str(tmp_path)).start(availableNow=True)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(rows)
    assert (tmp_path / "staging").exists() == (files == 1)
