"""Tests that stored panels match a fresh ingest after any change to the studies or the catalog."""

import queue

import pytest
from pricehorizon.jobs.streams import run_stream
from pricehorizon.operators.versions import diff_snapshots
from pricehorizon.plans.feeds_sql import INGEST_MONTHLY_PANELS
from pricehorizon.runtime import create_small_dataframe
from tests.support import (
    parse_date,
    parse_timestamp,
    month,
    table,
    collect_sorted_tuples,
)

STUDIES = [
    (1, None, None, None),
    (2, None, parse_date("2020-02-15"), parse_date("2020-09-10")),
    (3, None, None, None),
]
CATALOG = [
    (1, "price", "market", "OWN"),
    (1, "oil", "macro", "BRENT"),
    (2, "price", "market", "OWN"),
    (3, "equity", "market", "INDEX"),
]


def make_bar(
    source_id: str,
    month_offset: int,
    close: float,
    adjusted_close: float | None = None,
    loaded_at: str = "2024-01-01",
):
    return (
        source_id,
        parse_timestamp(f"{month(month_offset).replace(day=20)}"),
        close,
        adjusted_close,
        parse_timestamp(loaded_at),
    )


def test_snapshot_diff_ignores_float_noise_but_detects_null_changes(spark):
    def make_snapshot(*records):
        return create_small_dataframe(spark, records, "id int, x double, y double")

    before_df = make_snapshot(
        (1, 1e12, None), (2, 1e12, None), (3, 0.0, None), (4, 1.0, 1.0), (5, None, None)
    )
    after_df = make_snapshot(
        (1, 1e12 + 1, None),
        (2, 1e12 + 1e4, None),
        (3, 0.0, 0.0),
        (5, None, None),
        (6, None, None),
    )
    change_kinds = [
        kind
        for _, kind in collect_sorted_tuples(
            diff_snapshots(before_df, after_df, ["id"]), "id", "change_kind"
        )
    ]
    assert change_kinds == [
        "unchanged",
        "updated",
        "updated",
        "deleted",
        "unchanged",
        "inserted",
    ]
