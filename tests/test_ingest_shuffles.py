"""Tests that the ingest job shuffles the monthly source aggregates once and reuses them for both outputs."""

from unittest import mock

import pytest

from pricehorizon.jobs.ingest import run_ingest
from pricehorizon.operators import feeds
from tests.support import SimulatedCrash


def test_cached_monthly_aggregates_stay_partitioned_by_source(
    spark, awkward_data, tmp_path, capsys
):
    def explain_and_stop(entries_df, monthly_df, series):
        monthly_df.groupBy(*feeds.SOURCE_KEYS).count().explain()
        raise SimulatedCrash

    patches = {
        "monthly_panels": explain_and_stop,
        "silent_entries": mock.Mock(side_effect=SimulatedCrash),
    }
    with mock.patch.multiple(feeds, **patches), pytest.raises(SimulatedCrash):
        run_ingest(spark, awkward_data, str(tmp_path))
    downstream_plan, cache_scan, _ = capsys.readouterr().out.partition(
        "InMemoryTableScan"
    )
    assert cache_scan and "Exchange" not in downstream_plan
