"""Tests for the row sample used to compute bin edges for tree models."""

from unittest import mock

from pricehorizon.models import binned_boosting


def test_sample_deduplicates_rows_without_full_table_shuffle(spark):
    df = (
        spark.range(0, 120_000, 1, 2)
        .selectExpr("double(id % 30000) AS f0")
        .selectExpr("*", "xxhash64(*) AS content")
    )
    expected = df.distinct().orderBy("content").limit(10_000).toArrow()
    with mock.patch.object(
        type(df), "distinct", autospec=True, side_effect=type(df).distinct
    ) as distinct_spy:
        assert binned_boosting._sample_for_bin_edges(df, 120_000) == expected
    shuffled_dfs = [call.args[0] for call in distinct_spy.call_args_list]
    assert (
        max(
            shuffled_df.count()
            for shuffled_df in shuffled_dfs
            if "f0" in shuffled_df.columns
        )
        == 40_000
    )
