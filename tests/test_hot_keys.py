"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.operators import skew
from pricehorizon.operators.bars import TICKER, TIME, current_bars, with_indicators
from pricehorizon.operators.long_history import (
    asof_join,
    forward_fill_blocks,
    assign_blocks,
    apply_with_lookback,
)
from pricehorizon.runtime import create_small_dataframe
from pricehorizon.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    to_pandas,
    parse_timestamp,
    session_settings,
    collect_sorted_tuples,
)

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """A skewed DataFrame of 9,000 rows: a third have key 0 and roughly 1% have a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 500 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(600).selectExpr("id DIV 2 AS key", "id AS found")
    salted_df = skew.salted_join(
        lopsided, lookup_df, ["key"], spread_by="id", how=how, rows_per_salt=10
    )
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        lopsided.join(lookup_df, "key", how)
    )


def test_salted_join_returns_all_rows_when_hot_key_limit_is_exceeded(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    lookup_df = spark.range(500).withColumnRenamed("id", "key")
    salted_df = skew.salted_join(
        lopsided, lookup_df, ["key"], spread_by="id", rows_per_salt=3
    )
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        lopsided.join(lookup_df, "key")
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(500).withColumnRenamed("id", "key")
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        joined_df = skew.salted_join(
            lopsided, lookup_df, ["key"], spread_by="id", rows_per_salt=100
        )
        joined_pdf = to_pandas(joined_df.withColumn("task", F.spark_partition_id()))
    assert joined_pdf.query("key == 0")["task"].value_counts().max() < 1000


def test_global_rank_is_consecutive_across_partitions(spark, lopsided):
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        ranked_pdf = to_pandas(
            skew.add_global_rank(
                lopsided.dropna(), [F.desc("key"), F.col("id")], "rank"
            )
        )
    sorted_pdf = ranked_pdf.sort_values(["key", "id"], ascending=[False, True])
    assert sorted_pdf["rank"].tolist() == list(range(1, len(ranked_pdf) + 1))


@pytest.mark.parametrize("block_rows", [1, 7, 40])
def test_results_are_independent_of_block_size(spark, awkward_data, block_rows):
    bars_df = current_bars(read_table(spark, awkward_data, "market_bars"))
    blocks_df = assign_blocks(bars_df, TICKER, TIME, block_rows=block_rows)
    window = time_ordered_window(TICKER, TIME)
    indicators_df = apply_with_lookback(blocks_df, TICKER, TIME, 12, with_indicators)
    assert_same_rows(
        to_pandas(indicators_df),
        to_pandas(with_indicators(bars_df, window)),
        tolerance=0,
    )
    filled_df = bars_df.withColumn(
        "filled_value", F.last("close_price", ignorenulls=True).over(window)
    )
    assert_same_rows(
        to_pandas(
            forward_fill_blocks(blocks_df, TICKER, TIME, "close_price").drop(
                "filled_from"
            )
        ),
        to_pandas(filled_df),
    )


def test_subsecond_burst_is_split_into_ordered_blocks(lopsided):
    ticks_df = lopsided.withColumn("at", F.timestamp_micros("id"))
    hot_key_pdf = (
        to_pandas(assign_blocks(ticks_df, ["key"], "at", block_rows=50))
        .query("key == 0")
        .sort_values("id")
    )
    assert (
        len(hot_key_pdf) == ticks_df.where("key = 0").count()
        and hot_key_pdf["_block"].is_monotonic_increasing
    )
    assert hot_key_pdf["_block"].value_counts().max() < 500


@pytest.mark.parametrize("block_rows", [1, 100])
def test_asof_join_matches_equal_but_not_later_timestamps(spark, block_rows):
    noon = parse_timestamp("2020-01-05 12:00")
    later = parse_timestamp("2020-01-05 12:00:00.000001")
    left_records = [
        (1, "a", parse_timestamp("2020-01-05")),
        (2, "a", noon),
        (3, "a", noon),
        (4, "a", parse_timestamp("2031-01-01")),
    ]
    left_df = create_small_dataframe(
        spark, [*left_records, (5, None, noon)], "id int, key string, at timestamp_ntz"
    )
    quotes_df = create_small_dataframe(
        spark,
        [("a", noon, 1.0), ("a", later, 2.0)],
        "key string, at timestamp_ntz, quote double",
    )
    joined_df = asof_join(left_df, quotes_df, ["key"], "at", "quote", block_rows)
    assert collect_sorted_tuples(joined_df, "id", "filled_value") == [
        (1, None),
        (2, 1.0),
        (3, 1.0),
        (4, 2.0),
        (5, None),
    ]
