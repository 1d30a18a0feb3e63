"""Tests that partition sizes stay bounded as the input table grows."""

from pricehorizon import runtime
from pricehorizon.operators.long_history import with_positions
from pricehorizon.operators.transactions import compute_price_indicators
from tests.support import collect_sorted_tuples


def test_with_positions_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 50)
    blocks_df = spark.range(1000).selectExpr(
        "id % 2 AS key", "id AS at", "int(id DIV 20) AS _block", "1D AS value"
    )
    positions_df = with_positions(blocks_df, ["key"], "at", "value", size=1000)
    assert positions_df.rdd.getNumPartitions() == 20
    assert collect_sorted_tuples(positions_df, "at", "position") == [
        (i, i // 2) for i in range(1000)
    ]


def test_transaction_gap_filling_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 50)
    sales_df = spark.range(1000).selectExpr(
        "id DIV 2 AS key", "make_date(2020 + id % 2, 1, 1) AS day", "1D AS amount"
    )
    prices_df = compute_price_indicators(sales_df, ["key"], "day", "amount")
    assert prices_df.rdd.getNumPartitions() == 20 and prices_df.count() == 500 * 13
