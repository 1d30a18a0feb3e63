"""Tests that partition sizes for sorting sources and studies stay bounded as the feeds grow."""

from pricehorizon import runtime
from pricehorizon.operators import feeds
from tests.support import parse_timestamp, month, table


def test_source_and_study_partition_counts_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 300)
    catalog_df = table(
        spark,
        "series_catalog",
        [(study_id, "oil", "macro", str(study_id)) for study_id in range(10)],
    )
    studies_df = table(
        spark, "studies", [(study_id, None, None, None) for study_id in range(10)]
    )
    observations_df = spark.range(0, 3000, 1, 2).selectExpr(
        "string(id % 10) AS source_id",
        f"add_months(DATE '{month(-240)}', int(id DIV 10)) AS obs_date",
        "1D AS obs_value",
        "TIMESTAMP_NTZ '2025-01-01' AS loaded_at",
    )
    bars_df = table(
        spark,
        "market_bars",
        [
            (
                "OWN",
                parse_timestamp("2020-01-02"),
                1.0,
                None,
                parse_timestamp("2025-01-01"),
            )
        ],
    )
    monthly_df = feeds.aggregate_source_months(
        feeds.union_feeds(bars_df, observations_df)
    )
    aligned_df = feeds.align_monthly_series(
        feeds.get_catalog_entries(catalog_df, studies_df), monthly_df
    )
    assert (monthly_df.rdd.getNumPartitions(), aligned_df.rdd.getNumPartitions()) == (
        11,
        10,
    )
    assert aligned_df.where("oil = 1").count() == 3000
