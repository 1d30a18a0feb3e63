import time
from pathlib import Path

import pytest

from pricehorizon.llm.steps import settle, settle_as_table


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("store", [settle, settle_as_table])
def test_materialized_step_releases_shuffle_files(spark, store):
    existing_files = list_shuffle_files(spark)
    counts_df = (
        spark.range(0, 1000, 1, 2).selectExpr("id % 7 AS key").groupBy("key").count()
    )
    assert len(store(counts_df).collect()) == 7
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.05)
