"""Tests for boosting on blocks memory-mapped from the shared directory, and for batching passes into Spark jobs."""

import gc
import os
import time
from functools import partial
from unittest import mock

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, TARGET_RETURN
from pricehorizon.models import binned_boosting, trees
from pricehorizon.models.block_files import ScratchFolder, is_mounted
from pricehorizon.models.passes import Passes
from pricehorizon.models.trees import Booster
from pricehorizon.operators.splits import Period
from pricehorizon.runtime import materialize, run_concurrently
from tests.support import collect_sorted_tuples

BOOSTER = Booster(
    ["a", "b", "c"],
    trees=5,
    learning_rate=0.5,
    max_depth=3,
    row_share=0.8,
    feature_share=0.6,
)


@pytest.fixture(scope="module")
def table(spark):
    feature_exprs = "randn(1) AS a", "randn(10) AS b", "randn(20) AS c"
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "id", f"DATE '2020-01-01' AS {MONTH}", *feature_exprs
    )
    return materialize(
        df.withColumn(TARGET_RETURN, F.expr("a - abs(b) + 0.5 * randn(30)"))
    )


def fit_and_predict(df) -> list[tuple]:
    with mock.patch.object(trees, "_BLOCK_VALUES", 4000):
        return collect_sorted_tuples(
            BOOSTER.fit(Period.of(df)).predict(df, "guess"), "id", "guess"
        )


def test_mmap_blocks_skip_persist_and_match_cached_blocks(table):
    with mock.patch.object(RDD, "persist", side_effect=AssertionError):
        mmap_predictions = fit_and_predict(table)
    with mock.patch.multiple(
        binned_boosting, is_mounted=lambda spark: False, _TREES_PER_CHECKPOINT=2
    ):
        assert fit_and_predict(table) == mmap_predictions


def test_two_stage_histogram_aggregation_matches_single_stage(table):
    with mock.patch.object(binned_boosting, "_FAN_IN", 1):
        two_stage_predictions = fit_and_predict(table)
    assert two_stage_predictions == fit_and_predict(table)


def test_residual_update_is_idempotent_on_task_retry(tmp_path):
    blocks_dir, fit_dir = tmp_path, tmp_path / "fit"
    fit_dir.mkdir()
    block = (
        np.zeros((1, 2), np.uint8),
        np.array([10.0, 20.0]),
        np.zeros(2, np.uint64),
        np.ones(2, bool),
    )
    [block_id] = binned_boosting._save_block(blocks_dir, 0, [block])
    for tree_count in (1, 1, 2, 2, 3, 3, 4, 4):
        residuals = binned_boosting._measure_mapped(
            lambda arrays: arrays[1],
            blocks_dir,
            fit_dir,
            tree_count,
            ([None], [1.0]),
            block_id,
        )
        assert residuals.tolist() == [10 - tree_count, 20 - tree_count]
    assert len(list(fit_dir.iterdir())) == 2


def test_scratch_folder_is_deleted_on_garbage_collection(spark):
    assert is_mounted(spark)
    live_folder = ScratchFolder(spark, "blocks")
    collected_path = ScratchFolder(spark, "blocks").path
    gc.collect()
    assert os.path.isdir(live_folder.path) and not os.path.exists(collected_path)


def test_scheduler_batches_concurrent_passes_into_bounded_jobs_and_routes_results(
    spark,
):
    def slow_task(result: tuple) -> tuple:
        time.sleep(0.1)
        return result

    scheduler = Passes(spark.sparkContext, job_size=5)
    expected = [
        [(fit_id, block_id) for block_id in range(1 + fit_id % 3)]
        for fit_id in range(16)
    ]
    fits = [
        partial(
            scheduler.collect, [partial(slow_task, result) for result in results], 1
        )
        for results in expected
    ]
    with mock.patch.object(scheduler, "_run", wraps=scheduler._run) as run_spy:
        assert run_concurrently(spark, fits) == expected
    assert 1 < max(len(call.args[0]) for call in run_spy.call_args_list) <= 5


def test_job_failure_does_not_block_pending_passes(spark):
    scheduler = Passes(spark.sparkContext, job_size=5)
    with mock.patch.object(scheduler, "spread", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_concurrently(spark, [partial(scheduler.collect, [int], 1)] * 8)
    assert scheduler.collect([int], 1) == [0]
