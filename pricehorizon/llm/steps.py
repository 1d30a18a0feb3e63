"""Helpers for multi-stage jobs: checkpointing, partition sizing and distributed prefix sums."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pricehorizon.runtime import materialize, get_shuffle_partitions, new_work_dir
from pricehorizon.sources.tables import write_table

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark clean up the upstream shuffle files.

    This limits a multi-stage job's local disk usage to that of its largest step, rather than the sum of all steps.
    """
    # Spark reads this setting when the DataFrame is created, not when it is executed.
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        cleanup_enabled_df = rows.select("*")
    return materialize(cleanup_enabled_df)


def settle_as_table(rows: DataFrame) -> DataFrame:
    """Like ``settle``, but write Parquet, which is far more compact for large numbers of narrow rows.

    The table persists after the job ends. Call this once per iteration of an iterative join: a checkpoint
    inherits its plan's size estimate, which each join multiplies until the huge values slow query planning
    by minutes, whereas a table reports its actual size.
    """
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(rows, new_work_dir(rows.sparkSession, "step"), "rows")


def estimate_partition_count(
    rows: DataFrame, row_size: Column, size_per_partition: int
) -> int:
    """Return enough partitions to limit the total ``row_size`` of each to roughly ``size_per_partition``."""
    total_size = rows.agg(F.sum(row_size)).first()[0] or 0
    return max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(total_size / size_per_partition),
    )


def with_prefix_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_before``, the exclusive prefix sum per group, for each value column.

    Group columns must not be null. Rows are range-partitioned, summed within each partition and then offset by
    the totals of the preceding partitions, so the window over a whole group only handles one row per partition.
    """

    def exclusive_sum(name: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *group_cols, *order_cols
    )
    with_range_id = settle(partitioned.withColumn("_range", F.spark_partition_id()))
    keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    range_window = Window.partitionBy(*keys).orderBy(*order_cols)
    totals = with_range_id.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = totals.select(
        *keys,
        *(
            exclusive_sum(name, group_window).alias(f"{name}_before")
            for name in value_cols
        ),
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before") + exclusive_sum(name, range_window)
        for name in value_cols
    }
    return with_range_id.join(offsets, keys).withColumns(prefix_sums).drop("_range")
