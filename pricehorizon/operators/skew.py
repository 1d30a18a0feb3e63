"""Skew-resistant joins and rankings that stay distributed when one key holds much of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.runtime import (
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
    spread,
)

# Hot key lists are broadcast, so their length is capped. A key excluded by the cap holds at
# most 1 / MAX_HOT_KEYS of the rows and takes the regular path, with the same result.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 10_000


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each key as ``load``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("load"))


def find_hot_keys(loads: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with the highest ``load`` above ``threshold``, capped so that the result can be broadcast."""
    return (
        loads.where(F.col("load") > threshold)
        .orderBy(F.desc("load"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    loads: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    size: int = 0,
) -> DataFrame:
    """Perform an inner or left equi-join, salting each hot key of ``rows`` to split it across several tasks.

    A hot key's rows are salted by a hash of ``spread_by`` and its ``lookup_df`` rows are replicated for
    every salt value. Pass ``loads`` to estimate the work per key more cheaply than by counting ``rows``.
    Adaptive query execution does not cover this case: it splits neither joins that follow an aggregate
    nor keys with small input and large output. ``size`` determines the number of tasks, as in ``spread``.
    """
    loads = count_rows_per_key(rows, keys) if loads is None else loads
    hot_key_salt_count = F.least(
        F.ceil(F.col("load") / rows_per_salt),
        F.lit(4 * get_shuffle_partitions(rows.sparkSession)),
    )
    hot_keys_df = F.broadcast(
        find_hot_keys(loads, keys, rows_per_salt).select(
            *keys, hot_key_salt_count.alias("_salts")
        )
    )
    salt_count = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = with_salt(rows, F.pmod(F.xxhash64(spread_by), salt_count))
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted_keys = [*keys, "_salt"]
    return (
        spread(salted_df, salted_keys, size)
        .join(replicated_df, salted_keys, how)
        .drop("_salt")
    )


def add_global_rank(
    rows: DataFrame, order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a one-based global row number, sorted by ``order``, without moving all rows to a single partition.

    Rows are range-partitioned, sorted and materialized; each partition is then offset by the preceding row count.
    """
    # Materialize first: a global sort reads its input twice, the first time to sample the range boundaries.
    sorted_df = materialize(rows).orderBy(*order)
    position_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    offsets, cumulative_count = [], 0
    for partition_id, first_row_id, row_count in sorted(
        indexed_df.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    ):
        offsets.append((partition_id, cumulative_count + 1 - first_row_id))
        cumulative_count += row_count
    offsets_df = create_small_dataframe(
        rows.sparkSession, offsets, "_part int, _offset bigint"
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_part")
    return joined_df.select(
        *rows.columns, (F.col("_place") + F.col("_offset")).alias(rank_col)
    )
