"""Ordered operators for keys whose history is too long for one task.

A plain window sends all rows of a key to one task. These operators split long histories into blocks
of similar size, regardless of how the rows are distributed over time. Blocks are processed independently,
and only a few boundary rows per block are combined across blocks. Results match those of the plain window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricehorizon.runtime import materialize, spread

BLOCK_ROWS = 5_000

# Block boundaries are broadcast, so their number is capped and large tables get larger blocks instead.
MAX_BLOCK_BOUNDARIES = 32_767


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    like: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a ``_block`` index that splits each key into consecutive blocks of about ``block_rows`` rows.

    Boundaries are sampled by hashing the key and time, so they follow the data distribution and
    are deterministic across task retries. ``like`` is an optional, cheaper DataFrame with roughly
    the same keys and times to sample the boundaries from.
    """
    like = (df if like is None else like).select(*keys, time_col)
    row_count = like.count()
    block_size = max(block_rows, 2 * row_count // MAX_BLOCK_BOUNDARIES)
    max_boundaries = min(MAX_BLOCK_BOUNDARIES, 2 * row_count // block_size + 1)
    row_hash = F.xxhash64(*keys, time_col)
    boundaries_df = (
        like.where(row_hash <= 2**64 // block_size - 2**63 - 1)
        .distinct()
        .orderBy(row_hash, *keys, time_col)
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(time_col)).alias("_cuts"))
    )
    blocks_df = df.join(F.broadcast(boundaries_df), list(keys), "left").withColumn(
        "_block", F.lit(0)
    )
    # Binary search for the number of boundaries at or before the row's time.
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        increment_sql = (
            f"if(get(_cuts, _block + {step - 1}) <= `{time_col}`, {step}, 0)"
        )
        blocks_df = blocks_df.withColumn("_block", F.expr(f"_block + {increment_sql}"))
    return blocks_df.drop("_cuts")


def apply_with_lookback(
    blocks_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which may read at most ``lookback`` preceding rows, to the output of ``assign_blocks``.

    Only a block's first ``lookback`` rows depend on earlier blocks, and only on their last ``lookback`` rows.
    These boundary rows are processed in one window per key; all other rows are processed within their block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    flagged_df = blocks_df.withColumns(
        {
            "_opens": F.row_number().over(block_window) <= lookback,
            "_closes": F.isnull(F.lead(time_col, lookback).over(block_window)),
        }
    )
    interior_df = transform(flagged_df, block_window).where("NOT _opens")
    boundary_df = transform(
        flagged_df.where("_opens OR _closes"),
        Window.partitionBy(*keys).orderBy(time_col),
    ).where("_opens")
    return interior_df.unionByName(boundary_df).drop("_block", "_opens", "_closes")


def with_positions(
    blocks_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    mean_of: str,
    size: int = 0,
) -> DataFrame:
    """Add a zero-based ``position``, the key's ``length`` and its ``mean`` of ``mean_of`` to ``assign_blocks`` output.

    Positions within each block are offset by the cumulative row count of the preceding blocks.
    Pass the total row count as ``size`` to keep the per-task sort bounded as the data grows.
    """
    key_window = Window.partitionBy(*keys).orderBy("_block")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_stats_df = blocks_df.groupBy(*keys, "_block").agg(
        F.count("*").alias("size"), F.sum(mean_of).alias("total")
    )
    offsets_df = block_stats_df.select(
        *keys,
        "_block",
        (F.sum("size").over(key_window) - F.col("size")).alias("position"),
        F.sum("size").over(full_window).alias("length"),
        (F.sum("total").over(full_window) / F.sum("size").over(full_window)).alias(
            "mean"
        ),
    )
    position_in_block = (
        F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(time_col)) - 1
    )
    joined_df = spread(blocks_df, [*keys, "_block"], size).join(
        offsets_df, [*keys, "_block"]
    )
    return joined_df.withColumn("position", F.col("position") + position_in_block).drop(
        "_block"
    )


def forward_fill_blocks(
    blocks_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Forward-fill ``value_col`` per key into ``filled_value``, recording its source time in ``filled_from``.

    Expects the output of ``assign_blocks``. Each block gets one seed row holding the last value from earlier blocks.
    """
    fill_cols = ("filled_from", "filled_value")
    values_df = blocks_df.withColumns(
        {
            "filled_from": F.when(F.isnotnull(value_col), F.col(time_col)),
            "filled_value": F.col(value_col),
        }
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        values_df.groupBy(*keys, "_block")
        .agg(*[F.max_by(name, "filled_from").alias(name) for name in fill_cols])
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding_blocks_window)
                for name in fill_cols
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first(time_col), F.asc_nulls_last("filled_from"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        values_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in fill_cols
            }
        )
        .where(F.isnotnull(time_col))
        .drop("_block")
    )


def asof_join(
    df: DataFrame,
    quotes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Join each row to its key's latest quote at or before its time, as ``filled_value`` and ``filled_from``.

    Lookups are deduplicated, so each distinct key and time is resolved only once.
    """
    lookup_keys_df = (
        df.select(*keys, time_col).distinct().withColumn("_asked", F.lit(True))
    )
    combined_df = materialize(
        quotes_df.select(*keys, time_col, value_col).unionByName(
            lookup_keys_df, allowMissingColumns=True
        )
    )
    filled_df = forward_fill_blocks(
        assign_blocks(combined_df, keys, time_col, block_rows=block_rows),
        keys,
        time_col,
        value_col,
    )
    return df.join(
        filled_df.where("_asked").drop("_asked", value_col), [*keys, time_col], "left"
    )
