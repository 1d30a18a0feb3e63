"""Tiled correlation of a subset of series against all series, using pairwise-complete monthly observations.

Both sides are hash-partitioned into a small number of bounded-size blocks, since each series is replicated once
per block of the other side. Each task splits its two blocks into tiles. For each pair of tiles, products of the
value matrices and validity masks compute every pair's sums over its overlapping months at once, and the task
emits only candidate pairs.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehorizon.runtime import spread

SERIES_PER_TILE = 1024

# Use one tile per block until a side has _FEW_BLOCKS blocks, then grow each block up to _MOST_TILES tiles.
_FEW_BLOCKS, _MOST_TILES = 4, 32

# Sums of products lose precision, so also keep pairs within this tolerance of the threshold or of zero variance.
_ROUNDING_TOLERANCE = 1e-7


def find_candidate_pairs(
    query_df: DataFrame,
    histories_df: DataFrame,
    min_months: int,
    min_correlation: float,
    tile_size: int = SERIES_PER_TILE,
) -> DataFrame:
    """Return the distinct pairs that may meet both ``min_months`` and ``min_correlation``.

    Each pair includes a series from ``query_df`` and is ordered so that ``history_no_a < history_no_b``.
    Both inputs must be materialized and contain ``history_no``, ``first`` (the start month number) and
    ``values`` (the monthly values from that month onward).
    """
    block_counts = [
        _block_count(df.count(), tile_size) for df in (query_df, histories_df)
    ]

    def group_by_block_pair(df: DataFrame, axis: int) -> DataFrame:
        block_ids = [
            F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in block_counts
        ]
        block_ids[axis] = F.pmod(F.xxhash64("history_no"), block_counts[axis]).cast(
            "int"
        )
        blocks_df = df.select(
            "history_no",
            "first",
            "values",
            block_ids[0].alias("row"),
            block_ids[1].alias("column"),
        )
        return spread(blocks_df, ["row", "column"]).groupBy("row", "column")

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        matrices = list(_align_tiles(left, right))
        candidates = [np.empty((0, 2), int)]
        for offsets in product(
            *(range(0, len(matrix), tile_size) for matrix in matrices)
        ):
            tiles = (
                matrix[offset : offset + tile_size]
                for matrix, offset in zip(matrices, offsets)
            )
            candidates.append(
                np.column_stack(
                    _find_candidate_indices(*tiles, min_months, min_correlation)
                )
                + offsets
            )
        indices = np.concatenate(candidates).T
        left_ids, right_ids = (
            block["history_no"].to_numpy()[idx]
            for block, idx in zip((left, right), indices)
        )
        return pa.table(
            {
                "history_no_a": np.minimum(left_ids, right_ids),
                "history_no_b": np.maximum(left_ids, right_ids),
            }
        )

    pairs_df = (
        group_by_block_pair(query_df, 0)
        .cogroup(group_by_block_pair(histories_df, 1))
        .applyInArrow(compare_blocks, "history_no_a long, history_no_b long")
    )
    return pairs_df.where("history_no_a < history_no_b").distinct()


def _block_count(series_count: int, tile_size: int) -> int:
    tile_count = max(math.ceil(series_count / tile_size), 1)
    return max(min(tile_count, _FEW_BLOCKS), math.ceil(tile_count / _MOST_TILES))


def _align_tiles(*tiles: pa.Table) -> Iterator[np.ndarray]:
    """Yield each tile as a series-by-month matrix over the month range common to all tiles, with NaN for gaps.

    Each series is centered on its median and divided by its maximum absolute value to keep sums accurate and finite.
    """
    series_by_tile = [
        list(zip(tile["first"].to_pylist(), tile["values"].to_numpy()))
        for tile in tiles
    ]
    start = max(min((first for first, _ in tile), default=0) for tile in series_by_tile)
    end = min(
        max((first + len(values) for first, values in tile), default=0)
        for tile in series_by_tile
    )
    for tile in series_by_tile:
        matrix = np.full((len(tile), max(end - start, 0)), np.nan)
        for row, (first, values) in zip(matrix, tile):
            centered = (values - np.nanmedian(values))[
                max(start - first, 0) : max(end - first, 0)
            ]
            row[max(first - start, 0) :][: len(centered)] = centered / np.nanmax(
                np.abs(values)
            )
        yield matrix


def _find_candidate_indices(
    left: np.ndarray, right: np.ndarray, min_months: int, min_correlation: float
) -> tuple:
    (x, mask_x), (y, mask_y) = (
        (np.nan_to_num(tile), np.isfinite(tile).astype(float))
        for tile in (left, right.T)
    )
    month_counts = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    squares_x = month_counts * ((x * x) @ mask_y)
    squares_y = month_counts * (mask_x @ (y * y))
    scaled_var_product = np.maximum(squares_x - sum_x**2, 0) * np.maximum(
        squares_y - sum_y**2, 0
    )
    threshold = min_correlation * np.sqrt(
        scaled_var_product
    ) - _ROUNDING_TOLERANCE * np.sqrt(squares_x * squares_y)
    return np.nonzero(
        (month_counts >= min_months)
        & (month_counts * (x @ y) - sum_x * sum_y > threshold)
    )
