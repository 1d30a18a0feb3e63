"""Custom rolling window functions, applied to every series of every panel or to histories of any length."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH
from pricehorizon.functions.arithmetic import nullify_non_finite
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.functions.rolling import (
    FrameFunction,
    if_complete,
    rolling_apply,
    rolling_frame,
)
from pricehorizon.operators.features import Feature, window_feature
from pricehorizon.operators.long_history import apply_with_lookback
from pricehorizon.operators.profile import get_numeric_series
from pricehorizon.runtime import spread


@dataclass(frozen=True)
class RollingFeature:
    """An output column ``name``, computed by applying ``function`` to the last ``rows`` values."""

    name: str
    function: FrameFunction
    rows: int = 12

    def of(self, source_col: str) -> Feature:
        """Build a feature for ``add_features`` that applies this function to one series or feature."""
        return window_feature(
            self.name,
            partial(rolling_apply, function=self.function),
            source_col,
            self.rows,
        )


def compute_rolling_features(
    panels_df: DataFrame, keys: Sequence[str], features: Sequence[RollingFeature]
) -> DataFrame:
    """Return one row per panel, numeric ``series`` and month, with a column for each rolling feature.

    The panels are shuffled once, before unpivoting. Features with the same window size share their frames,
    and each feature is planned once for all series. Non-finite results become null.
    """
    series_names = get_numeric_series(panels_df, keys)
    result_cols = _results(features, [*keys, "series", MONTH])
    values_df = nullify_non_finite(
        panels_df.select(
            *keys, MONTH, *[F.col(name).cast("double") for name in series_names]
        ),
        series_names,
    )
    frames = [
        F.struct(
            F.lit(name).alias("series"),
            *_build_frame_columns(features, name, time_ordered_window(keys)),
        )
        for name in series_names
    ]
    frames_df = spread(values_df, keys).select(
        *keys, MONTH, F.array(*frames).alias("_frames")
    )
    return nullify_non_finite(
        frames_df.select(*keys, MONTH, F.inline("_frames")).select(
            *keys, "series", MONTH, *result_cols
        )
    )


def compute_rolling_over_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    features: Sequence[RollingFeature],
) -> DataFrame:
    """Compute rolling features of ``value_col`` on ``assign_blocks`` output, where a key may be too large for one task."""
    result_cols = _results(features, [*keys, time_col])

    def add_frame_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.select("*", *_build_frame_columns(features, value_col, window))

    frames_df = apply_with_lookback(
        blocks_df,
        keys,
        time_col,
        max(feature.rows for feature in features) - 1,
        add_frame_columns,
    )
    return nullify_non_finite(frames_df.select(*keys, time_col, *result_cols))


def _build_frame_columns(
    features: Sequence[RollingFeature], value_col: str, window: WindowSpec
) -> list[Column]:
    window_sizes = sorted({feature.rows for feature in features})
    return [
        rolling_frame(F.col(value_col), window, size).alias(f"_last_{size}")
        for size in window_sizes
    ]


def _results(features: Sequence[RollingFeature], keys: Sequence[str]) -> list[Column]:
    output_names = [
        name.lower() for name in (*keys, *(feature.name for feature in features))
    ]
    if not features or len(set(output_names)) < len(output_names):
        raise ValueError(
            "Give one or more rolling functions whose names differ from each other and from the keys."
        )
    return [
        if_complete(
            F.col(f"_last_{feature.rows}"), feature.rows, feature.function
        ).alias(feature.name)
        for feature in features
    ]
