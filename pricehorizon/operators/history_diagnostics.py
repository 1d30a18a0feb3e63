"""Unit-root tests and autocorrelations of series that are too long for one task.

A series is split into tiles that overlap by the maximum lag. Each tile is reduced to the R factor of its
regression matrix and its sums of lagged products. R factors are merged by a QR factorisation of their stack
(TSQR), which is as accurate as factorising all rows at once, so Spark tree-reduces the tiles with bounded fan-in.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricehorizon.columns import NOISE_TOLERANCE
from pricehorizon.functions.arithmetic import nullify_non_finite
from pricehorizon.functions.indicators import difference
from pricehorizon.operators import stationarity
from pricehorizon.operators.autocorrelation import MAX_LAG, NORMAL_95, durbin_levinson
from pricehorizon.operators.long_history import (
    BLOCK_ROWS,
    assign_blocks,
    apply_with_lookback,
    with_positions,
)
from pricehorizon.runtime import materialize, spread

SERIES_FORMS = ("level", "change")

_BATCH_ROWS = 8_192
_ADF_RESULT_FIELDS = {
    "count": pa.int64(),
    "lags": pa.int32(),
    "adf_stat": pa.float64(),
    "p_value": pa.float64(),
    "stationary": pa.bool_(),
}
_DIAGNOSTICS_SCHEMA = pa.schema(
    {
        f"{form}_{field}": dtype
        for form in SERIES_FORMS
        for field, dtype in _ADF_RESULT_FIELDS.items()
    }
    | dict.fromkeys(("acf", "pacf"), pa.list_(pa.float64()))
)


class _Summary(NamedTuple):
    """Partial aggregate of consecutive tiles. ``head`` is empty unless they include the start of the series."""

    extremes: np.ndarray
    head: np.ndarray
    triangle: np.ndarray
    lagged_products: np.ndarray

    @classmethod
    def total(cls, parts: Sequence["_Summary"]) -> "_Summary":
        extremes, heads, r_factors, products = zip(*parts)
        r_factor = np.linalg.qr(np.vstack(r_factors), mode="r")
        return cls(
            np.array([np.min(extremes), np.max(extremes)]),
            np.concatenate(heads),
            r_factor,
            sum(products),
        )

    @classmethod
    def unpack(cls, payload: bytes) -> "_Summary":
        stream = io.BytesIO(payload)
        return cls(*(np.load(stream) for _ in cls._fields))

    def pack(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()


@dataclass(frozen=True)
class HistoryDiagnostics:
    """Run ADF tests on each key's levels and first differences, and compute the autocorrelations of the differences.

    A difference is null if either value is null. Nulls are then dropped, and lags count the remaining rows.
    ``tile_rows`` and ``fan_in`` bound the work per task and do not affect the result.
    """

    keys: Sequence[str]
    time: str
    value: str
    significance: float = 0.05
    max_lag: int = MAX_LAG
    tile_rows: int = BLOCK_ROWS
    fan_in: int = 16

    def of(self, df: DataFrame) -> DataFrame:
        """Return one row per key, even with only null values: both ADF tests, and ``acf`` and ``pacf`` from lag 0.

        ``df`` is read several times, so it should be materialized. Times must be unique within each key.
        """
        keys = list(self.keys)
        series_keys = [*self.keys, "form", "length"]
        values_df = materialize(self._both_forms(df))
        lengths = values_df.groupBy(*keys, "form").count()
        max_length, total_rows = (
            stat or 0 for stat in lengths.agg(F.max("count"), F.sum("count")).first()
        )
        blocks = assign_blocks(
            values_df, [*keys, "form"], self.time, block_rows=self.tile_rows
        )
        tiles = self._tiles(
            with_positions(
                blocks, [*keys, "form"], self.time, mean_of="value", size=total_rows
            )
        )

        schema = (
            f"{tiles.select(*series_keys).schema.toDDL()}, tile bigint, summary binary"
        )
        by_tile = spread(tiles, [*series_keys, "tile"], total_rows).groupBy(
            *series_keys, "tile"
        )
        summaries = by_tile.applyInArrow(lambda tile: self._summarise(tile), schema)
        num_tiles = math.ceil(max_length / self.tile_rows)
        while num_tiles > self.fan_in:
            summaries = summaries.withColumn("tile", F.expr(f"tile DIV {self.fan_in}"))
            summaries = summaries.groupBy(*series_keys, "tile").applyInArrow(
                _merge_summaries, schema
            )
            num_tiles = math.ceil(num_tiles / self.fan_in)

        sorted_parts = F.sort_array(
            F.collect_list(F.struct("form", "tile", "length", "summary"))
        ).alias("parts")
        by_key = (
            df.select(*keys)
            .distinct()
            .join(
                spread(summaries, keys).groupBy(*keys).agg(sorted_parts), keys, "left"
            )
        )
        diagnostics_ddl = from_arrow_schema(_DIAGNOSTICS_SCHEMA).toDDL()
        return by_key.mapInArrow(
            self._conclude, f"{df.select(*keys).schema.toDDL()}, {diagnostics_ddl}"
        )

    def _both_forms(self, df: DataFrame) -> DataFrame:
        def with_change(ordered_df: DataFrame, window: WindowSpec) -> DataFrame:
            return ordered_df.withColumn("change", difference(F.col("level"), window))

        levels = nullify_non_finite(
            df.select(
                *self.keys, self.time, F.col(self.value).cast("double").alias("level")
            )
        )
        blocks = assign_blocks(levels, self.keys, self.time, block_rows=self.tile_rows)
        blocks = spread(blocks, [*self.keys, "_block"], df.count())
        wide_df = nullify_non_finite(
            apply_with_lookback(blocks, self.keys, self.time, 1, with_change),
            SERIES_FORMS,
        )
        return wide_df.unpivot(
            [*self.keys, self.time], SERIES_FORMS, "form", "value"
        ).where(F.isnotnull("value"))

    def _tiles(self, indexed_df: DataFrame) -> DataFrame:
        """Assign each value to its ``tile`` and copy it, at a negative ``position``, to tiles that need it for lookback.

        The size of an R factor is quadratic in the number of lags, so longer series also use larger tiles.
        """
        lags = F.ceil(stationarity.lag_rule(F.col("length"))) + 1
        tile_size = F.greatest(F.lit(self.tile_rows), lags * lags)
        overlap = F.greatest(lags + 1, F.lit(self.max_lag))
        overlap_end = F.least(F.col("position") + overlap, F.col("length") - 1)
        first_tile, last_tile = (
            F.call_function("div", position, tile_size)
            for position in (F.col("position"), overlap_end)
        )
        tiled_df = indexed_df.drop(self.time).withColumn(
            "tile", F.explode(F.sequence(first_tile, last_tile))
        )
        return tiled_df.withColumn(
            "position", F.col("position") - F.col("tile") * tile_size
        )

    def _summarise(self, tile: pa.Table) -> pa.Table:
        positions = tile["position"].to_numpy()
        length = tile["length"][0].as_py()
        mean = tile["mean"][0].as_py()
        values = tile["value"].to_numpy()[positions.argsort()]
        lookback_rows = int((positions < 0).sum())
        lags = stationarity.most_lags(length)
        r_factor = np.empty((0, lags + 3))
        for start in range(
            max(lookback_rows - lags - 1, 0), len(values) - lags - 1, _BATCH_ROWS
        ):
            rows = stationarity.regression_rows(
                values[start : start + _BATCH_ROWS + lags + 1], lags
            )
            # Centre the lagged level to preserve precision. The regression has an intercept, so the test is unaffected.
            rows[:, 1] -= mean
            r_factor = np.linalg.qr(np.vstack([r_factor, rows]), mode="r")
        padded_values = np.concatenate([np.zeros(self.max_lag), values - mean])[
            lookback_rows:
        ]
        products = np.correlate(padded_values, padded_values[self.max_lag :])[::-1]
        head = values[: 0 if lookback_rows else lags + 1] - mean
        summary = _Summary(
            np.array([values.min(), values.max()]), head, r_factor, products
        )
        return _with_summary(
            tile.select([*self.keys, "form", "length", "tile"]), summary
        )

    def _conclude(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                dict(zip(_DIAGNOSTICS_SCHEMA.names, self._diagnose(parts or [])))
                for parts in batch["parts"].to_pylist()
            ]
            diagnostics = pa.RecordBatch.from_pylist(records, _DIAGNOSTICS_SCHEMA)
            yield pa.record_batch(
                [*batch.columns[:-1], *diagnostics.columns],
                [*self.keys, *_DIAGNOSTICS_SCHEMA.names],
            )

    def _diagnose(self, parts: list[dict]) -> Iterator:
        noise_floor, correlations = 0.0, (None, None)
        for form in SERIES_FORMS:
            form_parts = [part for part in parts if part["form"] == form]
            if not form_parts:
                yield from (0, None, None, None, None)
                continue
            length = form_parts[0]["length"]
            summary = _Summary.total(
                [_Summary.unpack(part["summary"]) for part in form_parts]
            )
            if form == "level":
                noise_floor = (
                    stationarity.RELATIVE_NOISE * np.abs(summary.extremes).max()
                )
            elif np.ptp(summary.extremes) >= NOISE_TOLERANCE:
                acf = summary.lagged_products[:length] / summary.lagged_products[0]
                correlations = acf, (
                    durbin_levinson(acf[: length // 2]) if length >= 4 else None
                )
            lags, statistic, p_value = stationarity.dickey_fuller(
                summary.triangle, summary.head, length, noise_floor
            )
            yield from (
                length,
                lags,
                statistic,
                p_value,
                None if p_value is None else p_value <= self.significance,
            )
        yield from correlations


def _with_summary(table: pa.Table, summary: _Summary) -> pa.Table:
    return table.slice(0, 1).append_column("summary", [[summary.pack()]])


def _merge_summaries(parts: pa.Table) -> pa.Table:
    summaries = [
        _Summary.unpack(payload) for payload in sorted(parts["summary"].to_pylist())
    ]
    return _with_summary(parts.drop_columns("summary"), _Summary.total(summaries))


def unit_root_table(diagnostics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and ``form`` with its ADF result, or the ``reason`` it could not be tested."""
    test_results = [
        F.struct(
            F.lit(form),
            *[F.col(f"{form}_{name}").alias(name) for name in _ADF_RESULT_FIELDS],
        )
        for form in SERIES_FORMS
    ]
    output_cols = (
        "form",
        "value_count",
        "lags_used",
        "adf_stat",
        "p_value",
        "is_stationary",
    )
    reason = (
        F.when(F.col("value_count") == 0, "no_values")
        .when(F.col("value_count") < stationarity.MIN_VALUES, "too_short")
        .when(F.isnull("adf_stat"), "constant_or_predictable")
    )
    return diagnostics.select(
        *keys, F.inline(F.array(*test_results)).alias(*output_cols)
    ).withColumn("reason", reason)


def autocorrelation_table(diagnostics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and ``lag`` with its ``acf`` and Bartlett's 95% confidence ``band``."""
    lower_lag_acf = F.slice("curve", 2, F.col("lag") - 1)
    sum_of_squares = F.aggregate(lower_lag_acf, F.lit(0.0), lambda acc, x: acc + x * x)
    return _explode_lags(diagnostics, keys, "acf", 1 + 2 * sum_of_squares)


def partial_autocorrelation_table(
    diagnostics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``lag`` with its ``pacf`` and 95% confidence ``band``."""
    return _explode_lags(diagnostics, keys, "pacf", F.lit(1.0))


def _explode_lags(
    diagnostics: DataFrame,
    keys: Sequence[str],
    correlation_col: str,
    variance_factor: Column,
) -> DataFrame:
    exploded_df = diagnostics.withColumnRenamed(correlation_col, "curve").select(
        "*", F.posexplode("curve").alias("lag", correlation_col)
    )
    band = F.when(
        F.col("lag") > 0, NORMAL_95 * F.sqrt(variance_factor / F.col("change_count"))
    ).otherwise(0.0)
    return exploded_df.select(
        *keys, "lag", "change_count", correlation_col, band.alias("band")
    )
