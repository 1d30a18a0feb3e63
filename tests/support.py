"""Helpers for building small inputs and comparing results."""

import datetime
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricehorizon.columns import SERIES
from pricehorizon.functions.arithmetic import nullify_non_finite
from pricehorizon.operators.splits import shift_month
from pricehorizon.runtime import create_small_dataframe
from pricehorizon.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")


def month(number: int) -> datetime.date:
    """Return the first day of the month that is ``number`` months after January 2020."""
    return shift_month(datetime.date(2020, 1, 1), number)


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def table(spark, name: str, records) -> DataFrame:
    """Create a DataFrame with the named input table's schema, replacing non-finite values with null as on read."""
    return nullify_non_finite(create_small_dataframe(spark, records, SCHEMAS[name]))


def panel_records(panel_id: int, first: int = 0, **series) -> list[tuple]:
    """Build ``raw_panels`` records for consecutive months; omitted series are null."""
    length = len(next(iter(series.values())))
    columns = [
        [None if x is None else float(x) for x in series.get(name, [None] * length)]
        for name in SERIES
    ]
    return [
        (panel_id, month(first + offset), *values)
        for offset, values in enumerate(zip(*columns))
    ]


def random_walk(seed: int, length: int, volatility: float = 0.05) -> np.ndarray:
    return 100 * np.exp(
        np.cumsum(np.random.default_rng(seed).normal(0, volatility, length))
    )


def write_inputs(spark, data_dir, **tables) -> str:
    """Append records to the Parquet input tables in ``data_dir`` and return its path."""
    for name, records in tables.items():
        create_small_dataframe(spark, records, SCHEMAS[name]).coalesce(1).write.mode(
            "append"
        ).parquet(table_path(data_dir, name))
    return str(data_dir)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def query_duckdb(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table().to_pandas()


def _is_numeric(column: pd.Series) -> bool:
    return column.dtype.kind == "f" or (
        len(column) > 0 and isinstance(column.iloc[0], np.ndarray)
    )


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert equality ignoring row order, comparing doubles and arrays of doubles within ``tolerance``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    exact_columns = [name for name in actual.columns if not _is_numeric(actual[name])]
    actual, expected = (
        pdf.sort_values(exact_columns).reset_index(drop=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual[exact_columns], expected[exact_columns], check_dtype=False
    )
    for name in actual.columns.difference(exact_columns):
        actual_values, expected_values = (
            np.array(pdf[name].tolist(), dtype=float) for pdf in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=tolerance, atol=tolerance, err_msg=name
        )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""
