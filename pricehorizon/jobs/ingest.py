"""Ingest job: build one aligned, gap-filled monthly panel per study from the market and macro feeds."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.columns import MONTH, SERIES, double_columns_ddl
from pricehorizon.operators import feeds
from pricehorizon.operators.profile import missing_values
from pricehorizon.runtime import held, run_concurrently
from pricehorizon.sources.csv_folders import write_csv
from pricehorizon.sources.folders import InputError
from pricehorizon.sources.tables import read_table, write_table

PANELS = "panels"
INPUTS = ("studies", "series_catalog", "market_bars", "macro_observations")
OUTPUTS = (PANELS, "skipped_series", "missing_values")

log = logging.getLogger(__name__)


def panel_schema(key: str, series: Sequence[str] = SERIES) -> str:
    """Return the DDL schema for monthly panels with a single numeric key."""
    return f"{key} bigint, {MONTH} date, {double_columns_ddl(validate_column_names(series))}"


def validate_column_names(series: Sequence[str]) -> Sequence[str]:
    """Return ``series`` unchanged, or raise ``InputError`` if any name is not a valid column name."""
    if invalid_names := [
        name for name in series if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
    ]:
        raise InputError(
            f"A series' name must be letters, digits and underscores: {', '.join(invalid_names)}."
        )
    return series


def read_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the market and macro feeds and union them under a common schema."""
    return feeds.union_feeds(
        read_table(spark, input_dir, "market_bars"),
        read_table(spark, input_dir, "macro_observations"),
    )


def read_catalog_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the catalog entries with the date range to load for each."""
    return feeds.get_catalog_entries(
        read_table(spark, input_dir, "series_catalog"),
        read_table(spark, input_dir, "studies"),
    )


def run_ingest(
    spark: SparkSession, input_dir: str, output_dir: str, series: Sequence[str] = SERIES
) -> DataFrame:
    """Build each study's monthly panel of ``series`` from the studies, the catalog and both feeds.

    Writes ``panels`` (CSV), ``skipped_series`` for catalog entries with no data and
    ``missing_values`` per study and series. Returns the panels.
    """
    series, entries = validate_column_names(series), read_catalog_entries(
        spark, input_dir
    )
    with held(
        feeds.aggregate_source_months(read_feeds(spark, input_dir))
    ) as monthly_df:
        panels, _ = run_concurrently(
            spark,
            [
                lambda: write_csv(
                    feeds.monthly_panels(entries, monthly_df, series),
                    output_dir,
                    PANELS,
                ),
                lambda: write_table(
                    feeds.silent_entries(entries, monthly_df),
                    output_dir,
                    "skipped_series",
                ),
            ],
        )
    write_table(missing_values(panels, feeds.STUDY_KEYS), output_dir, "missing_values")
    log.info("Wrote %s below %s.", ", ".join(OUTPUTS), output_dir)
    return panels
