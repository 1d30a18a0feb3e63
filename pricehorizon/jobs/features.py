"""Feature engineering jobs: build the feature table from stored monthly panels or incoming panel files."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, PRICE, SERIES, TARGET_PRICE, TARGET_RETURN
from pricehorizon.jobs.ingest import panel_schema
from pricehorizon.operators.features import (
    FEATURE_NAMES,
    compute_feature_table,
    feature_table_schema,
)
from pricehorizon.operators.monthly import add_missing_months
from pricehorizon.runtime import (
    materialize,
    run_concurrently,
    create_small_dataframe,
    spread,
    new_work_dir,
)
from pricehorizon.sources import panel_files
from pricehorizon.sources.csv_folders import read_with_schema, write_csv
from pricehorizon.sources.folders import is_parquet
from pricehorizon.sources.tables import write_table

FEATURES = "features"
OUTPUTS = (FEATURES, "row_counts")

# A feature row is about 1.4 kB of text, so gzip the CSV when the panel row count exceeds this threshold.
PLAIN_CSV_ROWS = 50_000

# Maps a data provider's column names to canonical series names.
Aliases = Mapping[str, str] | None

log = logging.getLogger(__name__)


def read_panels(
    spark: SparkSession,
    panels_path: str,
    key: str = "panel_id",
    series: Sequence[str] = SERIES,
) -> DataFrame:
    """Read monthly panels from a Parquet table or the ingest job's CSV output. Price is the only required series."""
    return read_with_schema(
        spark,
        panels_path,
        panel_schema(key, series),
        [key, MONTH, PRICE],
        "the monthly panels",
    )


def read_features(
    spark: SparkSession, features_path: str, key: str = "panel_id"
) -> DataFrame:
    """Read a stored feature table. CSV is converted to Parquet once so that each fit scans only the data it needs."""
    required_columns = [key, MONTH, PRICE, TARGET_PRICE, TARGET_RETURN, *FEATURE_NAMES]
    df = read_with_schema(
        spark,
        features_path,
        feature_table_schema(key),
        required_columns,
        "the feature table",
    )
    return (
        df
        if is_parquet(spark, features_path)
        else write_table(df, new_work_dir(spark, FEATURES), FEATURES)
    )


def run_features(
    spark: SparkSession, panels_path: str, output_dir: str, key: str = "panel_id"
) -> DataFrame:
    """Compute targets and features for each panel and clean the rows.

    Writes ``features`` (CSV, gzipped if large) and ``row_counts``. Returns the feature table.
    """
    panels = read_panels(spark, panels_path, key)
    observation = Observation()
    observed_df = compute_feature_table(panels, [key]).observe(
        observation, F.count("*").alias("rows")
    )
    rows_read = panels.count()
    features_df = write_csv(
        observed_df, output_dir, FEATURES, compress=rows_read > PLAIN_CSV_ROWS
    )
    counts = (rows_read, observation.get["rows"])
    write_table(
        create_small_dataframe(
            spark, [counts], "rows_read bigint, rows_written bigint"
        ),
        output_dir,
        "row_counts",
    )
    log.info("Read %d panel rows and wrote %d feature rows.", *counts)
    return features_df


def _validate_input_files(
    spark: SparkSession, files_path: str, aliases: Aliases
) -> tuple[DataFrame, DataFrame]:
    """Return file-level and line-level validation results. Lines are materialized so they are parsed only once."""
    raw_files = panel_files.read_deliveries(spark, files_path)
    lines = panel_files.check_lines(
        panel_files.check_files(spread(raw_files, ["file_id"]), aliases)
    )
    return panel_files.check_files(raw_files, aliases), materialize(lines)


def run_file_load(
    spark: SparkSession, files_path: str, output_dir: str, aliases: Aliases = None
) -> DataFrame:
    """Parse incoming CSV files into typed rows and quarantine invalid files and lines.

    Writes ``panel_lines`` and ``quarantine``. Returns the accepted lines, including those from redelivered files.
    """
    files, lines = _validate_input_files(spark, files_path, aliases)
    accepted_df, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                panel_files.accepted_lines(lines).drop("file_path"),
                output_dir,
                "panel_lines",
            ),
            lambda: write_table(
                panel_files.quarantine(files, lines), output_dir, "quarantine"
            ),
        ],
    )
    return accepted_df


def load_validated_panels(
    spark: SparkSession, files_path: str, output_dir: str, aliases: Aliases = None
) -> tuple[DataFrame, DataFrame]:
    """Return panels built from the latest accepted file per path, along with the file validation results.

    Missing months are added with null values. Rejected files and lines are written to ``quarantine``.
    """
    files, lines = _validate_input_files(spark, files_path, aliases)
    write_table(panel_files.quarantine(files, lines), output_dir, "quarantine")
    monthly_df = panel_files.file_months(lines, panel_files.counted_files(files))
    return (
        add_missing_months(monthly_df, ["file_id"], blank=SERIES).drop("is_added"),
        files,
    )


def run_file_features(
    spark: SparkSession, files_path: str, output_dir: str, aliases: Aliases = None
) -> DataFrame:
    """Build the feature table from the latest accepted version of each incoming CSV file.

    A file's header determines which feature groups are computed; the others are null.
    Writes ``features`` (CSV) and ``quarantine``. Returns the feature table.
    """
    panels, _ = load_validated_panels(spark, files_path, output_dir, aliases)
    return write_csv(compute_feature_table(panels, ["file_id"]), output_dir, FEATURES)
