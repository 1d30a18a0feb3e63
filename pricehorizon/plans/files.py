"""Queries over panels that are delivered as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.jobs.explore import run_file_exploration
from pricehorizon.jobs.features import run_file_features, run_file_load
from pricehorizon.operators.features import pack_features
from pricehorizon.runtime import spread, new_work_dir
from pricehorizon.sources.panel_files import audit_files, check_files, check_lines
from pricehorizon.sources.tables import read_table, table_path


def load_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of all valid files as typed rows and quarantine the rest."""
    return run_file_load(
        spark, table_path(data_dir, "panel_files"), new_work_dir(spark, "files")
    )


def panel_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validation status, missing series and rejected line count."""
    files_df = check_files(
        spread(read_table(spark, data_dir, "panel_files"), ["file_id"])
    )
    return audit_files(files_df, check_lines(files_df))


def features_from_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the latest valid file per path and pack the 65 features into one array."""
    return pack_features(
        run_file_features(
            spark, table_path(data_dir, "panel_files"), new_work_dir(spark, "files")
        )
    )


def explore_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on the latest valid file per path and return a summary of each file."""
    return run_file_exploration(
        spark, table_path(data_dir, "panel_files"), new_work_dir(spark, "files")
    )
