"""Input table schemas and Parquet I/O. Non-finite values are converted to null on read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.columns import SERIES, double_columns_ddl
from pricehorizon.functions.arithmetic import nullify_non_finite
from pricehorizon.sources.folders import exists, require_input

SCHEMAS = {
    "studies": "study_id bigint, title string, start_date date, end_date date",
    "series_catalog": "study_id bigint, series string, feed string, source_id string",
    "market_bars": (
        "source_id string, bar_ts timestamp_ntz, close_price double, adj_close double, loaded_at timestamp_ntz"
    ),
    "macro_observations": (
        "source_id string, obs_date date, obs_value double, footnote string, loaded_at timestamp_ntz"
    ),
    "raw_panels": f"panel_id bigint, month_start date, {double_columns_ddl(SERIES)}",
    "panel_files": "file_id bigint, file_path string, received_at timestamp_ntz, csv_text string",
    "forecast_log": (
        "panel_id bigint, month_start date, model_name string, predicted_return double, issued_at timestamp_ntz"
    ),
    "lineitem": "l_partkey bigint, l_extendedprice double, l_shipdate timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``; it may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without cleaning any values."""
    path = table_path(data_dir, name)
    require_input(spark, path, f"the table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing non-finite values with null."""
    return nullify_non_finite(read_raw_table(spark, data_dir, name))


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List each ``file`` of an input table with a ``revision`` built from its modification time and size."""
    path = table_path(data_dir, name)
    require_input(spark, path, f"the table {name}")
    files_df = spark.read.load(path, format="binaryFile")
    return files_df.selectExpr(
        "path AS file", "concat(unix_millis(modificationTime), '-', length) AS revision"
    )


def get_last_modified_time(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> int:
    """Return the tables' latest file modification time in epoch milliseconds, or 0 if there are no files."""
    paths = [
        path for name in names if exists(spark, path := table_path(data_dir, name))
    ]
    return (
        spark.read.load(paths, format="binaryFile")
        .selectExpr("max(unix_millis(modificationTime))")
        .first()[0]
        or 0
    )


def read_files(spark: SparkSession, name: str, files: Sequence[str]) -> DataFrame:
    """Read the given files of an input table, replacing non-finite values with null."""
    return nullify_non_finite(spark.read.schema(SCHEMAS[name]).parquet(*files))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving Parquet files."""
    require_input(spark, table_path(data_dir, name), f"the table {name}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can be a single file, which the file stream source otherwise rejects.
    return nullify_non_finite(reader.parquet(table_path(data_dir, f"{{{name}}}")))


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` to ``output_dir/name`` as Parquet and return a DataFrame that reads it back."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
