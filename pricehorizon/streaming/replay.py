"""Backfill a stream from a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.sources.tables import read_raw_table, stream_table, table_path

REPLAY_BATCHES = 3

# Arrival time column for each table.
_ARRIVAL_TIME_COLUMNS = {
    "market_bars": "loaded_at",
    "macro_observations": "loaded_at",
    "panel_files": "received_at",
    "forecast_log": "issued_at",
    "raw_panels": "month_start",
}


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream all rows of an input table in roughly ``num_batches`` micro-batches.

    A file stream cannot split a file across batches. A table with enough files is streamed in place;
    otherwise it is first range-partitioned by arrival time and written to a new ``staging_dir``.
    """
    df = read_raw_table(spark, data_dir, name)
    num_files = len(df.inputFiles())
    if num_files >= num_batches:
        return stream_table(spark, data_dir, name, math.ceil(num_files / num_batches))
    files_per_batch = max(1, df.rdd.getNumPartitions())
    partitioned_df = df.repartitionByRange(
        num_batches * files_per_batch, _ARRIVAL_TIME_COLUMNS[name], *df.columns[:2]
    )
    partitioned_df.write.parquet(table_path(staging_dir, name))
    return stream_table(spark, staging_dir, name, files_per_batch)
