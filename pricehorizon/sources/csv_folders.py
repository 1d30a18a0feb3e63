"""CSV I/O for reports and downstream jobs: header row, date column first, nulls as empty fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pricehorizon.columns import MONTH
from pricehorizon.functions.arithmetic import nullify_non_finite
from pricehorizon.sources.folders import (
    InputError,
    is_write_complete,
    is_parquet,
    require_columns,
    require_input,
)

# Use standard CSV quoting and preserve whitespace, because string keys are compared exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Strings may span lines, and a non-default null marker is needed so that "" is not read back as null.
_LOSSLESS_READ_OPTIONS = {"multiLine": True, "nullValue": "\0"}

# Numeric data gains little from higher compression levels.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame, output_dir: str, name: str, date: str = MONTH, compress: bool = False
) -> DataFrame:
    """Write ``df`` to ``output_dir/name`` as CSV, optionally gzipped, and return a DataFrame that reads it back."""
    path = f"{output_dir}/{name}"
    output_df = df.selectExpr(date, f"* EXCEPT ({date})")
    output_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if compress else {})
    ).csv(path)
    has_strings = any(dtype == "string" for _, dtype in df.dtypes)
    reader = df.sparkSession.read.schema(output_df.schema).options(
        **_CSV_OPTIONS, **(_LOSSLESS_READ_OPTIONS if has_strings else {})
    )
    return reader.csv(path).selectExpr(*df.columns)


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path.endswith(".csv") and not is_write_complete(spark, path):
        raise InputError(f"The job that writes {path} has not finished.")
    reader = spark.read.options(**_CSV_OPTIONS)
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in reader.csv(path).columns
    ]
    return reader.schema(StructType(fields)).csv(
        path, enforceSchema=False, mode="FAILFAST"
    )


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: str,
    required_columns: Sequence[str],
    description: str,
) -> DataFrame:
    """Read a Parquet table, a CSV file (``*.csv``) or a job's CSV directory and cast it to ``schema``.

    Columns are matched by name. Extra columns are dropped, and missing columns are filled with
    nulls unless they are in ``required_columns``, in which case ``InputError`` is raised.
    """
    require_input(spark, path, description)
    target_schema = StructType.fromDDL(schema)
    df = (
        spark.read.parquet(path)
        if is_parquet(spark, path)
        else _read_csv(spark, path, target_schema)
    )
    actual_columns = set(df.columns)
    require_columns(actual_columns, required_columns, f"{description} at {path}")
    cast_exprs = [
        f"CAST({field.name if field.name in actual_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in target_schema
    ]
    return nullify_non_finite(df.selectExpr(*cast_exprs))
