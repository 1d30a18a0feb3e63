"""Deduplicate versioned rows and diff table snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehorizon.columns import NOISE_TOLERANCE


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the ``value_cols`` of its latest version, including nulls.

    Rows with the same key and version must be exact duplicates. Uses an aggregate rather than a window
    so that partial aggregation reduces heavily duplicated keys before the shuffle.
    """
    return df.groupBy(*keys).agg(
        *[
            F.expr(f"max_by(`{name}`, `{version_col}`) AS `{name}`")
            for name in value_cols
        ]
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every key in either snapshot with its new values and ``change_kind``. Values must be numeric.

    A row counts as updated if a value changed to or from null, or by more than the floating-point tolerance.
    """

    def has_changed(old: Column, new: Column) -> Column:
        exceeds_tolerance = F.abs(new - old) > NOISE_TOLERANCE * F.greatest(
            F.lit(1.0), F.abs(old)
        )
        return F.coalesce(exceeds_tolerance, F.isnull(old) != F.isnull(new))

    value_cols = [name for name in new_df.columns if name not in keys]
    old_values_df = old_df.select(*keys, F.array(*value_cols).alias("_old"))
    change_kind = (
        F.when(F.isnull("_old"), "inserted")
        .when(F.isnull("_stays"), "deleted")
        .when(
            F.array_contains(
                F.zip_with("_old", F.array(*value_cols), has_changed), True
            ),
            "updated",
        )
        .otherwise("unchanged")
    )
    joined_df = new_df.withColumn("_stays", F.lit(True)).join(
        old_values_df, list(keys), "full"
    )
    return joined_df.select(*keys, *value_cols, change_kind.alias("change_kind"))
