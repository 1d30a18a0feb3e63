"""Analyse a feed's load history: duplicates, load delays, gaps and point-in-time values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.functions.months import month_number, truncate_to_month
from pricehorizon.operators.feeds import (
    OBSERVATION_KEYS,
    SOURCE_KEYS,
    get_latest_observations,
)
from pricehorizon.operators.monthly import add_missing_months, compute_monthly_means
from pricehorizon.operators.versions import get_latest_versions


def audit_sources(feed: DataFrame) -> DataFrame:
    """Report each source's counts of duplicates, superseded versions and observations, and its maximum load delay."""
    versions = feed.groupBy(*OBSERVATION_KEYS, "loaded_at").agg(
        F.count("*").alias("rows"), F.max("value").alias("value")
    )
    observations = versions.groupBy(*OBSERVATION_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("versions"),
        F.max_by("value", "loaded_at").alias("value"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    observed_date = F.to_date("observed_at")
    return observations.groupBy(*SOURCE_KEYS).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.count("*").alias("observations"),
        (F.sum("versions") - F.count("*")).alias("superseded_rows"),
        F.count_if(F.isnull("value")).alias("missing_values"),
        F.min(observed_date).alias("first_day"),
        F.max(observed_date).alias("last_day"),
        F.max(F.datediff(F.to_date("first_loaded_at"), observed_date)).alias(
            "max_delay_days"
        ),
    )


def find_monthly_gaps(feed: DataFrame) -> DataFrame:
    """Find runs of months with no value within each source's history, with the means before and after each gap."""
    non_null_df = get_latest_observations(feed).where(F.isnotnull("value"))
    window = time_ordered_window(SOURCE_KEYS)
    monthly_means = compute_monthly_means(
        non_null_df, SOURCE_KEYS, "observed_at", "value"
    ).withColumns(
        {
            "next_month": F.lead(MONTH).over(window),
            "next_value": F.lead("mean_value").over(window),
        }
    )
    return monthly_means.select(
        *SOURCE_KEYS,
        F.add_months(MONTH, 1).alias("gap_start"),
        F.add_months("next_month", -1).alias("gap_end"),
        (month_number("next_month") - month_number(MONTH) - 1).alias("gap_months"),
        F.col("mean_value").alias("carried_value"),
        "next_value",
    ).where("gap_months > 0")


def get_observations_asof_month_end(observations: DataFrame) -> DataFrame:
    """Return each macro source's latest non-null observation as of the end of each load month.

    A superseded version is valid only in the months before its revision. A final version never
    expires, so it is emitted once and carried forward by a running maximum.
    """
    source_keys = ["source_id"]
    observation_keys = ["source_id", "obs_date"]
    loads = observations.withColumn(MONTH, truncate_to_month("loaded_at"))
    revision_window = time_ordered_window(observation_keys)
    unbounded_window = revision_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = get_latest_versions(
        loads, [*observation_keys, MONTH], "loaded_at", ["obs_value"]
    ).withColumns(
        {
            "months_valid": month_number(F.lead(MONTH).over(revision_window))
            - month_number(MONTH),
            "final_value": F.last("obs_value").over(unbounded_window),
        }
    )
    candidate = F.when(
        F.isnotnull("obs_value"),
        F.struct(
            F.col("obs_date").alias("known_date"),
            F.col("obs_value").alias("known_value"),
            "final_value",
        ),
    )
    monthly_df = (
        versions.withColumn(
            "step", F.explode(F.expr("sequence(0, coalesce(months_valid, 1) - 1)"))
        )
        .groupBy(*source_keys, F.add_months(MONTH, F.col("step")).alias(MONTH))
        .agg(
            F.max(F.when(F.isnotnull("months_valid"), candidate)).alias("passing"),
            F.max(F.when(F.isnull("months_valid"), candidate)).alias("lasting"),
        )
    )
    filled_df = monthly_df.withColumn(
        "lasting", F.max("lasting").over(time_ordered_window(source_keys))
    )
    return (
        add_missing_months(filled_df, source_keys, blank=["passing"])
        .select(*source_keys, MONTH, F.greatest("passing", "lasting").alias("known"))
        .select(*source_keys, MONTH, "known.*")
    )
