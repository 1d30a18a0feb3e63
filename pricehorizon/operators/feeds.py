"""Build each study's aligned monthly panel from the raw market and macro feeds.

Feeds are deduplicated to the latest version of each observation and aggregated to monthly totals per
source before studies are joined. One shuffle by source and month serves both steps, so a high-volume source
is partitioned by month, and a source shared by many studies is aggregated only once. Each history is then
shuffled as a single row and exploded to one row per month only in the task that processes its study.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehorizon.columns import MONTH, SERIES
from pricehorizon.functions.arithmetic import rewrite_columns
from pricehorizon.functions.indicators import time_ordered_window
from pricehorizon.functions.months import month_number, truncate_to_month
from pricehorizon.operators.monthly import add_missing_months, forward_fill
from pricehorizon.operators.skew import salted_join
from pricehorizon.operators.versions import get_latest_versions
from pricehorizon.runtime import spread

MARKET = "market"
MACRO = "macro"
STUDY_KEYS = ("study_id",)
ENTRY_KEYS = ("study_id", "series")
SOURCE_KEYS = ("feed", "source_id")
OBSERVATION_KEYS = (*SOURCE_KEYS, "observed_at")

# Default date range for studies that do not specify one.
DEFAULT_START = datetime.date(2000, 1, 1)
DEFAULT_END = datetime.date(2024, 12, 31)

IN_STUDY_PREDICATE = f"{MONTH} >= first_day"

# A catalog entry fans out to every month of its source, so even a few entries make a source a hot key.
ENTRIES_PER_SALT = 64

# Estimated months per study (the length of the default range), used to size study partitions.
_STUDY_MONTHS = 300

_TOTAL_COLUMNS = ("value_total", "value_count", "adjusted_total", "adjusted_count")


def normalize_market_feed(bars: DataFrame) -> DataFrame:
    """Map market bars to the common feed schema."""
    return bars.selectExpr(
        f"'{MARKET}' AS feed",
        "source_id",
        "bar_ts AS observed_at",
        "close_price AS value",
        "adj_close AS adjusted",
        "loaded_at",
    )


def normalize_macro_feed(observations: DataFrame) -> DataFrame:
    """Map macro observations to the common feed schema."""
    return observations.selectExpr(
        f"'{MACRO}' AS feed",
        "source_id",
        "CAST(obs_date AS timestamp_ntz) AS observed_at",
        "obs_value AS value",
        "CAST(NULL AS double) AS adjusted",
        "loaded_at",
    )


def union_feeds(bars: DataFrame, observations: DataFrame) -> DataFrame:
    """Union the market and macro feeds, either batch or streaming."""
    return normalize_market_feed(bars).unionByName(normalize_macro_feed(observations))


def get_latest_observations(feed: DataFrame) -> DataFrame:
    """Return the latest version of each observation. A null value retracts earlier versions."""
    return get_latest_versions(
        feed, OBSERVATION_KEYS, "loaded_at", ["value", "adjusted", "loaded_at"]
    )


def repartition_by_source_month(feed: DataFrame, size: int | None = None) -> DataFrame:
    """Add the month column and repartition by source and month, so work within each group needs no shuffle.

    ``size`` is the feed's row count. If it is omitted, the rows are counted.
    """
    size = feed.count() if size is None else size
    return spread(
        feed.withColumn(MONTH, truncate_to_month("observed_at")),
        [*SOURCE_KEYS, MONTH],
        size,
    )


def aggregate_period_totals(
    observations: DataFrame, *period_cols: Column | str
) -> DataFrame:
    """Sum and count the unadjusted and adjusted values by source and ``period_cols``."""
    return observations.groupBy(*SOURCE_KEYS, *period_cols).agg(
        F.sum("value").alias("value_total"),
        F.count("value").alias("value_count"),
        F.sum("adjusted").alias("adjusted_total"),
        F.count("adjusted").alias("adjusted_count"),
    )


def aggregate_monthly_totals(
    observations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by source, month and ``group_cols``, keeping daily totals in ``days`` for partial study months."""
    if MONTH not in observations.columns:
        observations = observations.withColumn(MONTH, truncate_to_month("observed_at"))
    daily_totals = aggregate_period_totals(
        observations, MONTH, *group_cols, F.to_date("observed_at").alias("day")
    )
    return daily_totals.groupBy(*SOURCE_KEYS, MONTH, *group_cols).agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
        F.collect_list(F.struct("day", *_TOTAL_COLUMNS)).alias("days"),
    )


def aggregate_totals_for_entries(
    observations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Aggregate monthly totals, populating ``days`` only in months where one of the source's ``entries`` starts or ends.

    Collecting daily totals takes two sorts, which this avoids for all other months.
    """
    join_keys = [*SOURCE_KEYS, MONTH]
    range_bounds = F.array(
        truncate_to_month("first_day"), truncate_to_month("last_day")
    )
    boundary_months = (
        entries.select(*SOURCE_KEYS, F.explode(range_bounds).alias(MONTH))
        .distinct()
        .hint("shuffle_hash")
    )
    full_month_totals = aggregate_period_totals(
        observations.join(boundary_months, join_keys, "anti"), MONTH
    )
    return aggregate_monthly_totals(
        observations.join(boundary_months, join_keys, "semi")
    ).unionByName(full_month_totals, allowMissingColumns=True)


def flag_adjusted_sources(monthly_totals: DataFrame) -> DataFrame:
    """Add ``is_adjusted`` to flag sources with any adjusted value. These use adjusted values throughout."""
    source_window = time_ordered_window(SOURCE_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return monthly_totals.withColumn(
        "is_adjusted", F.max("adjusted_count").over(source_window) > 0
    )


def _effective_total_sql(metric: str, prefix: str = "") -> str:
    """Return SQL that selects the adjusted or unadjusted ``total`` or ``count``, depending on ``is_adjusted``."""
    return f"if(is_adjusted, {prefix}adjusted_{metric}, {prefix}value_{metric})"


def aggregate_source_months(feed: DataFrame) -> DataFrame:
    """Deduplicate a raw feed and compute each source's monthly totals and ``is_adjusted`` flag."""
    size = feed.count()
    latest_df = get_latest_versions(
        repartition_by_source_month(feed, size),
        [*OBSERVATION_KEYS, MONTH],
        "loaded_at",
        ["value", "adjusted"],
    )
    return flag_adjusted_sources(
        spread(aggregate_monthly_totals(latest_df), SOURCE_KEYS, size)
    )


def get_catalog_entries(catalog: DataFrame, studies: DataFrame) -> DataFrame:
    """Return distinct catalog entries with their ``first_day`` and ``last_day``, both null if no study matches.

    A study's end date is exclusive for market sources and inclusive for macro sources.
    """
    date_ranges = studies.select(
        *STUDY_KEYS,
        F.coalesce("start_date", F.lit(DEFAULT_START)).alias("first_day"),
        F.coalesce("end_date", F.lit(DEFAULT_END)).alias("last_day"),
    )
    last_day = F.when(F.col("feed") == MARKET, F.date_sub("last_day", 1)).otherwise(
        F.col("last_day")
    )
    entries = catalog.select(*ENTRY_KEYS, *SOURCE_KEYS).distinct()
    return entries.join(date_ranges, list(STUDY_KEYS), "left").withColumn(
        "last_day", last_day
    )


def _build_source_histories(
    monthly_totals: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Collect each source's months into a sorted ``history`` array, keeping only the totals selected by ``is_adjusted``."""

    def metrics_sql(prefix: str = "") -> str:
        return ", ".join(
            f"{_effective_total_sql(metric, prefix)} AS {metric}"
            for metric in ("total", "count")
        )

    days_sql = f"transform(days, item -> struct(item.day AS day, {metrics_sql('item.')})) AS days"
    month_structs = monthly_totals.selectExpr(
        *SOURCE_KEYS,
        f"struct({', '.join([MONTH, metrics_sql(), days_sql, *extra_cols])}) AS cell",
    )
    return month_structs.groupBy(*SOURCE_KEYS).agg(
        F.sort_array(F.collect_list("cell")).alias("history")
    )


def _build_entry_histories(
    entries: DataFrame,
    monthly_totals: DataFrame,
    extra_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Return entries partitioned by study, with the monthly columns of ``aggregate_entry_months`` as arrays in month order.

    Daily totals are read only for the partial months at either end of the date range.
    """
    is_full_month = f"cell.{MONTH} >= first_day AND last_day(cell.{MONTH}) <= last_day"
    overlaps_range = f"cell.{MONTH} <= last_day AND last_day(cell.{MONTH}) >= first_day"
    days_in_range = "filter(cell.days, item -> item.day BETWEEN first_day AND last_day)"

    def range_total_sql(metric: str, zero: str) -> str:
        daily_sum = f"aggregate({days_in_range}, {zero}, (sum, item) -> sum + coalesce(item.{metric}, {zero}))"
        return f"if({is_full_month}, cell.{metric}, {daily_sum})"

    source_histories = _build_source_histories(monthly_totals, extra_cols)
    size = entries.select(*STUDY_KEYS).distinct().count() * _STUDY_MONTHS
    joined_df = salted_join(
        entries,
        source_histories,
        SOURCE_KEYS,
        spread_by="study_id",
        how=how,
        rows_per_salt=ENTRIES_PER_SALT,
        size=size,
    )
    history_in_range = F.expr(
        f"filter(history, cell -> ({is_full_month}) OR ({overlaps_range} AND size({days_in_range}) > 0))"
    )
    histories = joined_df.withColumn("history", history_in_range).selectExpr(
        *entries.columns,
        *[
            f"transform(history, cell -> cell.{name}) AS {name}"
            for name in (MONTH, *extra_cols)
        ],
        f"transform(history, cell -> {range_total_sql('count', '0L')}) AS value_count",
        f"transform(history, cell -> try_divide({range_total_sql('total', '0D')}, {range_total_sql('count', '0L')})) AS mean_value",
    )
    return spread(histories, STUDY_KEYS, size)


def aggregate_entry_months(
    entries: DataFrame, monthly_totals: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_count`` and ``mean_value`` for each entry and month with an observation in range.

    The result is partitioned by study. ``extra_cols`` lists additional columns of ``monthly_totals`` to keep.
    """
    exploded_months = F.inline(
        F.arrays_zip(MONTH, "value_count", "mean_value", *extra_cols)
    )
    return _build_entry_histories(entries, monthly_totals, extra_cols).select(
        *ENTRY_KEYS, "first_day", exploded_months
    )


def compute_entry_means(entries: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Return each entry's monthly means in long format, from its first to last observed month, leaving gaps null."""
    dense_df = add_missing_months(
        aggregate_entry_months(entries, monthly_totals),
        ENTRY_KEYS,
        blank=["value_count", "mean_value"],
    )
    return dense_df.fillna({"value_count": 0}).drop("first_day", "is_added")


def build_series_pivot_exprs(series: Sequence[str]) -> list[Column]:
    """Build the aggregates that pivot a study's ``aggregate_entry_months`` rows for a month to one column per series."""
    return [
        F.max(F.when(F.col("series") == name, F.col("mean_value"))).alias(name)
        for name in series
    ]


def align_monthly_series(
    entries: DataFrame,
    monthly_totals: DataFrame,
    series: Sequence[str] = SERIES,
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Align each study's ``series`` as in a full outer join: one column per series, one row per observed month.

    ``version_cols`` names array columns of ``monthly_totals`` that list the feed versions in which a row is valid.
    If they are given, each study is aligned once per version.
    """
    entry_months = aggregate_entry_months(
        entries.where(F.col("series").isin(*series)), monthly_totals, version_cols
    )
    for name in version_cols:
        entry_months = entry_months.withColumn(name, F.explode(name))
    return entry_months.groupBy(*STUDY_KEYS, *version_cols, "first_day", MONTH).agg(
        *build_series_pivot_exprs(series)
    )


def fill_aligned_months(
    aligned_df: DataFrame,
    series: Sequence[str] = SERIES,
    keys: Sequence[str] = STUDY_KEYS,
) -> DataFrame:
    """Forward-fill ``align_monthly_series`` output over a complete calendar; ``is_added`` flags unobserved months.

    A month that begins before the study's start date still anchors the calendar, but it is not returned
    and its values are not carried forward.
    """
    masked_df = rewrite_columns(
        aligned_df, series, f"if({IN_STUDY_PREDICATE}, {{0}}, NULL)"
    )
    return add_missing_months(forward_fill(masked_df, keys, series), keys).where(
        IN_STUDY_PREDICATE
    )


def monthly_panels(
    entries: DataFrame,
    monthly_totals: DataFrame,
    series: Sequence[str] = SERIES,
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each study's ``series`` forward-filled over a complete monthly calendar; see ``align_monthly_series``."""
    keys = [*STUDY_KEYS, *version_cols]
    return fill_aligned_months(
        align_monthly_series(entries, monthly_totals, series, version_cols),
        series,
        keys,
    ).select(*keys, MONTH, *series)


def build_catalog_histories(entries: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Return one row per entry with its panel's first month and a monthly ``value`` array; see ``build_catalog_panels``."""
    study_window = Window.partitionBy(*STUDY_KEYS)
    histories = _build_entry_histories(entries, monthly_totals, how="left").withColumns(
        {
            "first": F.min(F.array_min(MONTH)).over(study_window),
            "last": F.max(F.array_max(MONTH)).over(study_window),
        }
    )
    histories = histories.withColumn(
        "first", F.expr("if(first >= first_day, first, add_months(first, 1))")
    )

    def build_run(month: Column, value: Column) -> Column:
        return F.struct(month_number(month).alias("start"), value.alias("value"))

    def expand_run(run: Column, index: Column) -> Column:
        end = F.coalesce(F.get("runs", index + 1)["start"], month_number("last") + 1)
        return F.array_repeat(run["value"], end - run["start"])

    # Forward-fill by repeating each value until the next one, padding with nulls before the first.
    observed_runs = F.zip_with(MONTH, "mean_value", build_run)
    valid_runs = F.filter(
        observed_runs,
        lambda run: (run["start"] >= month_number("first")) & run["value"].isNotNull(),
    )
    runs = F.concat(
        F.array(build_run(F.col("first"), F.lit(None).cast("double"))),
        F.coalesce(valid_runs, F.array()),
    )
    filled_values = F.flatten(F.transform("runs", expand_run)).alias("value")
    panels = histories.where("first <= last").withColumn("runs", runs)
    return panels.select(*entries.columns, F.col("first").alias(MONTH), filled_values)


def explode_histories(
    histories: DataFrame,
    keys: Sequence[str] = ENTRY_KEYS,
    values: Sequence[str] = ("value",),
) -> DataFrame:
    """Explode the ``values`` arrays from ``build_catalog_histories`` to one row per month, without a shuffle."""
    exploded_df = histories.select(
        *keys, MONTH, F.posexplode(F.arrays_zip(*values)).alias("place", "cell")
    )
    return exploded_df.select(
        *keys, F.add_months(MONTH, F.col("place")).alias(MONTH), "cell.*"
    )


def build_catalog_panels(
    entries: DataFrame, monthly_totals: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build ``monthly_panels`` for every series in the catalog, in long format with ``series`` and ``value`` columns.

    Series names are values rather than column names, so there may be any number and they may contain any character.
    The result is partitioned by study. ``extra_cols`` lists additional columns of ``entries`` to keep.
    """
    return explode_histories(
        build_catalog_histories(entries, monthly_totals), [*ENTRY_KEYS, *extra_cols]
    )


def _compute_cumulative_day_counts(monthly_totals: DataFrame) -> DataFrame:
    """Build a ``calendar`` array per source, starting at ``first_month``, for looking up cumulative day counts by date.

    For both ``observed`` and ``valued`` (non-null) days, each month stores a bitmask and the count in all earlier months.
    """
    day_filters = {
        "observed": "true",
        "valued": f"{_effective_total_sql('count', 'item.')} > 0",
    }
    bitmask_template = "coalesce(aggregate(days, 0L, (bits, item) -> bits | if({}, shiftleft(1L, day(item.day)), 0L)), 0L)"
    bitmask_df = monthly_totals.withColumns(
        {
            kind: F.expr(bitmask_template.format(condition))
            for kind, condition in day_filters.items()
        }
    )
    bitmask_df = rewrite_columns(
        add_missing_months(bitmask_df.drop("days"), SOURCE_KEYS),
        day_filters,
        "if(is_added, 0L, {0})",
    )
    prior_counts = {
        f"{kind}_before": F.sum(F.bit_count(kind)).over(
            time_ordered_window(SOURCE_KEYS)
        )
        - F.bit_count(kind)
        for kind in day_filters
    }
    calendar = F.sort_array(
        F.collect_list(F.struct(MONTH, *day_filters, *prior_counts))
    ).alias("calendar")
    return (
        bitmask_df.withColumns(prior_counts)
        .groupBy(*SOURCE_KEYS)
        .agg(F.min(MONTH).alias("first_month"), calendar)
    )


def _count_days_up_to(day: Column, kind: str) -> Column:
    month_index = month_number(day) - month_number("first_month")
    month = F.get("calendar", F.least(month_index, F.size("calendar") - 1))
    last_bit = F.when(month_index < F.size("calendar"), F.dayofmonth(day)).otherwise(31)
    later_days_mask = F.call_function("shiftright", month[kind], last_bit + 1)
    return F.zeroifnull(
        month[f"{kind}_before"]
        + F.bit_count(month[kind])
        - F.bit_count(later_days_mask)
    )


def silent_entries(entries: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Return the catalog entries that produce no values, with the first ``reason`` that applies.

    Each entry joins to a single row for its source and compares the cumulative day counts at both ends of its range.
    """

    def has_no_days(kind: str) -> Column:
        return _count_days_up_to(F.col("last_day"), kind) <= _count_days_up_to(
            F.date_sub("first_day", 1), kind
        )

    reason = (
        F.when(F.isnull("first_day"), "no_study")
        .when(F.isnull("calendar"), "no_source")
        .when(has_no_days("observed"), "out_of_range")
        .when(has_no_days("valued"), "no_values")
    )
    joined_df = salted_join(
        entries,
        _compute_cumulative_day_counts(monthly_totals),
        SOURCE_KEYS,
        spread_by="study_id",
        how="left",
    )
    return joined_df.select(*ENTRY_KEYS, *SOURCE_KEYS, reason.alias("reason")).where(
        F.isnotnull("reason")
    )


def compute_monthly_source_prices(feed: DataFrame) -> DataFrame:
    """Compute each market source's monthly mean price, using adjusted prices if it has any and leaving gaps null."""
    totals = aggregate_period_totals(
        get_latest_observations(feed), truncate_to_month("observed_at").alias(MONTH)
    )
    return add_missing_months(
        flag_adjusted_sources(totals), SOURCE_KEYS, blank=_TOTAL_COLUMNS
    ).selectExpr(
        "source_id",
        MONTH,
        "if(is_adjusted, 'adj_close', 'close_price') AS price_column",
        f"coalesce({_effective_total_sql('count')}, 0) AS bar_count",
        f"try_divide({_effective_total_sql('total')}, {_effective_total_sql('count')}) AS mean_price",
    )
