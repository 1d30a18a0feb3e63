"""Pooled model with one feature per catalog source, for any number of sources."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricehorizon.columns import HORIZON, MONTH, PRICE, TARGET_RETURN
from pricehorizon.functions.indicators import growth
from pricehorizon.jobs.explore import write_tables
from pricehorizon.jobs.ingest import read_catalog_entries, read_feeds
from pricehorizon.models.ridge import Ridge
from pricehorizon.operators import feeds
from pricehorizon.operators.features import TARGETS, add_features, window_feature
from pricehorizon.operators.feeds import ENTRY_KEYS, SOURCE_KEYS, STUDY_KEYS
from pricehorizon.operators.scoring import (
    compute_accuracy_metrics,
    with_outcome_columns,
)
from pricehorizon.operators.skew import salted_join
from pricehorizon.operators.sparse_inputs import (
    INPUTS,
    listed_inputs,
    number_inputs,
    with_listed_vectors,
)
from pricehorizon.operators.splits import Split
from pricehorizon.runtime import materialize, create_small_dataframe
from pricehorizon.sources.tables import write_table

_WEIGHTS_SCHEMA = (
    "feed string, source_id string, study_count bigint, weight double, intercept double"
)
_FIT_SCHEMA = "train_rows bigint, input_count int, penalty double, steps int, weight_error_bound double, converged boolean"

log = logging.getLogger(__name__)


def source_momentum(
    indexed_entries: DataFrame, monthly_df: DataFrame, n_features: int
) -> DataFrame:
    """Build an ``inputs`` vector for each labelled study month from the three-month returns of the study's sources.

    ``indexed_entries`` maps each catalog entry to its source's ``input_no``; ``monthly_df`` holds monthly totals
    per source. No further shuffle is needed once the source histories are partitioned by study.
    """
    is_first_alias = F.col("series") == F.min("series").over(
        Window.partitionBy(*STUDY_KEYS, "input_no")
    )
    masked_entries = indexed_entries.withColumn(
        "input_no", F.when(is_first_alias, F.col("input_no"))
    )
    long_panels = feeds.build_catalog_panels(masked_entries, monthly_df, ["input_no"])
    returns = add_features(
        long_panels, ENTRY_KEYS, [window_feature("moved", growth, "value", HORIZON)]
    )
    momentum = returns.withColumns(
        {
            PRICE: F.when(F.col("series") == PRICE, F.col("value")),
            "value": F.col("moved"),
        }
    )
    prices = momentum.groupBy(*STUDY_KEYS, MONTH).agg(
        F.max(PRICE).alias(PRICE), listed_inputs()
    )
    return with_listed_vectors(
        add_features(prices, STUDY_KEYS, TARGETS).where(F.isnotnull(TARGET_RETURN)),
        n_features,
    )


def run_source_model(
    spark: SparkSession, input_dir: str, output_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Fit a pooled ridge regression of price returns on the momentum of each study's sources.

    Writes ``model_input``, its feature index mapping ``input_numbers``, ``fit_summary`` with the convergence
    status, the holdout ``metrics`` and ``weights``. Returns the weights, one row per source.
    """
    entries = materialize(read_catalog_entries(spark, input_dir))
    monthly_df = feeds.aggregate_source_months(read_feeds(spark, input_dir))
    index_df = write_table(
        number_inputs(entries.select(*SOURCE_KEYS)), output_dir, "input_numbers"
    )
    indexed_entries = materialize(
        salted_join(entries, index_df, SOURCE_KEYS, spread_by="study_id")
    )
    n_features = index_df.count()
    split = Split.of(
        write_table(
            source_momentum(indexed_entries, monthly_df, n_features),
            output_dir,
            "model_input",
        )
    )
    if not split.train.size:
        log.warning("The panels have no training rows; no model was fitted.")
        return write_table(
            create_small_dataframe(spark, [], _WEIGHTS_SCHEMA), output_dir, "weights"
        )

    learner = Ridge(
        featuresCol=INPUTS,
        labelCol=TARGET_RETURN,
        predictionCol="predicted_return",
        penalty=penalty,
    )
    model = learner.fit(split.train.rows)
    log.info(
        "The fit of %d sources %s.",
        n_features,
        "converged" if model.converged else "did not converge",
    )
    train_entries = indexed_entries.join(
        split.train.rows.select(*STUDY_KEYS).distinct(), list(STUDY_KEYS), "left_semi"
    )
    study_counts = train_entries.groupBy("input_no").agg(
        F.count_distinct(*STUDY_KEYS).alias("study_count")
    )
    weights = index_df.join(study_counts, "input_no", "left").join(
        model.weights_table(spark), "input_no"
    )
    summary = (
        split.train.size,
        n_features,
        penalty,
        *map(model.getOrDefault, ("steps", "errorBound")),
        model.converged,
    )
    tables = {
        "weights": weights.fillna({"study_count": 0}).drop("input_no"),
        "fit_summary": create_small_dataframe(spark, [summary], _FIT_SCHEMA),
        "metrics": compute_accuracy_metrics(
            with_outcome_columns(model.transform(split.test.rows)), []
        ),
    }
    return write_tables(spark, tables, output_dir)["weights"]
