"""Queries that prepare the feature table for training: split, folds, scaling and screening."""

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.columns import MONTH, PANEL, PRICE, TARGET_RETURN
from pricehorizon.models.scaling import Scaling
from pricehorizon.models.trees import SELECTED_FEATURES
from pricehorizon.operators.correlation import screen_features
from pricehorizon.operators.features import FEATURE_NAMES
from pricehorizon.operators.splits import assign_folds
from pricehorizon.plans.inputs import split_features
from pricehorizon.runtime import new_work_dir
from pricehorizon.sources.tables import write_table


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row to train (first 85% of labeled months), test (the rest) or future (unlabeled)."""
    split = split_features(spark, data_dir, [PRICE, TARGET_RETURN])
    return split.named_rows.select(*PANEL, MONTH, "split_name", PRICE, TARGET_RETURN)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to five expanding-window validation folds, each trained only on earlier months."""
    train = split_features(spark, data_dir, [TARGET_RETURN]).train
    return assign_folds(train, train.folds()).select(
        "fold_no", *PANEL, MONTH, "fold_role"
    )


def scaled_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the 65 model features using training statistics only, and write the scaling parameters."""
    split = split_features(spark, data_dir)
    scaling = Scaling.of(split.train.rows, FEATURE_NAMES)
    write_table(
        scaling.table(spark).coalesce(1), new_work_dir(spark, "design"), "scaling"
    )
    features = f"array({', '.join(scaling.expressions())}) AS features"
    return split.named_rows.selectExpr(
        *PANEL, MONTH, "split_name", "price AS current_price", TARGET_RETURN, features
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by correlation with the target return for model-free feature selection."""
    return screen_features(
        split_features(spark, data_dir).train.rows,
        FEATURE_NAMES,
        TARGET_RETURN,
        SELECTED_FEATURES,
    )
