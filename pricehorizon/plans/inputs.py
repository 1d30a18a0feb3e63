"""Shared inputs for the model training queries, based on a feature table computed once from the raw panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricehorizon.columns import MONTH, PANEL, PRICE, TARGET_PRICE, TARGET_RETURN
from pricehorizon.models.elastic_net import ElasticNet, LinearModel
from pricehorizon.models.learner import Model, NullModel
from pricehorizon.operators.features import FEATURE_NAMES, compute_feature_table
from pricehorizon.operators.splits import Period, Split
from pricehorizon.runtime import materialize, new_work_dir
from pricehorizon.sources.tables import read_table, table_path

_MODEL_COLUMNS = (PRICE, TARGET_PRICE, TARGET_RETURN, *FEATURE_NAMES)


def _load_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return compute_feature_table(
        read_table(spark, data_dir, "raw_panels"), PANEL
    ).selectExpr(*PANEL, MONTH, *columns)


def split_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = _MODEL_COLUMNS
) -> Split:
    """Select the keys and ``columns`` from the feature table and split it chronologically."""
    return Split.of(materialize(_load_features(spark, data_dir, columns)))


def fit_and_persist_linear_model(train: Period, model_dir: str) -> Model:
    """Fit the default elastic net, save it to ``model_dir`` and return the reloaded model."""
    if not train.size:
        return NullModel()
    spark = train.table.sparkSession
    ElasticNet().fit(train).save(spark, model_dir)
    return LinearModel.load(spark, model_dir)


def prepare_job_paths(
    spark: SparkSession, data_dir: str, job_name: str
) -> tuple[str, str]:
    """Write the feature table for a job and return its path and a new directory for the job's output."""
    work_dir = new_work_dir(spark, job_name)
    features_path = table_path(work_dir, "features")
    _load_features(spark, data_dir, _MODEL_COLUMNS).write.parquet(features_path)
    return features_path, work_dir
