import os

import pytest
from pyspark.sql import SparkSession

from pricehorizon.columns import PANEL
from pricehorizon.operators.features import compute_feature_table
from pricehorizon.operators.splits import Split
from pricehorizon.runtime import SESSION_SETTINGS
from pricehorizon.sources.tables import read_table
from tests.awkward_tables import generate_all_tables
from tests.support import to_pandas, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a zone with historical midnight DST transitions to check that results are time zone independent.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def features_path(spark, data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "features.parquet")
    compute_feature_table(read_table(spark, data, "raw_panels"), PANEL).repartition(
        3, *PANEL
    ).write.parquet(path)
    return path


@pytest.fixture(scope="session")
def split(spark, features_path):
    return Split.of(spark.read.parquet(features_path))


@pytest.fixture(scope="session")
def feature_rows(split):
    """Return the feature table with its split names as a pandas DataFrame."""
    return (
        to_pandas(split.named_rows)
        .sort_values(["panel_id", "month_start"])
        .reset_index(drop=True)
    )


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_inputs(
        spark, tmp_path_factory.mktemp("awkward"), **generate_all_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_all_tables(), [])
    )
