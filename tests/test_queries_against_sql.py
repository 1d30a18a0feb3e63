"""Compare every query that can be expressed in SQL with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricehorizon.plans import (
    bars_sql,
    design_sql,
    exploration_sql,
    features_sql,
    feeds_sql,
    files_sql,
    forecast_log_sql,
    streams_sql,
)
from pricehorizon.plans.catalog import QUERIES
from tests.support import assert_same_rows, to_pandas, query_duckdb

MODULES = (
    feeds_sql,
    files_sql,
    features_sql,
    exploration_sql,
    bars_sql,
    design_sql,
    forecast_log_sql,
    streams_sql,
)
STATEMENTS = {
    name: vars(module)[name.upper()]
    for module in MODULES
    for name in QUERIES
    if name.upper() in vars(module)
}


@pytest.fixture(scope="module", params=["data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, folder):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_equals_its_sql"
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda query: to_pandas(query(spark, folder)), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_equals_its_sql(folder, results, name):
    expected = query_duckdb(folder, STATEMENTS[name])
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "column, change", [("vol_12m", 1e-6), ("vol_12m", float("nan")), ("panel_id", 1)]
)
def test_assert_same_rows_detects_single_value_mismatch(awkward_data, column, change):
    expected = query_duckdb(awkward_data, exploration_sql.YEARLY_VOLATILITY)
    modified_df = expected.copy()
    modified_df.loc[modified_df["vol_12m"].idxmax(), column] += change
    with pytest.raises(AssertionError):
        assert_same_rows(modified_df, expected)
