"""Tests for every catalog query against its reference SQL, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.expected import build_expected_sql
from tests.support import assert_same_table, data_folder, run_sql

# These queries have no exact SQL equivalent and are covered by test_estimates and test_learning.
QUERIES_WITHOUT_SQL = {
    "approx_active_stores",
    "approx_price_quantiles",
    "category_revenue_forecast",
    "store_churn_prediction",
    "store_segments",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request):
    return (
        data_folder("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_folder")
    )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    query_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.parent is request.node
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query=QUERIES[name]: query(spark, folder).toArrow())
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folder, name):
    actual = results[name].result()
    expected_sql = build_expected_sql(QUERIES[name])
    assert (expected_sql is None) == (name in QUERIES_WITHOUT_SQL)
    if expected_sql:
        assert_same_table(actual, run_sql(expected_sql, folder))
