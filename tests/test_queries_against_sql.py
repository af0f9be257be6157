"""Test that every built-in query with reference SQL returns exactly the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from daymend.queries import all_queries, expected_sql
from tests.support import assert_same_as_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if expected_sql(query)
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data_dir(request, data_root, odd_export) -> str:
    return odd_export if request.param == "odd" else str(data_root / request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each spends most of its time waiting."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query=query: query(spark.newSession(), data_dir).toArrow()
            )
            for name, query in QUERIES_WITH_SQL.items()
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, results, data_dir):
    assert_same_as_sql(
        results[name].result(), expected_sql(QUERIES_WITH_SQL[name]), data_dir
    )
