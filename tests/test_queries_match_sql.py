"""Tests that each catalog query matches its reference SQL on edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbline.queries.catalog import all_queries, load_reference_sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if load_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Yield a future for each selected query. On data this small, running them concurrently saves minutes."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            n: pool.submit(
                lambda q: q(spark, awkward_dir).toArrow(), QUERIES_WITH_SQL[n]
            )
            for n in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, awkward_dir, name):
    expected = run_sql(awkward_dir, load_reference_sql(QUERIES_WITH_SQL[name]))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
