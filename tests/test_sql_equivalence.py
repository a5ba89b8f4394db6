"""Tests that every query with a SQL equivalent matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chatlake.plans import load_equivalent_sql, get_named_queries, list_queries_with_sql
from tests.comparison import assert_same_table, run_sql

DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a Spark result future per selected case. Cases run concurrently because small jobs leave cores idle."""
    data_dirs = {name: request.getfixturevalue(name) for name in DATA_DIR_FIXTURES}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query: str, folder: str):
        session = spark.newSession()
        if folder == "awkward_dir":
            # Disable auto-broadcast to exercise the shuffle and salted joins used for large tables.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return get_named_queries()[query](session, data_dirs[folder]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["folder"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("query", list_queries_with_sql())
def test_query_matches_equivalent_sql(request, results, query, folder):
    expected = run_sql(request.getfixturevalue(folder), load_equivalent_sql(query))
    assert_same_table(results[query, folder].result(), expected)
