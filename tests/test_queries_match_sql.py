"""Check that every query with a SQL equivalent matches the DuckDB result."""

from importlib import import_module

import pytest

from tests.support.compare import (
    assert_same_rows,
    run_queries_concurrently,
    run_sql,
    get_queries_with_sql,
)

MODULES = [
    "dump",
    "ranking",
    "exchange",
    "reports",
    "variants",
    "crawl",
    "changes",
    "structure",
]
CASES = [
    pytest.param(query_fn, sql, id=name)
    for module in MODULES
    for name, query_fn, sql in get_queries_with_sql(
        import_module(f"linkloom.queries.{module}"),
        import_module(f"linkloom.queries.{module}_sql"),
    )
]


@pytest.fixture(scope="module")
def results(request, spark, data_set):
    return run_queries_concurrently(request, spark, data_set)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(results, data_set, query, sql):
    assert_same_rows(results[query].result(), run_sql(sql, data_set.path))
