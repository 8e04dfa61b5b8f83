"""Helpers for comparing DataFrames with DuckDB results over the same tables."""

import math
from concurrent.futures import ThreadPoolExecutor

import duckdb

from tests.support.datasets import TABLE_COLUMNS


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def _sort_key(row):
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    non_floats = [
        value.timestamp() if hasattr(value, "timestamp") else value
        for value in non_floats
    ]
    return repr(non_floats), [
        value for value in row.values() if isinstance(value, float)
    ]


def _same(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-14)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order: columns and types exactly, floats within tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_same, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def get_queries_with_sql(module, sql_module):
    """Return (name, function, SQL) for each query in ``module`` that has SQL in ``sql_module``."""
    return [
        (name, function, getattr(sql_module, name.upper()))
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and hasattr(sql_module, name.upper())
    ]


def run_queries_concurrently(request, spark, dataset):
    """Run the ``query`` of each selected test in the requesting module concurrently.

    Planning dominates the runtime of small queries, so this is much faster than running them
    serially. Each query gets its own session. Returns a completed future of the rows for each query.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]

    def run_query(query):
        session = spark.newSession()
        for name, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(name):
                session.conf.set(name, value)
        return collect_rows(query(session, dataset.path))

    queries = dict.fromkeys(case["query"] for case in reversed(cases))
    with dataset.conditions(spark), ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(run_query, query) for query in queries}
