"""Helpers for comparing a query's result against its reference SQL run in DuckDB."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from txnflow.data_folder import TABLE_SCHEMAS
from txnflow.sql_files import load_sql, list_sql_names

PARALLEL_QUERIES = 6


def has_sql(query: Callable) -> bool:
    return bool(_get_package_name(query)) and query.__name__ in list_sql_names(
        _get_package_name(query)
    )


def run_queries_concurrently(
    queries: Iterable[Callable], spark, data_dir: str
) -> dict[Callable, Future]:
    """Return a completed future per query. Small queries mostly wait, so several run at a time."""
    with ThreadPoolExecutor(PARALLEL_QUERIES) as pool:
        return {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in queries
        }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, query: Callable, data_dir: str) -> None:
    expected = run_sql(load_sql(_get_package_name(query), query.__name__), data_dir)
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [
        (f.name, "ascending") for f in expected.schema if f.type != pa.float64()
    ]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in expected.schema:
        expected_values = expected[field.name].to_pylist()
        if field.type == pa.float64():
            expected_values = [
                None if x is None else pytest.approx(x, rel=1e-9, abs=1e-12)
                for x in expected_values
            ]
        assert (
            result[field.name].to_pylist() == expected_values
        ), f"{field.name} differs"


def _get_package_name(query: Callable) -> str:
    return query.__module__.rpartition(".")[0]
