"""Tests comparing built-in queries with their reference SQL in DuckDB on three datasets."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from farehouse.expected import has_expected_sql
from farehouse.plans import queries as plans
from farehouse.quality import queries as quality
from farehouse.reports import queries as reports
from farehouse.streaming import queries as streaming
from tests.comparing import assert_matches_sql, load_duckdb

QUERIES = [
    query
    for module in (plans, quality, reports, streaming)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_expected_sql(query)
]


@pytest.fixture(scope="module")
def folders(data_dir, awkward, empty) -> dict[str, str]:
    return {"sample": str(data_dir / "sf0.001"), "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> Iterator[dict[str, Future]]:
    """Yield a future per selected test ID. Cases run concurrently, as query planning dominates runtime."""

    def compare(query: Callable, files: str) -> None:
        assert_matches_sql(
            query(spark, folders[files]), query, load_duckdb(folders[files])
        )

    pool = ThreadPoolExecutor(5)
    selected_items = [
        item for item in request.session.items if item.path == request.path
    ]
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("files", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(request, comparisons, query, files):
    comparisons[request.node.nodeid].result()
