"""Test that each query with a reference SQL statement matches DuckDB's result for it."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.queries import available_queries


def queries_with_sql() -> Iterator:
    for name, query in available_queries().items():
        if statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, statement, id=name)


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[str, Future]]:
    """Submit the selected comparisons and yield their futures, keyed by test name.

    They run concurrently because small Spark jobs leave most cores idle.
    """

    def compare(query, statement, data_dir):
        assert_matches_sql(query(spark, data_dir), statement, data_dir)

    def submit_comparison(query, statement, folder):
        return pool.submit(compare, query, statement, request.getfixturevalue(folder))

    pool = ThreadPoolExecutor(max_workers=6)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.name: submit_comparison(**item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, request, folder, query, statement):
    comparisons[request.node.name].result()
