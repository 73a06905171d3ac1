"""Test that every query with a SQL equivalent matches it on regular and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql
from tests.datasets import LOW_LIMITS_CONFIG


def discover_sql_queries():
    for area in (
        "ingestion",
        "preparation",
        "scoring",
        "evaluation",
        "monitoring",
        "streams",
    ):
        query_module = import_module(f"auscult.plans.{area}")
        for name, sql in vars(import_module(f"auscult.plans.{area}_sql")).items():
            query = getattr(query_module, name.lower(), None)
            if (
                name.isupper()
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield pytest.param(query, sql, id=query.__name__)


def compare(spark, query, sql, data_dir, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    assert_matches_sql(query(session, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run all selected test cases concurrently, since a small query uses only one core."""
    futures = {}
    with ThreadPoolExecutor(5) as pool:
        for item in request.session.items:
            if item.module is request.module:
                query, sql, tables = map(
                    item.callspec.params.get, ("query", "sql", "tables")
                )
                settings = LOW_LIMITS_CONFIG if tables == "hostile_tables" else {}
                data_dir = request.getfixturevalue(tables)
                futures[query, tables] = pool.submit(
                    compare, spark, query, sql, data_dir, settings
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
@pytest.mark.parametrize(
    "tables", ["regular_dir", "hostile_tables", "sparse_dir", "empty_dir"]
)
def test_query_matches_reference_sql(comparisons, query, sql, tables):
    comparisons[query, tables].result()
