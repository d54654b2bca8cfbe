"""Test that each deterministic query matches its reference SQL run in DuckDB."""

import pytest

from ordermart.crosscheck import has_sql, load_sql
from ordermart.registry import get_all_queries
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
QUERY_PACKAGES = {
    name: query.__module__.removesuffix(".queries") for name, query in QUERIES.items()
}


@pytest.mark.parametrize(
    "name", [name for name, package in QUERY_PACKAGES.items() if has_sql(package, name)]
)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir),
        load_sql(QUERY_PACKAGES[name], name),
        awkward_dir,
    )
