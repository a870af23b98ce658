"""Test that each named query with reference SQL returns the same rows as that SQL."""

import pytest

from headway.plans.catalog import discover_queries
from tests.comparing import assert_matches_sql, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, tables_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, tables_dir), get_reference_sql(QUERIES[name]), tables_dir
    )
