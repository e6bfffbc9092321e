"""Compare each query with its reference SQL, where one is defined."""

import pytest

from replygate.queries.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), get_reference_sql(query), small_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_joins(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
