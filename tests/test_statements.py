"""Check each query against its DuckDB reference SQL, where one exists."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tickloom.plans import all_queries, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(get_reference_sql(query), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
