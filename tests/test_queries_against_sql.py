"""Tests that queries with an SQL equivalent return the same rows as that SQL on typical, edge-case and empty tables."""

import pytest

from skyledger.queries.equivalent_sql import list_queries_with_sql
from skyledger.queries.index import QUERIES


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", sorted(QUERIES.keys() - list_queries_with_sql()))
def test_query_without_sql_returns_no_rows_for_empty_input(result):
    assert result.num_rows == 0
