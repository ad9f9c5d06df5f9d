"""Compare each query that has reference SQL against DuckDB results on the recorded tables."""

import pytest

from changeflow.queries.expected import build_expected_sql, list_sql_queries
from changeflow.queries.registry import all_queries
from tests.helpers import to_multiset


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(name, result_of, sql):
    expected_rows = sql(build_expected_sql(name))
    assert expected_rows, "an empty result would prove nothing"
    actual = to_multiset(
        [row[column] for column in expected_rows[0]]
        for row in result_of(all_queries()[name])
    )
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
