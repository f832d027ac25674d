"""Tests that every query with a SQL equivalent exactly matches the DuckDB result for that SQL."""

import pytest

from fleetpulse.queries.catalog import QUERIES
from fleetpulse.queries.statements import statement, load_sql_statements
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    submit_test_queries,
)


@pytest.fixture(scope="module")
def results(request, spark, fleets):
    yield from submit_test_queries(
        request, lambda fleet, name: QUERIES[name](spark, fleets[fleet])
    )


@pytest.mark.parametrize("name", load_sql_statements())
@pytest.mark.parametrize("fleet", ["sample", "damaged"])
def test_query_matches_reference_sql(request, results, fleets, fleet, name):
    expected = run_sql(fleets[fleet], statement(name))
    actual = results[request.node].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
