"""Tests that every query runs on a fleet with registered instances but no data yet."""

import pyarrow.parquet as pq
import pytest

from fleetpulse.queries.catalog import QUERIES
from fleetpulse.queries.statements import statement
from tests.support import TABLES, append_to_table, run_sql, submit_test_queries


@pytest.fixture(scope="module")
def idle_fleet(data_root, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("idle")
    urls = pq.read_table(data_root / "sf0.001" / "urls.parquet")
    for name in TABLES:
        append_to_table(source_dir, name, urls if name == "urls" else [])
    return str(source_dir)


@pytest.fixture(scope="module")
def results(request, spark, idle_fleet):
    yield from submit_test_queries(
        request, lambda name: QUERIES[name](spark, idle_fleet)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_tables(request, results, idle_fleet, name):
    row_count = results[request.node].result().num_rows
    if name == "key_violations":
        assert row_count == run_sql(idle_fleet, statement(name)).num_rows
    else:
        fixed_row_counts = {
            "refresh_all_reports": 18,
            "guarded_report_refresh": 18,
            "monitoring_cycle": 25,
        }
        assert row_count == fixed_row_counts.get(name, 0)
