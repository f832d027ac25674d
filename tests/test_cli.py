"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from fleetpulse.cli import main
from fleetpulse.queries.context import AS_OF_SETTING
from fleetpulse.queries.statements import statement
from fleetpulse.session import overridden
from fleetpulse.sources.schemas import TENANT_SCHEMAS
from tests.support import append_to_table, collect_sorted_rows, run_sql, make_warehouse


def test_refreshed_report_can_be_queried_in_sql(spark, data_root, tmp_path, capsys):
    source_dir = data_root / "sf0.001"
    output_dir = tmp_path / "output"
    (tmp_path / "warehouse").mkdir()
    path_args = [
        "--source",
        str(source_dir),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    table = "fleet_report_form_completions"
    as_of_args = ["--as-of", "2024-01-31T12:00Z"]

    assert main(["refresh", *path_args, *as_of_args, "--only", "form_completions"]) == 0
    report_table = make_warehouse(spark, source_dir, tmp_path).table(table)
    report_table.append(report_table.read().limit(0))
    assert main(["compact", *path_args, table]) == 0
    assert (
        main(["sql", *path_args, "--output", str(output_dir), f"SELECT * FROM {table}"])
        == 0
    )
    assert collect_sorted_rows(pq.read_table(output_dir)) == collect_sorted_rows(
        run_sql(source_dir, statement("form_completions"))
    )

    assert main(["obsolete", *path_args]) == 0
    loads = ["000001-replace-20240131T120000.000000", "000002-append"]
    obsolete_paths = [f"{report_table.path}/load={name}" for name in loads]
    assert capsys.readouterr().out.split() == obsolete_paths


def test_named_query_uses_as_of_timestamp(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    output_dir = tmp_path / "output"
    options = [
        "--source",
        str(source_dir),
        "--as-of",
        "2024-02-10",
        "--output",
        str(output_dir),
    ]
    with overridden(spark, {AS_OF_SETTING: ""}):
        assert main(["query", "refresh_staleness", *options]) == 0
    expected_sql = f"SELECT view_name, days_since_refresh + 10 FROM ({statement('refresh_staleness')})"
    actual = collect_sorted_rows(
        pq.read_table(output_dir), "view_name", "days_since_refresh"
    )
    assert actual == collect_sorted_rows(run_sql(source_dir, expected_sql))


def test_tenant_stores_can_be_configured_in_a_connector_file(spark, tmp_path):
    append_to_table(
        tmp_path,
        "partners",
        [("a", None, 7, "Active"), ("unreachable", None, 8, "Paused")],
    )
    for table in TENANT_SCHEMAS:
        (tmp_path / f"7-{table}").write_text('{"uuid": "r", "chw": "w"}')
    connector = {
        "format": "json",
        "address": {"path": f"{tmp_path}/{{port}}-{{table}}"},
    }
    (tmp_path / "connector").write_text(json.dumps(connector))
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    path_args = ["--source", str(tmp_path), "--warehouse", warehouse.root]
    assert (
        main(["consolidate", *path_args, "--connector", str(tmp_path / "connector")])
        == 0
    )
    assert collect_sorted_rows(warehouse.reading_copies().read("submissions")) == [
        ("a", "r", "w")
    ]


def test_missing_input_is_reported_in_one_line(spark, tmp_path, capsys):
    assert (
        main(["ingest", "--source", str(tmp_path), "--warehouse", str(tmp_path)]) == 1
    )
    assert capsys.readouterr().err.startswith("fleetpulse: missing input")


def test_list_command_describes_each_query(capsys):
    assert main(["list"]) == 0
    assert (
        "tasks_by_state                The last 60 days' tasks"
        in capsys.readouterr().out
    )


def test_unknown_query_is_a_usage_error():
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--source", "anywhere"])
