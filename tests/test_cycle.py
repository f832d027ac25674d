"""Tests for report refresh, gauge publishing and the full cycle, including failure recovery."""

import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetpulse.operators import messaging, tasks
from fleetpulse.operators.snapshots import extract_readings
from fleetpulse.plans import audit, extracts, publish, refresh
from fleetpulse.plans.cycle import run_cycle
from fleetpulse.plans.reports import PARSED_FROM, REPORTS, Fleet
from fleetpulse.queries import jobs
from fleetpulse.queries.statements import statement
from fleetpulse.sources.warehouse import StoredTable
from tests.brute_force import brute_force_samples, expected_snapshots
from tests.support import (
    AS_OF,
    TABLES,
    assert_same_rows,
    parse_utc,
    final_plan,
    append_to_table,
    to_epoch_millis,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    make_warehouse,
)


@pytest.fixture(scope="module")
def refreshed(spark, fleets, tmp_path_factory):
    """Return a warehouse after one full report refresh on the corrupted fleet dataset."""
    warehouse = make_warehouse(
        spark, fleets["damaged"], tmp_path_factory.mktemp("refreshed")
    )
    refresh.refresh_reports(warehouse, AS_OF, label="first")
    return warehouse


@pytest.mark.parametrize("name", REPORTS)
def test_full_refresh_stores_each_report(refreshed, name):
    stored_df = refreshed.table(f"fleet_report_{name}").read()
    expected = run_sql(refreshed.sources.root, statement(name))
    assert stored_df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(stored_df), collect_sorted_rows(expected))


def test_full_refresh_logs_each_report_once(refreshed):
    log_table = refreshed.table("refresh_log")
    new_entries = collect_sorted_rows(log_table.read("first"))
    assert [row[:3] for row in new_entries] == sort_rows(
        (r.table, "R", AS_OF) for r in REPORTS.values()
    )
    assert all(elapsed > 0 for *_, elapsed in new_entries)
    assert (
        log_table.read().count() == refreshed.sources.read("refresh_log").count() + 18
    )


def test_audit_detects_duplicate_report_keys(refreshed):
    reports = refresh.read_stored_reports(refreshed)
    expected = Counter()
    for name, report_df in reports.items():
        if REPORTS[name].key:
            key_counts = Counter(
                collect_sorted_rows(report_df, "partner_name", *REPORTS[name].key)
            )
            expected.update(
                (name, k[0], n)
                for k, n in key_counts.items()
                if n > 1 and None not in k
            )
    actual = collect_sorted_rows(
        audit.report_key_violations(reports), "rule", "partner_name", "n_rows"
    )
    assert Counter(actual) == expected
    assert {"last_sync", "feedback_docs"} <= {rule for rule, *_ in actual}


def test_published_samples_match_brute_force(refreshed):
    publish.publish_gauges(refreshed, AS_OF)
    publish.publish_gauges(refreshed, AS_OF)
    actual = collect_sorted_rows(refreshed.table("gauge_samples").read())
    assert len({metric for metric, *_ in actual}) == 26
    assert_same_rows(actual, brute_force_samples(refreshed.sources.root))


def test_gateway_report_is_optional_and_can_be_derived_from_counters(refreshed, caplog):
    def build_gateway_report(warehouse):
        counters_df = extract_readings(warehouse.read("snapshots"))
        return messaging.gateway_health(counters_df, warehouse.read("urls"))

    def collect_gateway_labels(gateway):
        samples_df = publish.publish_gauges(refreshed, AS_OF, gateway=gateway)
        return collect_sorted_rows(
            samples_df.filter("metric = 'gateway_health_due'"), "labels"
        )

    assert collect_gateway_labels(lambda _: None) == []
    assert "no gateway report was supplied" in caplog.text
    assert any(
        'gateway_state="healthy"' in labels
        for (labels,) in collect_gateway_labels(build_gateway_report)
    )


def test_exposition_lists_each_series_once_under_its_type_line(refreshed):
    lines = [row.line for row in publish.publish_series(refreshed, AS_OF).collect()]
    series_keys = {sample[:4] for sample in brute_force_samples(refreshed.sources.root)}
    series_counts = Counter(metric for metric, *_ in series_keys)
    expected = [
        [f"# TYPE {metric} gauge", *[metric] * n]
        for metric, n in sorted(series_counts.items())
    ]
    assert len(expected) == 26
    assert [line.partition("{")[0] for line in lines] == sum(expected, [])


def test_refresh_parses_each_table_once_and_logs_incrementally(
    spark, fleets, tmp_path, monkeypatch
):
    warehouse = make_warehouse(spark, fleets["tiny"], tmp_path)
    original_parse = Fleet.with_one_pass
    original_store = refresh.store_report
    parse_micros = {}
    logged_micros = {}

    def timed_parse(fleet, reports, table, scratch):
        start_time = time.monotonic()
        parsed = original_parse(fleet, reports, table, scratch)
        parse_micros[table] = (time.monotonic() - start_time) * 1e6
        return parsed

    def spy_store_report(warehouse, fleet, name):
        scanned_tables = {Path(file).stem for file in fleet.report(name).inputFiles()}
        assert name == "datasource_freshness" or scanned_tables.isdisjoint(
            PARSED_FROM.values()
        )
        if name == "lapsed_workers":
            logged_micros.update(
                collect_sorted_rows(log_table.read("run"), "view_name", "elapsed_us")
            )
        return original_store(warehouse, fleet, name)

    log_table = warehouse.table("refresh_log")
    monkeypatch.setattr(Fleet, "with_one_pass", timed_parse)
    monkeypatch.setattr(refresh, "store_report", spy_store_report)
    refresh.refresh_reports(warehouse, AS_OF, label="run")
    assert set(parse_micros) == {"docs", "users_meta", "snapshots"}
    assert logged_micros["fleet_report_last_sync"] > parse_micros["docs"]


def test_samples_can_be_published_directly_from_sources(spark, fleets):
    source_dir = fleets["tiny"]
    assert_same_rows(
        collect_sorted_rows(jobs.export_gauge_samples(spark, source_dir)),
        brute_force_samples(source_dir),
    )


def test_publish_requires_stored_reports(spark, fleets, tmp_path):
    with pytest.raises(FileNotFoundError, match="fleet_report_"):
        publish.publish_gauges(make_warehouse(spark, fleets["sample"], tmp_path), AS_OF)


def test_refresh_overwrites_only_selected_reports(spark, fleets, tmp_path):
    warehouse = make_warehouse(spark, fleets["sample"], tmp_path)
    warehouse.table("finance_rollup").replace(spark.range(3))
    for name in ("last_sync", "lapsed_workers"):
        warehouse.table(REPORTS[name].table).replace(spark.range(3))
    for _ in range(2):
        refresh.refresh_reports(warehouse, AS_OF, ["lapsed_workers", "last_sync"])
    lapsed_df = warehouse.table("fleet_report_lapsed_workers").read()
    assert collect_sorted_rows(lapsed_df) == collect_sorted_rows(
        run_sql(fleets["sample"], statement("lapsed_workers"))
    )
    assert warehouse.table("finance_rollup").read().count() == 3
    initial_log_count = warehouse.sources.read("refresh_log").count()
    assert warehouse.read("refresh_log").count() == initial_log_count + 4


def test_cycle_writes_exactly_once_when_interrupted_at_each_stage(
    spark, fleets, tmp_path, monkeypatch
):
    source_dir = Path(fleets["tiny"])
    warehouse = make_warehouse(spark, source_dir, tmp_path)
    original_write = StoredTable._write

    def interrupt_cycle_at(table_name, failing_mode):
        def failing_write(table, rows, mode, label):
            if table.path.endswith(f"/{table_name}") and mode == failing_mode:
                raise InterruptedError(table_name)
            return original_write(table, rows, mode, label)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "_write", failing_write)
            run_cycle(warehouse, AS_OF)
        return warehouse.table_names()

    ingested_tables = ["snapshots", "snapshots_free_ids"]
    assert interrupt_cycle_at("snapshots", "append") == ingested_tables
    assert interrupt_cycle_at("checkpoints", "append") == [
        "checkpoints",
        *ingested_tables,
    ]
    written_tables = interrupt_cycle_at("fleet_report_last_sync", "replace")
    assert (
        "fleet_report_lapsed_workers" not in written_tables
        and "gauge_samples" not in written_tables
    )
    initial_log_count = pq.read_table(source_dir / "refresh_log.parquet").num_rows
    assert warehouse.read("refresh_log").count() == initial_log_count + 16
    assert "gauge_samples" not in interrupt_cycle_at("gauge_samples", "replace")
    row_counts = dict(collect_sorted_rows(run_cycle(warehouse, AS_OF)))

    updated_dir = tmp_path / "updated"
    for name in TABLES:
        append_to_table(updated_dir, name, warehouse.read(name).toArrow())
    derived_names = [*REPORTS, "core_version", "sync_backlog", "refresh_staleness"]
    initial_snapshot_count = pq.read_table(source_dir / "snapshots.parquet").num_rows
    assert row_counts == {
        "snapshots": initial_snapshot_count + len(expected_snapshots(source_dir)),
        "checkpoints": run_sql(
            source_dir, statement("capture_sync_checkpoints")
        ).num_rows,
        "refresh_log": initial_log_count + 18,
        "gauge_samples": len(brute_force_samples(updated_dir)),
        **{
            name: run_sql(updated_dir, statement(name)).num_rows
            for name in derived_names
        },
    }


def test_reports_can_be_built_from_stored_extracts(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    warehouse = make_warehouse(spark, source_dir, tmp_path)
    extracts.build_task_extract(warehouse)
    extracts.build_error_extract(warehouse)
    extracts.build_extracts(warehouse)
    by_state_df = tasks.tasks_by_state(warehouse.read("task_extract"), AS_OF)
    assert collect_sorted_rows(by_state_df) == collect_sorted_rows(
        run_sql(source_dir, statement("stream_tasks_by_state"))
    )
    assert "PartitionFilters: [isnotnull(day" in final_plan(by_state_df)
    for file in (tmp_path / "warehouse/task_extract").glob("*/day=2024*/*.parquet"):
        titles = list(zip(pq.ParquetFile(file).read()["task"].to_pylist()))
        assert titles == sort_rows(titles)

    no_docs_dir = tmp_path / "without_docs"
    append_to_table(
        no_docs_dir, "partners", pq.read_table(source_dir / "partners.parquet")
    )
    report_names = [
        "tasks_by_state",
        "tasks_by_user",
        "invalid_docs",
        "invalid_doc_errors",
    ]
    warehouse = make_warehouse(spark, no_docs_dir, tmp_path)
    stored_extracts = extracts.read_stored_extracts(warehouse)
    rebuilt_reports = refresh.refresh_reports(
        warehouse, AS_OF, report_names, ready=stored_extracts
    )
    for name in report_names:
        assert collect_sorted_rows(rebuilt_reports[name]) == collect_sorted_rows(
            run_sql(source_dir, statement(name))
        )


def test_task_extract_preserves_extreme_dates_when_partitioned_by_day(spark, tmp_path):
    days = ["0001-01-01", "1582-10-10", "1969-12-31", "9999-12-31"]
    docs = [
        {"type": "task", "authoredOn": to_epoch_millis(f"{day}T23:59:59") + 999}
        for day in days
    ]
    append_to_table(tmp_path, "partners", [("p", None, 1, "Active")])
    append_to_table(tmp_path, "docs", [("p", doc) for doc in [{"type": "task"}, *docs]])
    extract_df = extracts.build_task_extract(make_warehouse(spark, tmp_path, tmp_path))
    dated_rows = [(parse_utc(day).date(), parse_utc(f"{day}T23:59:59")) for day in days]
    assert collect_sorted_rows(extract_df, "day", "authored_at") == [
        (None, None),
        *dated_rows,
    ]
