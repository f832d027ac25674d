"""Tests for the physical plan properties required to run at scale, and for empty input."""

import random
import re
import time
from datetime import timedelta

import pytest

from fleetpulse.operators.configuration import permission_users
from fleetpulse.operators.scrapes import assemble_scrapes
from fleetpulse.operators.snapshots import Timeline
from fleetpulse.plans.reports import REPORTS
from fleetpulse.queries import instances, scrapes
from fleetpulse.queries.catalog import QUERIES
from fleetpulse.queries.context import load_fleet
from fleetpulse.queries.statements import statement
from fleetpulse.session import overridden
from tests.support import (
    assert_same_rows,
    parse_utc,
    final_plan,
    make_df,
    append_to_table,
    collect_sorted_rows,
    run_sql,
)

FORBIDDEN_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_distributed_with_auto_broadcast_disabled(spark, fleets, name):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = load_fleet(spark, fleets["sample"]).report(name)
        plan = final_plan(report_df)
        assert not [
            node for node in (*FORBIDDEN_PLAN_PATTERNS, "Broadcast") if node in plan
        ]
        assert_same_rows(
            collect_sorted_rows(report_df),
            collect_sorted_rows(run_sql(fleets["sample"], statement(name))),
        )


def test_documents_are_prefiltered_parsed_once_and_aggregated_before_shuffle(
    spark, fleets
):
    plan = final_plan(load_fleet(spark, fleets["sample"]).get("tasks_by_state"))
    assert 'StringContains(doc,"task")' in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan


def test_filters_and_projections_are_pushed_down(spark, fleets):
    plan = final_plan(
        load_fleet(spark, fleets["sample"]).get("replication_failure_reasons")
    )
    assert "GreaterThanOrEqual(period_start,2023-12-03)" in plan
    assert "StringStartsWith(metric,replication:main:)" in plan
    assert "sum:double" not in plan


@pytest.mark.parametrize(
    "query, table",
    [
        (scrapes.analysis_doc, "responses"),
        (instances.version_upgrades, "snapshots"),
        (instances.monthly_deployments, "snapshots"),
        (instances.config_change_log, "snapshots"),
        (instances.metric_history, "snapshots"),
        (instances.sync_backlog, "snapshots"),
    ],
)
def test_large_table_is_scanned_once(spark, fleets, query, table):
    plan = final_plan(query(spark, fleets["sample"]))
    assert len(re.findall(rf"FileScan.*/{table}\.parquet", plan)) == 1
    assert not [node for node in FORBIDDEN_PLAN_PATTERNS if node in plan]


def test_recent_growth_reads_lookback_window_and_latest_prior_snapshot(spark, tmp_path):
    def make_snapshot(snapshot_id, created, doc_count, doctype="monitoring"):
        return (
            snapshot_id,
            1,
            doctype,
            parse_utc(created),
            {"couchdb": {"main": {"doc_count": doc_count}}},
        )

    history = [
        make_snapshot(9, "2019-01-01", 10),
        make_snapshot(3, "2020-01-01", 20),
        make_snapshot(4, "2020-01-01", 30),
        make_snapshot(5, "2021-01-01", 40, "analysis"),
        make_snapshot(1, "2023-11-03", 100),
    ]
    append_to_table(tmp_path, "snapshots", history)
    append_to_table(tmp_path, "urls", [(1, "https://a.example", "p", None, True, 1)])
    growth_df = QUERIES["export_replication_activity"](spark, str(tmp_path))
    assert "GreaterThanOrEqual(created,2023-11-0" in final_plan(growth_df)
    assert collect_sorted_rows(growth_df) == [("p", "a.example", "2023-11-03", 70)]


def test_recent_purges_apply_window_group_limit_before_shuffle(spark, fleets):
    plan = final_plan(QUERIES["export_recent_purges"](spark, fleets["sample"]))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


@pytest.fixture(scope="module")
def bulk_loaded(tmp_path_factory):
    """Write a skewed history in which most snapshots of one instance share a timestamp."""
    rng = random.Random(4)
    data_dir = tmp_path_factory.mktemp("bulk")
    loaded_at = parse_utc("2024-01-10T10:30")
    rows = []
    for snapshot_id in rng.sample(range(10**12), 40_000):
        value = rng.randrange(3)
        doc = {
            "version": {"app": f"4.{value}.0"},
            "appSettingRevs": value,
            "status": value,
        }
        created = loaded_at + timedelta(
            minutes=rng.randint(-90, 90) * (rng.random() < 0.1)
        )
        rows.append(
            (
                snapshot_id,
                1,
                rng.choice(["monitoring", "analysis", "error"]),
                created,
                doc,
            )
        )
    append_to_table(data_dir, "snapshots", rows)
    append_to_table(data_dir, "urls", [(1, "https://a.example", "p", None, True, 1)])
    return str(data_dir)


@pytest.mark.parametrize(
    "id_, second",
    [
        ("if(id = 0, 1000000000000, id)", "0"),
        ("shiftleft(id div 9000, 33) + id % 9000", "0"),
        ("if(id % 2 = 0, id, id * 1000000)", "id % 2"),
    ],
    ids=["an outlying id", "clusters of ids", "two crowded instants"],
)
def test_segments_are_balanced_with_skewed_ids_and_timestamps(spark, id_, second):
    columns = [f"{id_} AS id", "1 AS url_id", f"timestamp_seconds({second}) AS created"]
    snapshots_df = spark.range(200_000).selectExpr(*columns)
    sizes_df = (
        snapshots_df.withColumn("segment", Timeline(snapshots_df).segment)
        .groupBy("segment")
        .count()
    )
    assert max(collect_sorted_rows(sizes_df, "count"))[0] < 200_000 / 15


def test_permission_counts_do_not_rescan_users_per_permission(spark):
    users = [
        {"doc": {"_id": f"u{n % 49_000}", "roles": [f"r{n % 3}"]}}
        for n in range(50_000)
    ]
    config = {"permissions": {f"p{n}": ["r0", "r1"] for n in range(5000)}}
    bodies = {"users": {"rows": users}, "settings": {"settings": config}}
    rows = [
        (1, 1, parse_utc("2024-01-30"), name, 200, None, None, body)
        for name, body in bodies.items()
    ]
    start_time = time.monotonic()
    counts_df = permission_users(assemble_scrapes(make_df(spark, "responses", rows)))
    permitted_user_ids = {
        user["doc"]["_id"] for user in users if user["doc"]["roles"] != ["r2"]
    }
    assert (
        collect_sorted_rows(counts_df, "n_users") == [(len(permitted_user_ids),)] * 5000
    )
    assert time.monotonic() - start_time < 90


@pytest.mark.parametrize(
    "name",
    ["version_upgrades", "monthly_deployments", "config_change_log", "scrape_outages"],
)
def test_snapshot_order_is_preserved_with_tied_timestamps(spark, bulk_loaded, name):
    actual = collect_sorted_rows(QUERIES[name](spark, bulk_loaded))
    assert_same_rows(actual, collect_sorted_rows(run_sql(bulk_loaded, statement(name))))


def test_results_do_not_depend_on_session_time_zone(spark, fleets):
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = collect_sorted_rows(instances.messaging_daily(spark, fleets["sample"]))
    assert actual == collect_sorted_rows(
        run_sql(fleets["sample"], statement("messaging_daily"))
    )
