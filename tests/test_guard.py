"""Tests for the validated refresh, which rejects reports with duplicate keys."""

from collections import Counter
from datetime import timedelta

import pytest

from fleetpulse.plans.guard import UNIQUE_KEYS, refresh_with_validation
from fleetpulse.plans.refresh import refresh_reports
from fleetpulse.plans.reports import REPORTS
from fleetpulse.queries.statements import statement
from fleetpulse.sources.warehouse import StagedLoad
from tests.support import (
    AS_OF,
    append_to_table,
    collect_sorted_rows,
    run_sql,
    make_warehouse,
)

EARLIER = AS_OF - timedelta(days=7)
SYNC_REPORTS = ["last_sync", "lapsed_workers"]


def test_validation_outcomes_match_duplicate_keys_in_reference_sql(
    spark, fleets, tmp_path
):
    warehouse = make_warehouse(spark, fleets["damaged"], tmp_path)
    previous_reports = refresh_reports(warehouse, EARLIER)
    actual_df = refresh_with_validation(warehouse, AS_OF, label="guarded")
    expected = []
    for name in sorted(REPORTS):
        candidate = run_sql(fleets["damaged"], statement(name))
        keys = (
            collect_sorted_rows(candidate, "partner_name", *UNIQUE_KEYS[name])
            if name in UNIQUE_KEYS
            else []
        )
        duplicate_counts = [
            n for key, n in Counter(keys).items() if n > 1 and None not in key
        ]
        counts = len(candidate), len(duplicate_counts), sum(duplicate_counts)
        if duplicate_counts:
            expected.append(
                (name, "refused", *counts, previous_reports[name].count(), EARLIER)
            )
        else:
            expected.append((name, "published", *counts, len(candidate), AS_OF))
    assert collect_sorted_rows(actual_df) == expected
    published_tables = [
        (REPORTS[name].table,)
        for name, outcome, *_ in expected
        if outcome == "published"
    ]
    assert (
        collect_sorted_rows(warehouse.table("refresh_log").read("guarded"), "view_name")
        == published_tables
    )
    assert 0 < len(published_tables) < len(REPORTS)


def test_rejected_report_is_unchanged_and_downstream_report_is_validated_independently(
    spark, tmp_path, monkeypatch
):
    def add_worker(worker_id, synced_on, *logins):
        info = {
            "type": "info",
            "doc_id": worker_id,
            "latest_replication_date": synced_on,
        }
        accounts = [
            {"type": "user-settings", "contact_id": worker_id, "name": login}
            for login in logins
        ]
        append_to_table(tmp_path, "docs", [("p", doc) for doc in (info, *accounts)])
        append_to_table(tmp_path, "submissions", [("p", worker_id, worker_id)])

    def interrupt_publish(_):
        raise InterruptedError

    append_to_table(tmp_path, "partners", [("p", None, 1, "Active")])
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    add_worker("steady", "2024-01-20", "ann")
    refresh_with_validation(warehouse, EARLIER, SYNC_REPORTS)
    original_files = set(tmp_path.glob("warehouse/fleet_report_last_sync/**/*"))

    add_worker("lapsed", "2023-12-20", "bo")
    add_worker("shared", "2024-01-30", "cy", "di")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedLoad, "publish", interrupt_publish)
        refresh_with_validation(warehouse, AS_OF, SYNC_REPORTS)
    assert warehouse.read("fleet_report_lapsed_workers").isEmpty()

    assert collect_sorted_rows(
        refresh_with_validation(
            make_warehouse(spark, tmp_path, tmp_path), AS_OF, SYNC_REPORTS
        )
    ) == [
        ("lapsed_workers", "published", 1, 0, 0, 1, AS_OF),
        ("last_sync", "refused", 4, 1, 2, 1, EARLIER),
    ]
    assert set(tmp_path.glob("warehouse/fleet_report_last_sync/**/*")) == original_files


def test_null_keys_are_not_duplicates_and_initial_load_can_be_rejected(spark, tmp_path):
    append_to_table(tmp_path, "partners", [(name, None, 1, "Active") for name in "pq"])
    keys = [
        ("p", None),
        ("p", None),
        ("p", "a"),
        ("p", "A"),
        ("q", "a"),
        *[("q", "b")] * 3,
    ]
    append_to_table(
        tmp_path,
        "users_meta",
        [(name, {"type": "feedback", "_id": doc_id}) for name, doc_id in keys],
    )
    actual_df = refresh_with_validation(
        make_warehouse(spark, tmp_path, tmp_path), AS_OF, ["feedback_docs"]
    )
    assert collect_sorted_rows(actual_df) == [
        ("feedback_docs", "refused", 8, 1, 3, 0, None)
    ]
