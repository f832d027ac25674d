"""Tests for quarantine, compaction and backfill, with manually computed expected results."""

from datetime import date, timedelta

from fleetpulse.plans import upkeep
from tests.support import (
    parse_utc,
    append_to_table,
    collect_sorted_rows,
    make_warehouse,
)


def test_invalid_documents_are_quarantined_with_first_failure_reason(spark, tmp_path):
    # The invalid documents are synthetic test data.
    cases = {
        None: "no_document",
        '{"_id": "a"': "bad_json",
        "[]": "bad_json",
        '{"_id": "a", "_id": null, "type": "task"}': "no_id",
        '{"_id": "a", "type": "info"}': "no_time",
        '{"_id": "a", "type": "task", "authoredOn": 1.0}': "bad_time",
        '{"_id": "purgelog:1", "type": "task", "authoredOn": 1, "date": "soon"}': "bad_time",
        '{"_id": "a", "type": "info", "latest_replication_date": "unknown"}': None,
        '{"_id": "a", "type": "feedback"}': None,
        f'{{"_id": 1, "deep": {"[" * 5000}{"]" * 5000}}}': None,
    }
    append_to_table(tmp_path, "partners", [("p", None, 1, "Active")])
    append_to_table(
        tmp_path,
        "docs",
        [(partner, doc) for doc in cases for partner in ("p", "p", "other")],
    )
    append_to_table(tmp_path, "users_meta", [])
    quarantined_df = upkeep.quarantine_documents(
        make_warehouse(spark, tmp_path, tmp_path)
    )
    expected = {(doc, reason, 2) for doc, reason in cases.items() if reason}
    assert (
        set(collect_sorted_rows(quarantined_df, "doc", "reason", "n_rows")) == expected
    )


def test_compaction_merges_consecutive_identical_documents_into_versions(
    spark, tmp_path
):
    jan_1, jan_2, jan_3 = (parse_utc(f"2024-01-0{day}") for day in (1, 2, 3))
    history = [
        (9, jan_1, "A"),
        (5, None, "B"),
        (2, jan_2, "A"),
        (3, jan_3, "B"),
        (4, jan_3, "A"),
    ]
    append_to_table(
        tmp_path,
        "snapshots",
        [(id_, 1, "settings", created, doc) for id_, created, doc in history],
    )
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    for _ in range(2):
        upkeep.compact_history(warehouse)
    assert collect_sorted_rows(
        warehouse.read("snapshot_versions").drop("url_id", "doctype")
    ) == [
        (3, jan_3, jan_3, jan_3, 1, "B"),
        (4, jan_3, None, jan_3, 1, "A"),
        (5, None, None, None, 1, "B"),
        (9, jan_1, jan_3, jan_2, 2, "A"),
    ]


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    def get_date(offset_days):
        return date(2023, 10, 1) + timedelta(days=offset_days)

    def append_sync(offset_days):
        info_doc = {
            "type": "info",
            "doc_id": "r",
            "latest_replication_date": str(get_date(offset_days)),
        }
        append_to_table(tmp_path, "docs", [("p", info_doc)])

    append_to_table(tmp_path, "partners", [("p", None, 1, "Active")])
    append_to_table(tmp_path, "submissions", [("p", "r", "w"), ("p", "r", "no login")])
    append_to_table(
        tmp_path, "docs", [("p", {"type": "user-settings", "contact_id": "w"})] * 2
    )
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    append_sync(0)
    upkeep.backfill_engagement(warehouse, get_date(29), get_date(32))
    append_sync(31)
    assert (
        upkeep.backfill_engagement(warehouse, get_date(30), get_date(31)).count() == 2
    )
    assert collect_sorted_rows(
        warehouse.read("worker_engagement").drop("partner_name")
    ) == [
        (get_date(29), 1, 0, 0, 0, 0),
        (get_date(30), 0, 1, 0, 0, 0),
        (get_date(31), 1, 0, 0, 0, 1),
        (get_date(32), 0, 1, 0, 0, 0),
    ]
