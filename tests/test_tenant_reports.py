"""Tests for reports on partner (tenant) data, with manually computed expected results."""

from datetime import date

import pytest

from fleetpulse.operators import devices, forms, integrity, replication
from fleetpulse.plans.reports import Fleet
from tests.support import (
    AS_OF,
    parse_utc,
    make_df,
    to_epoch_millis,
    collect_sorted_rows,
)

PARTNERS = [
    ("p", "P", 1, "Active"),
    ("q", None, 2, "Active"),
    ("off", "Off", 3, "active"),
]
TODAY = AS_OF.date()


@pytest.fixture
def fleet(spark):
    """Return a factory that builds a Fleet with the given rows in its tenant tables."""

    def make_fleet(as_of=AS_OF, **tables):
        tables["partners"] = PARTNERS
        return Fleet(lambda name: make_df(spark, name, tables.get(name, [])), as_of)

    return make_fleet


def make_task(state, authored_at="2024-01-30", user="u", partner="p"):
    return partner, {
        "type": "task",
        "state": state,
        "user": user,
        "authoredOn": to_epoch_millis(authored_at),
    }


def make_record(errors, reported_at="2024-01-30"):
    doc = {
        "_id": "r",
        "type": "data_record",
        "reported_date": str(to_epoch_millis(reported_at)),
    }
    return "p", doc | {"errors": errors}


def make_replication(doc_id, replication_date, partner="p"):
    return partner, {
        "type": "info",
        "doc_id": doc_id,
        "latest_replication_date": replication_date,
    }


def make_login(contact_id, name, partner="p"):
    return partner, {"type": "user-settings", "contact_id": contact_id, "name": name}


def make_device_report(
    user, day=TODAY, doc=None, device=None, agent=None, free=None, partner="p"
):
    return partner, doc, day, user, device, agent, free


def test_lookback_start_day_is_inclusive_for_tasks_and_exclusive_for_records(fleet):
    data = fleet(
        docs=[
            make_task("Ready", "2023-12-02T06:00"),
            make_task("Ready", "2023-12-01T23:59:59"),
            make_task("ready", "2030-01-01"),
            make_task("Ready", partner="off"),
            make_task("Ready", partner="unregistered"),
            make_record([{}], "2023-12-02T06:00"),
        ]
    )
    assert collect_sorted_rows(data.report("tasks_by_state")) == [
        ("p", "P", date(2023, 12, 2), None, 1, 0, 0, 0, 0),
        ("p", "P", date(2030, 1, 1), None, 0, 0, 0, 0, 0),
    ]
    assert data.report("invalid_docs").isEmpty()


def test_lookback_window_is_relative_to_as_of_timestamp(fleet):
    data = fleet(
        parse_utc("2024-04-01"),
        docs=[make_task("Ready", "2024-01-31"), make_task("Ready", "2024-02-01")],
    )
    assert collect_sorted_rows(data.report("tasks_by_state"), "day") == [
        (date(2024, 2, 1),)
    ]


def test_task_percentages_round_half_to_even(fleet):
    docs = [
        make_task("Cancelled"),
        *[make_task("Completed")] * 3,
        *[make_task("Other")] * 4,
    ]
    docs += [
        *[make_task("Completed", user="v")] * 23,
        *[make_task("Ready", user="v")] * 17,
    ]
    docs += [make_task(None, user="w")]
    report_df = fleet(docs=docs).report("tasks_by_user")
    assert collect_sorted_rows(
        report_df, "chw", "docs", "cancelled_perc", "completed_perc"
    ) == [
        ("u", 8, 12, 38),
        ("v", 40, 0, 57),
        ("w", 0, None, None),
    ]


def test_counts_errors_by_code_and_each_invalid_record_once(fleet):
    errors = [{"code": "a"}, "rejected", {"code": "a"}, {"code": 422}, None]
    data = fleet(
        docs=[
            make_record(errors),
            make_record([]),
            make_record({"code": "a"}),
            make_record("[1]"),
        ]
    )
    assert collect_sorted_rows(data.report("invalid_docs"), "invalid_doc_count") == [
        (1,)
    ]
    counts_by_code = collect_sorted_rows(
        data.report("invalid_doc_errors"), "code", "count"
    )
    assert counts_by_code == [(None, 0), ("422", 1), ("a", 2)]


def test_purge_durations_and_lookback_boundary(fleet):
    def make_purge_log(purged_at, duration, **extra_fields):
        return "p", {
            "_id": "purgelog:1",
            "date": purged_at,
            "duration": duration,
            **extra_fields,
        }

    docs = [
        make_purge_log("2023-12-02T13:00:00+01:00", 1),
        make_purge_log(
            "2023-12-02T12:00:00.001Z", 150_000, skipped_contacts=["a", "b"]
        ),
        make_purge_log("2024-01-01T00:00:00Z", "210000", error={"z": 1, "a": 2}),
        make_purge_log("2024-01-02T00:00:00Z", "long"),
    ]
    assert collect_sorted_rows(fleet(docs=docs).report("purge_logs")) == [
        ("p", parse_utc("2023-12-02T12:00:00.001"), 2, '["a","b"]', None),
        ("p", parse_utc("2024-01-01"), 4, None, '{"z":1,"a":2}'),
        ("p", parse_utc("2024-01-02"), None, None, None),
    ]


def test_last_sync_is_per_login_and_isolated_by_partner(fleet):
    data = fleet(
        submissions=[
            ("p", "r1", "w"),
            ("p", "r2", "w"),
            ("p", None, "w"),
            ("p", "r1", "no_login"),
        ],
        docs=[
            make_replication("r1", "2024-01-05T23:30:00-05:00"),
            make_replication("r2", "unknown"),
            make_replication(None, "2024-01-20"),
            make_replication("r1", "2024-01-30", partner="q"),
            *[make_login("w", "ann")] * 2,
            make_login("w", None),
            make_login("w", "other", partner="q"),
        ],
    )
    assert collect_sorted_rows(data.report("last_sync")) == [
        ("p", "w", None, date(2024, 1, 5), 26),
        ("p", "w", "ann", date(2024, 1, 5), 26),
    ]


def test_lapsed_worker_boundaries(fleet):
    days = ["2023-12-02", "2023-12-03", "2024-01-01", "2024-01-02"]
    data = fleet(
        submissions=[("p", day, day) for day in days],
        docs=[
            doc
            for day in days
            for doc in (make_replication(day, day), make_login(day, "name"))
        ],
    )
    assert collect_sorted_rows(data.report("lapsed_workers"), "chw_id") == [
        ("2023-12-03",),
        ("2024-01-01",),
    ]


def test_feedback_detail(fleet):
    # The feedback is synthetic test data.
    cases = [
        ({"message": "m", "stack": "s"}, "m"),
        ({"message": ""}, ""),
        ({"z": 1, "message": None}, '{"z":1,"message":null}'),
        ('{"message": "inner"}', '{"message": "inner"}'),
        ({"note": "🙏 é 📱🙏"}, '{"note":"🙏 é 📱🙏"}'),
        (r"typed \uD83D\uDE4F", r"typed \uD83D\uDE4F"),
        (404, "404"),
        (None, ""),
    ]
    docs = [
        ("p", {"_id": n, "type": "feedback", "info": row[0]})
        for n, row in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        fleet(users_meta=docs).report("feedback_docs"), "uuid", "detail"
    )
    assert [detail for _, detail in actual] == [
        f"<pre>{text}</pre>" for _, text in cases
    ]


def test_form_counts_and_times(fleet):
    rows = [
        ("p", TODAY, "enketo:x:f:add:user_edit_time", 2, 2.0 * n) for n in (4, 1, 3, 2)
    ]
    rows += [
        ("p", TODAY, "enketo:x:f:add:user_edit_time", 0, 99.0),
        ("p", TODAY, "enketo:x:f:add:userXedit_time", 1, 99.0),
        ("p", TODAY, "enketo:x:f:add:save", 3, None),
        ("p", TODAY, "enketo:x:f:edit:save", 5, None),
        ("p", date(2023, 12, 2), "enketo:x:f:add:save", 7, None),
        ("p", TODAY, "enketo:add:render", 4, None),
    ]
    data = fleet(telemetry=rows)
    counts = collect_sorted_rows(
        data.report("form_completions"), "form_name", "load_count", "complete_count"
    )
    assert counts == [("f", 0, 3), ("render", 4, 0)]
    completion_times_df = forms.form_completion_times(data.get("telemetry"), AS_OF)
    assert collect_sorted_rows(completion_times_df) == [
        ("p", "f", 1.0, 2.0, 4.0),
        ("p", "render", None, None, None),
    ]


def test_sync_errors_include_all_databases_and_failure_reasons_only_main(fleet):
    metrics = ["replication:meta:sync:failure:reason:error", "replication:main:success"]
    data = fleet(telemetry=[("p", TODAY, metric, 3, None) for metric in metrics])
    assert collect_sorted_rows(data.report("replication_by_status")) == [
        ("p", "P", TODAY, 0, 0, 0, 3)
    ]
    assert data.report("replication_failure_reasons").isEmpty()


def test_top_failure_reasons_are_ranked_for_selected_partners(spark):
    rows = [
        ("p", "b", 2),
        ("q", "b", 1),
        ("p", "a", 3),
        ("p", "c", None),
        ("p", "d", 1),
    ]
    rows.append(("not_chosen", "d", 9))
    reasons_df = make_df(
        spark, "partner_name string, metric string, count bigint", rows
    )
    top_reasons_df = replication.top_failure_reasons(reasons_df, ["p", "q"], limit=3)
    assert collect_sorted_rows(top_reasons_df, "position", "metric", "count") == [
        (1, "c", None),
        (2, "a", 3),
        (3, "b", 3),
    ]


def test_app_version_is_effective_from_observation_date(spark, fleet):
    metric = "replication:main:to:failure"
    rows = [("p", date(2024, 1, day), metric, day, None) for day in (1, 2, 4)]
    version_history = [
        ("p", date(2024, 1, 2), "old"),
        ("p", date(2024, 1, 3), "new"),
        ("q", TODAY, "idle"),
    ]
    report_df = replication.replication_by_version(
        fleet(telemetry=rows).get("telemetry"),
        make_df(
            spark, "partner_name string, day date, app_version string", version_history
        ),
    )
    assert collect_sorted_rows(report_df, "app_version", "failures") == [
        (None, 1),
        ("new", 4),
        ("old", 2),
    ]


def test_initial_replications_report_has_no_date_gaps(fleet):
    rows = [
        make_device_report("u", device=""),
        make_device_report("u", device=""),
        make_device_report("u"),
        make_device_report("u", None, device="d"),
    ]
    actual = collect_sorted_rows(fleet(devices=rows).report("initial_replications"))
    assert len(actual) == 2 * 61
    assert [row for row in actual if row[2]] == [("p", TODAY, 2)]


def test_outdated_browsers_uses_latest_browser_per_user(fleet):
    data = fleet(
        devices=[
            make_device_report("strict", doc="t1", agent="Chrome/6 Chrome/60.0"),
            make_device_report("lenient", doc="t2", agent="Chrome/60.0"),
            make_device_report("updated", date(2024, 1, 1), agent="Chrome/40.0"),
            make_device_report("updated", agent="Chrome/90.0"),
            make_device_report(None, agent="Chrome/51.0"),
        ],
        users_meta=[
            (partner, {"_id": doc_id, "metadata": {"versions": {"app": "unknown"}}})
            for partner, doc_id in [("p", "t1"), ("p", "t1"), ("q", "t2"), ("p", None)]
        ],
    )
    actual = collect_sorted_rows(data.report("outdated_browsers"))
    assert actual == [("p", None, 51, 52), ("p", "strict", 60, 71)]


def test_low_disk_users_stay_listed_after_freeing_space(fleet):
    rows = [
        make_device_report("freed", date(2024, 1, 1), free="250999999"),
        make_device_report("freed", free="900000000"),
        make_device_report("negative", free="-1"),
        make_device_report("negative", free="5000000"),
        make_device_report("roomy", free="251000000"),
        make_device_report("junk", free="1.2 GB"),
    ]
    report_df = fleet(devices=rows).report("low_disk_users")
    assert collect_sorted_rows(report_df) == [("p", "freed", 250), ("p", "negative", 0)]


def test_shared_devices_link_users_within_partner(fleet):
    user_devices = [
        ("c", "d1"),
        ("b", "d1"),
        ("b", "d2"),
        ("a", "d2"),
        ("x", None),
        ("y", None),
    ]
    rows = [
        make_device_report(user, device=device)
        for user, device in [*user_devices, *user_devices, (None, "d1")]
    ]
    rows.append(make_device_report("z", device="d1", partner="q"))
    assert collect_sorted_rows(
        devices.shared_device_groups(fleet(devices=rows).get("devices"))
    ) == [
        *[("p", user, "a", 3, 2) for user in "abc"],
        ("p", "x", "x", 1, 0),
        ("p", "y", "y", 1, 0),
        ("q", "z", "z", 1, 1),
    ]


def test_key_integrity_checks(spark):
    rows = [
        ("p", "k", "a"),
        ("p", "k", "b"),
        ("p", "k", None),
        ("q", "k", "a"),
        ("q", "k", "a"),
    ]
    rows += [("p", None, "a"), ("p", None, "b"), (None, "k", "a"), (None, "k", "b")]
    df = make_df(spark, "partner_name string, key string, value string", rows)
    partners_df = make_df(spark, "partner_name string", [("p",)])
    duplicates_df = integrity.duplicate_keys("d", df, ["key"])
    assert collect_sorted_rows(duplicates_df) == [
        ("d", "p", "k", 3),
        ("d", "q", "k", 2),
    ]
    assert collect_sorted_rows(integrity.ambiguous_keys("a", df, "key", "value")) == [
        ("a", "p", "k", 3)
    ]
    assert collect_sorted_rows(integrity.null_keys("n", df, "key")) == [
        ("n", "p", None, 2)
    ]
    assert collect_sorted_rows(
        integrity.orphan_keys("o", df, "partner_name", partners_df)
    ) == [("o", "q", None, 2)]
