"""Tests for the snapshot history reports, using hand-computed expected results."""

from datetime import date

import pytest

from fleetpulse.operators import (
    adoption,
    availability,
    instance_health,
    messaging,
    releases,
    trends,
)
from fleetpulse.operators.checkpoints import parse_checkpoints, sync_backlog
from fleetpulse.operators.refresh_log import refresh_staleness
from fleetpulse.operators.snapshots import extract_readings
from tests.support import (
    AS_OF,
    parse_utc,
    make_df,
    to_epoch_millis,
    collect_sorted_rows,
    make_tenant_df,
)


@pytest.fixture
def urls(spark):
    partner_by_url_id = {1: "p", 2: "p", 3: None}
    return make_df(
        spark,
        "urls",
        [(i, f"https://{i}", p, None, True, 1) for i, p in partner_by_url_id.items()],
    )


@pytest.fixture
def history(spark):
    """Return a factory for snapshots from `(url_id, created, doc[, doctype])` rows, with IDs from 1."""

    def make_snapshots(*rows, doctype="monitoring"):
        snapshot_rows = [
            (
                snapshot_id,
                url_id,
                override[0] if override else doctype,
                created and parse_utc(created),
                doc,
            )
            for snapshot_id, (url_id, created, doc, *override) in enumerate(rows, 1)
        ]
        return make_df(spark, "snapshots", snapshot_rows)

    return make_snapshots


def make_version_doc(version):
    return {"version": {"app": version}}


def make_doc_count_doc(count):
    return {"couchdb": {"main": {"doc_count": count}}}


def test_core_version_uses_only_latest_snapshot(history, urls):
    snapshots = history(
        (1, "2024-01-01", make_version_doc("3.12.0-beta.1")),
        (2, "2024-01-01", make_version_doc("4.0.0")),
        (2, None, make_version_doc("nightly")),
        (9, "2024-01-01", make_version_doc("4.0.0")),
    )
    actual = releases.core_version(snapshots, urls)
    assert collect_sorted_rows(actual, "url_id", "core_version") == [
        (1, "3,12,0-beta,1"),
        (2, None),
    ]


def test_latest_release_uses_numeric_ordering(history, urls):
    versions = {1: "4.9.0", 2: "4.10.0-rc1", 3: "4.2"}
    snapshots = history(
        *[
            (url_id, "2024-01-01", make_version_doc(version))
            for url_id, version in versions.items()
        ]
    )
    assert collect_sorted_rows(releases.version_distribution(snapshots, urls)) == [
        (None, 1, 0),
        (4, 2, 1),
    ]


def test_upgrades_skip_rollbacks_suffix_changes_and_invalid_versions(history, urls):
    versions_by_day = {
        "2023-11-01": "3.8.0",
        "2023-12-31": "3.9.0",
        "2024-01-01": "nightly",
        "2024-01-02": "3.10.0-rc1",
        "2024-01-03": "3.10.0",
        "2024-01-04": "3.9.0",
        "2024-02-01": "4.0.0",
    }
    snapshots = history(
        *[
            (1, day, make_version_doc(version))
            for day, version in versions_by_day.items()
        ]
    )
    upgrades = releases.version_upgrades(snapshots, urls, AS_OF)
    assert collect_sorted_rows(upgrades, "from_version", "to_version") == [
        ("3.9.0", "3.10.0-rc1")
    ]


def test_invalid_sync_sequences_are_rejected(spark):
    seqs = ["120-x", "0", "0-x", "-7-x", "9" * 20, "now", None]
    rows = [
        ("p", seq, "host/main/extra", parse_utc("2024-01-30T23:59")) for seq in seqs
    ]
    rows += [
        ("p", "5", source, parse_utc("2024-01-30")) for source in ("no-slash", None)
    ]
    actual = parse_checkpoints(make_tenant_df(spark, "progress", rows))
    assert collect_sorted_rows(actual, "source", "seq") == [
        ("", 5),
        ("main", 0),
        ("main", 120),
    ]


def test_backlog_is_computed_per_snapshot_and_may_be_negative(spark, history, urls):
    day = date(2024, 1, 5)
    checkpoint_rows = [
        ("p", day, 80, "main-users-meta"),
        ("p", day, 5, "main-sentinel"),
    ]
    snapshots = history(
        (
            1,
            "2024-01-05T01:00",
            {"couchdb": {"usersmeta": {"update_sequence": 90}, "x": 1}},
        ),
        (2, "2024-01-05T23:00", {"couchdb": {"usersmeta": {"update_sequence": "70"}}}),
        (1, "2024-01-06T00:00", {"couchdb": {"usersmeta": {"update_sequence": 99}}}),
    )
    actual = sync_backlog(
        make_df(spark, "checkpoints", checkpoint_rows), snapshots, urls
    )
    assert collect_sorted_rows(actual, "snapshot_id", "backlog") == [(1, 10), (2, -10)]


def test_sentinel_backlog_is_null_for_old_stable_releases(history, urls):
    def make_monitoring_doc(version, reported_at, backlog=7):
        fields = {
            "date": {"current": to_epoch_millis(reported_at)},
            "sentinel": {"backlog": backlog},
        }
        return make_version_doc(version) | fields

    snapshots = history(
        (1, "2024-01-20", make_monitoring_doc("3.9.0", "2024-01-05")),
        (2, "2024-01-20", make_monitoring_doc("3.12.0", "2024-01-05T09:00", 99)),
        (2, "2024-01-21", make_monitoring_doc("3.12.0", "2024-01-05T08:00")),
        (3, "2024-01-20", make_monitoring_doc("3.9.0-beta.1", "2024-01-05")),
    )
    day = date(2024, 1, 5)
    assert collect_sorted_rows(
        instance_health.sentinel_backlog(extract_readings(snapshots), urls)
    ) == [
        (1, "p", day, None),
        (2, "p", day, 7),
        (3, "https://3", day, 7),
    ]


def test_document_growth_is_per_snapshot_and_not_per_day(history, urls):
    snapshots = history(
        (1, None, make_doc_count_doc(120)),
        (1, "2024-01-01T08:00", make_doc_count_doc(100)),
        (1, "2024-01-01T09:00", make_doc_count_doc("110")),
        (2, "2024-01-01T08:30", make_doc_count_doc(5)),
        (1, "2024-01-02T08:00", make_doc_count_doc(125)),
    )
    daily = messaging.messaging_daily(extract_readings(snapshots), urls)
    actual = collect_sorted_rows(daily, "reported", "delta_of_doc")
    assert actual == [(None, -5), (date(2024, 1, 1), 100), (date(2024, 1, 2), 15)]


def test_freshness_boundaries(history, urls):
    times = ["11:00:00Z", "07:00:00Z", "06:59:59.999Z"]
    sources = [
        {"refresh_interval": 3600, "date_last_refresh": f"2024-01-30T{t}"}
        for t in times
    ]
    snapshots = history(
        (1, "2024-01-30T12:00", [*sources, {"refresh_interval": 0}]),
        (1, "2024-01-30T12:00", [{"refresh_interval": None}, 5]),
        (9, "2024-01-31T12:00", sources),
        doctype="dashboard_datasource",
    )
    actual = collect_sorted_rows(
        instance_health.datasource_freshness(snapshots, urls).drop("created")
    )
    assert actual == [(1, "p", 4, 1, 1, 1, 0, 0.5), (3, None, 3, 0, 0, 3, 1, 1.0)]


def test_gateway_state_is_derived_from_message_counters(history, urls):
    def make_sms_doc(due, delivered, failed):
        state = {"due": due, "delivered": delivered, "failed": failed}
        return {"messaging": {"outgoing": {"state": state}}}

    snapshots = history(
        (1, "2024-01-01", make_sms_doc(0, 100, 0)),
        (1, "2024-01-02T08:00", make_sms_doc(0, 100, 0)),
        (1, "2024-01-02T20:00", make_sms_doc(0, 110, 1)),
        (1, "2024-01-02T21:00", make_sms_doc(0, "n/a", 1)),
        (1, "2024-01-03", make_sms_doc(4, 110, 1)),
        (1, "2024-01-05", make_sms_doc(0, 111, 9)),
        (1, "2024-01-06", make_sms_doc(0, 0, 0)),
        (2, "2024-01-06", make_sms_doc(0, 500, 0)),
        (3, "2024-01-06", make_sms_doc(0, 1, 0)),
        (1, None, make_sms_doc(0, 999, 0)),
    )
    health = messaging.gateway_health(extract_readings(snapshots), urls)
    assert collect_sorted_rows(
        health, "reported", "gateway_state", "newly_delivered", "last_delivered"
    ) == [
        (date(2024, 1, 1), "unknown", None, None),
        (date(2024, 1, 2), "healthy", 10, date(2024, 1, 2)),
        (date(2024, 1, 3), "stalled", 0, date(2024, 1, 2)),
        (date(2024, 1, 5), "failing", 1, date(2024, 1, 5)),
        (date(2024, 1, 6), "idle", 0, date(2024, 1, 5)),
    ]


def test_outages_span_hours_and_end_at_next_successful_snapshot(history):
    snapshots = history(
        (1, "2024-01-01T10:10", {"status": "first"}, "error"),
        (1, "2024-01-03T10:10", {"status": "second"}, "error"),
        (1, "2024-01-03T10:20", {}),
        (1, "2024-01-03T10:20", {}, "error"),
        (1, None, {}),
        (1, "2024-01-09T00:00", {}, "settings"),
        (1, "2024-01-10T00:00", {"status": "open"}, "error"),
    )
    outages = availability.scrape_outages(snapshots)
    assert collect_sorted_rows(
        outages, "first_snapshot_id", "n_errors", "first_status", "recovered_at"
    ) == [
        (1, 2, "first", parse_utc("2024-01-03T10:20")),
        (4, 1, None, parse_utc("2024-01-09")),
        (7, 1, "open", None),
    ]


def test_change_log_ignores_formatting_and_distinguishes_null_from_empty(history):
    snapshots = history(
        (1, "2024-01-01", '{"a.b": 1, "gone": ""}'),
        (1, "2024-01-02", '{ "gone":"", "a.b":"1", "unset": null }'),
        (1, "2024-01-03", "[]"),
        (1, "2024-01-04", '{"a.b": 2, "new": false}'),
        doctype="analysis",
    )
    changes = adoption.config_change_log(snapshots)
    assert collect_sorted_rows(
        changes, "snapshot_id", "field", "old_value", "new_value"
    ) == [
        (4, "a.b", "1", "2"),
        (4, "gone", "", None),
        (4, "new", None, "false"),
    ]


def test_deployments_count_only_increases_between_consecutive_snapshots(history):
    revisions_by_day = {
        "2023-12-31": 5,
        "2024-01-01": 8,
        "2024-01-02": 2,
        "2024-01-03": "x",
        "2024-01-04": 9,
    }
    rows = [
        (1, day, {"appSettingRevs": revision})
        for day, revision in revisions_by_day.items()
    ]
    actual = adoption.monthly_deployments(history(*rows, doctype="analysis"))
    assert collect_sorted_rows(actual) == [
        (date(2023, 12, 1), 0, 0),
        (date(2024, 1, 1), 3, 0),
    ]


def test_metric_history_accepts_any_path_and_computes_change_across_gaps(history):
    snapshots = history(
        (1, "2024-01-01T08:00", {"odd key": {"n": 1}}),
        (1, "2024-01-01T09:00", {"odd key": {"n": "4"}}),
        (1, "2024-01-01T10:00", {"odd key": {"n": "n/a"}}),
        (1, "2024-01-09T10:00", {"odd key": {"n": 3}}),
    )
    series = collect_sorted_rows(
        trends.metric_history(snapshots, ["odd key.n"]), "day", "value", "change"
    )
    assert series == [(date(2024, 1, 1), 4, None), (date(2024, 1, 9), 3, -1)]


def test_forecast_requires_readings_spanning_a_full_day(history):
    snapshots = history(
        (1, "2024-01-30T12:00", make_doc_count_doc(100)),
        (1, "2024-01-31T12:00", make_doc_count_doc(110)),
        (2, "2024-01-30T12:00:01", make_doc_count_doc(100)),
        (2, "2024-01-31T12:00", make_doc_count_doc(110)),
        (3, "2024-01-31T12:00", make_doc_count_doc(1)),
    )
    assert collect_sorted_rows(trends.doc_growth_forecast(snapshots, AS_OF)) == [
        (1, 2, pytest.approx(10), pytest.approx(410)),
        (2, 2, None, None),
        (3, 1, None, None),
    ]


def test_refresh_staleness(spark):
    refreshes = [
        ("fleet_report_a", parse_utc("2024-01-29T23:59")),
        ("fleet_report_b", parse_utc("2024-01-29")),
        ("fleet_report_b", None),
        ("fleet_reports", parse_utc("2024-02-01")),
        ("fleet_report", AS_OF),
        ("fleetXreport_a", AS_OF),
        (None, AS_OF),
    ]
    log = make_df(
        spark, "refresh_log", [(name, "R", start, 1) for name, start in refreshes]
    )
    assert collect_sorted_rows(
        refresh_staleness(log, AS_OF), "view_name", "days_since_refresh"
    ) == [
        ("fleet_report_a", 2),
        ("fleet_report_b", None),
        ("fleet_reports", -1),
    ]
