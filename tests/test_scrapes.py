"""Tests for validation, configuration analysis and redaction using synthetic responses."""

import json

import pytest

from fleetpulse.operators import configuration
from fleetpulse.operators.redaction import redact_settings
from fleetpulse.operators.responses import validate_responses
from fleetpulse.operators.scrapes import assemble_scrapes, assess_scrapes, scrape_status
from fleetpulse.operators.snapshots import scrape_snapshots
from fleetpulse.operators.users import listed_accounts, role_members
from tests.support import parse_utc, make_df, collect_sorted_rows

CONFIG = {
    "roles": {"chw": {"offline": True}, "admin": {}, "gone": None},
    "permissions": {"can_edit": ["chw", "admin"], "can_export": []},
    "transitions": {
        "a": True,
        "b": {},
        "c": {"disable": "false"},
        "d": False,
        "e.f": None,
    },
    "tasks": {"rules": "x.__esModule", "targets": {"items": [{}]}, "schedules": []},
    "purge": {"fn": "code", "keep": 1},
    "contact_summary": None,
    "uhc": {"visit_count": {}},
    "contact_types": [],
    "registrations": [{}],
    "forms": {"A": {}},
    "outbound": {},
}
USERS = [
    {"doc": {"_id": "a", "roles": ["chw", "chw", "admin"]}},
    {"doc": {"_id": "b", "roles": ["chw", 7], "tombstone": False}},
    {"doc": {"_id": "c"}},
    {"doc": {"_id": "d", "roles": ["ghost"], "tombstone": {}}},
    {"doc": None},
    "junk",
]
FORMS = [
    {"id": "form:contact:person", "value": {"rev": "3-a"}},
    {"id": "form:visit", "value": {"rev": "5-b"}},
    {"id": "form:old____tombstone", "value": {"rev": "9-c"}},
    {"id": 4, "value": {"rev": "9-c"}},
]
BODIES = {
    "ping": None,
    "monitoring": {"version": {"app": "4.1.0"}},
    "datasources": {"meta": {"success": True}, "data": {"datasources": [{"id": "x"}]}},
    "users": {"rows": USERS},
    "settings": {"_rev": "12-abc", "settings": CONFIG},
    "forms": {"rows": FORMS},
}
URLS = [
    (1, "https://full.example", "p", "client", True, 3),
    (2, "https://basic.example", "p", "", True, 2),
    (3, "https://public.example", None, None, True, 1),
    (4, "https://off.example", "p", None, False, 3),
]


def make_response(
    resource, body=None, status=200, content_type="application/json", error=None
):
    return resource, status, content_type, error, body


def make_scrape_responses(*overrides, run=1, url=1, lost=()):
    """Build a successful scrape's responses, with some overridden or omitted. Each row is duplicated."""
    responses = {
        name: make_response(name, body)
        for name, body in BODIES.items()
        if name not in lost
    }
    responses.update({row[0]: row for row in overrides})
    timestamps = [
        parse_utc(f"2024-01-30T10:00:0{second}") for second in range(len(responses))
    ]
    return [
        (run, url, timestamp, *row)
        for timestamp, row in zip(timestamps, responses.values())
    ] * 2


@pytest.fixture
def assembled(spark):
    return lambda rows: assemble_scrapes(make_df(spark, "responses", rows))


@pytest.fixture
def assessed(spark):
    return lambda rows: assess_scrapes(
        make_df(spark, "responses", rows), make_df(spark, "urls", URLS)
    )


def test_responses_are_filtered_by_access_level(spark):
    rows = [
        row
        for url in range(1, 6)
        for row in make_scrape_responses(make_response("Users", {}), url=url)
    ]
    validated_df = validate_responses(
        make_df(spark, "responses", rows), make_df(spark, "urls", URLS)
    )
    assert collect_sorted_rows(validated_df, "url_id", "resource", "n_items") == [
        *[
            (1, "datasources", 1),
            (1, "forms", 4),
            (1, "monitoring", None),
            (1, "ping", None),
        ],
        *[(1, "settings", None), (1, "users", 6)],
        *[
            (2, "forms", 4),
            (2, "monitoring", None),
            (2, "ping", None),
            (2, "settings", None),
        ],
        *[(3, "monitoring", None), (3, "ping", None)],
    ]


def test_scrape_status_reports_first_failed_step(assessed):
    unauthorized = make_response("settings", {"error": "unauthorized"}, 401)
    cases = [
        ([], [], None),
        ([make_response("ping", error="ENOTFOUND")], ["monitoring"], "ping"),
        ([make_response("monitoring", {}, 502)], ["users"], "monitoring"),
        (
            [make_response("monitoring", "<p>", content_type="text/html; x")],
            ["ping"],
            None,
        ),
        ([make_response("monitoring", [])], [], "monitoring"),
        (
            [make_response("datasources", {"meta": {"success": 0}})],
            ["users"],
            "datasources",
        ),
        ([make_response("users", '{"rows": [')], ["settings"], "users"),
        ([unauthorized], ["forms"], "settings"),
        ([unauthorized, make_response("design_doc", {"app_settings": {}})], [], None),
        ([make_response("settings", {})], ["forms"], "forms"),
        (
            [unauthorized, make_response("design_doc", {"error": "not_found"}, 404)],
            [],
            "analysis",
        ),
    ]
    rows = [
        row
        for run_id, (overrides, missing, _) in enumerate(cases)
        for row in make_scrape_responses(*overrides, run=run_id, lost=missing)
    ]
    actual = collect_sorted_rows(
        scrape_status(assessed(rows)), "run_id", "failed_step", "outcome", "status"
    )
    assert [row[1] for row in actual] == [step for *_, step in cases]
    assert [row[2:] for row in actual[:3]] == [
        ("ok", "ok"),
        ("error", "error: ENOTFOUND"),
        ("crash", "crash: Error response: 502"),
    ]


def test_users_roles_and_permissions(spark, assembled):
    scrapes_df = assembled(make_scrape_responses())
    accounts_df = listed_accounts(make_df(spark, "responses", make_scrape_responses()))
    members = collect_sorted_rows(role_members(accounts_df), "role", "user_id")
    assert members == [("admin", "a"), ("chw", "a"), ("chw", "b")]
    assert collect_sorted_rows(configuration.user_counts(scrapes_df)) == [
        (1, 1, 3, 2, 2)
    ]
    permission_counts = collect_sorted_rows(
        configuration.permission_users(scrapes_df), "permission", "n_users"
    )
    assert permission_counts == [("can_edit", 2), ("can_export", 0)]


def test_permission_list_keeps_last_entry_for_duplicate_names(assembled):
    permissions = [
        {"name": "can_edit", "roles": ["chw"]},
        {"roles": ["chw"]},
        {"name": "can.print"},
        None,
        {"name": "can_edit", "roles": ["admin"]},
    ]
    settings = {"settings": CONFIG, "app_settings": {"permissions": permissions}}
    counts_df = configuration.permission_users(
        assembled(make_scrape_responses(make_response("settings", settings)))
    )
    assert collect_sorted_rows(counts_df, "permission", "n_users") == [
        ("can.print", 0),
        ("can_edit", 1),
    ]


def test_form_inventory_distinguishes_empty_from_missing_listing(assembled):
    rows = [
        *make_scrape_responses(run=1),
        *make_scrape_responses(make_response("forms", {"rows": []}), run=2),
        *make_scrape_responses(
            make_response("forms", {"error": "forbidden"}, 403), run=3
        ),
        *make_scrape_responses(run=4, lost=["forms"]),
    ]
    assert collect_sorted_rows(configuration.form_inventory(assembled(rows))) == [
        (1, 1, 1, 1, 8),
        (2, 1, 0, 0, 0),
        (3, 1, None, None, None),
    ]


def test_redaction_covers_both_wrappers_and_is_idempotent(assembled):
    settings = {
        "settings": CONFIG,
        "app_settings": {"purge": {"fn": ""}},
        "contact_summary": "x",
    }
    [(*_, resource, removed, n_keys, doc)] = collect_sorted_rows(
        redact_settings(
            assembled(make_scrape_responses(make_response("settings", settings)))
        )
    )
    expected_config = {
        key: value for key, value in CONFIG.items() if key != "contact_summary"
    }
    expected_config |= {
        "purge": {"keep": 1},
        "tasks": {"targets": {"items": [{}]}, "schedules": []},
    }
    assert json.loads(doc) == {
        **settings,
        "settings": expected_config,
        "app_settings": {"purge": {}},
    }
    assert (resource, n_keys) == ("settings", 1)
    assert removed == (
        "app_settings.purge.fn,settings.contact_summary,settings.purge.fn,settings.tasks.rules"
    )
    redacted_twice_df = redact_settings(
        assembled(make_scrape_responses(make_response("settings", doc)))
    )
    assert collect_sorted_rows(redacted_twice_df, "removed", "doc") == [("", doc)]


def test_snapshots_of_successful_and_failed_scrapes(assessed):
    rows = [row for url in (1, 2, 3, 4) for row in make_scrape_responses(url=url)]
    rows += make_scrape_responses(make_response("ping", error="ETIMEDOUT"), run=2)
    actual = collect_sorted_rows(scrape_snapshots(assessed(rows)))
    docs = {
        (run_id, url_id, doctype): json.loads(doc)
        for run_id, url_id, doctype, _, doc in actual
    }
    assert list(docs) == [
        *[
            (1, 1, name)
            for name in ("analysis", "dashboard_datasource", "monitoring", "settings")
        ],
        *[(1, 2, name) for name in ("analysis", "monitoring", "settings")],
        (1, 3, "monitoring"),
        (2, 1, "error"),
    ]
    assert {row[3] for row in actual} == {parse_utc("2024-01-30T10:00:05")}
    assert docs[2, 1, "error"] == {"status": "error: ETIMEDOUT"}
    assert docs[1, 2, "analysis"]["numberOfUsers"] == 0
    expected = {
        "url": "https://full.example",
        "status": "ok",
        "numberOfUsers": 3,
        "numberOfRoles": 2,
        "numberOfOfflineUser": 2,
        "isDeclarativeConfig": True,
        "numberOfConfigurableHierarchyContactTypes": 0,
        "enabledPurging": True,
        "dhisDataSourceCount": False,
        "uhcEnabled": True,
        "numberOfContactForms": 1,
        "numberOfAppForms": 1,
        "numberOfTargets": 1,
        "numberOfTaskSchedulesNonDeclarative": "n/a",
        "countOfJsonReplications": "n/a",
        "countOfJsonRegistrations": 1,
        "countOfJsonPatient_reports": "n/a",
        "countOfJsonSchedules": "n/a",
        "countOfJsonForms": 1,
        "countOfOutboundPushes": "n/a",
        "appSettingRevs": 12,
        "formRevs": 8,
        "permission.can_edit": 2,
        "permission.can_export": 0,
        "transitions.a": "true",
        "transitions.b": "true",
        "transitions.c": "",
        "transitions.d": "",
        "transitions.e.f": "",
    }
    # Compare serialized JSON because False == 0 and True == 1 in Python.
    assert json.dumps(docs[1, 1, "analysis"]) == json.dumps(expected)


def test_stored_documents_preserve_numeric_literals(assessed):
    numbers = f'[1e400,3600.0,0.0005,-0,{"9" * 60},12,"1.50"]'
    listing = f'{{"meta": {{"success": 1}}, "data": {{"datasources": {numbers}}}}}'
    config = f'{{"settings": {{"contact_summary": 1.5, "limits": {numbers}}}}}'
    rows = make_scrape_responses(
        make_response("datasources", listing), make_response("settings", config)
    )
    docs_by_type = dict(
        collect_sorted_rows(scrape_snapshots(assessed(rows)), "doctype", "doc")
    )
    assert docs_by_type["dashboard_datasource"] == numbers
    assert docs_by_type["settings"] == f'{{"settings":{{"limits":{numbers}}}}}'


def test_validation_accepts_deeply_nested_json_and_rejects_malformed_json(spark):
    nested_bodies = {
        depth: f'{{"x": {"[" * depth}{"]" * depth}}}' for depth in (1100, 100_000)
    }
    cases = {
        nested_bodies[1100]: "ok",
        nested_bodies[100_000]: "ok",
        '{"a":1}],"x":[1': "bad_json",
    }
    rows = [
        (run_id, 1, parse_utc("2024-01-30"), *make_response("users", body))
        for run_id, body in enumerate(cases)
    ]
    validated_df = validate_responses(
        make_df(spark, "responses", rows), make_df(spark, "urls", URLS)
    )
    assert collect_sorted_rows(validated_df, "run_id", "verdict") == list(
        enumerate(cases.values())
    )


def test_scrapes_handle_deep_nesting_and_long_keys_without_data_loss(spark, assessed):
    nested_json = "[" * 2100 + '0.50,{"a":"] "}' + "]" * 2100
    long_key = "k\n" * 30_000

    def to_padded_json(body: dict) -> str:
        return (
            json.dumps({**body, long_key: 1})[:-1]
            + f', "x": {nested_json.replace(",", ", ")}}}'
        )

    config = {
        **CONFIG,
        "roles": {long_key: {"offline": 1}},
        "permissions": {long_key: [long_key]},
    }
    users = [*USERS, {"doc": {"_id": "e", "roles": [long_key]}}]
    bodies = {**BODIES, "users": {"rows": users}, "settings": {"settings": config}}
    rows = make_scrape_responses(
        *[
            make_response(name, to_padded_json(body))
            for name, body in bodies.items()
            if body
        ]
    )
    members_df = role_members(listed_accounts(make_df(spark, "responses", rows)))
    assert collect_sorted_rows(members_df, "user_id") == [
        ("a",),
        ("a",),
        ("b",),
        ("e",),
    ]

    docs_by_type = dict(
        collect_sorted_rows(scrape_snapshots(assessed(rows)), "doctype", "doc")
    )
    analysis = json.loads(docs_by_type["analysis"])
    metric_names = [
        "numberOfUsers",
        "numberOfOfflineUser",
        f"permission.{long_key}",
        "formRevs",
    ]
    assert [analysis[name] for name in metric_names] == [4, 1, 1, 8]
    assert docs_by_type["dashboard_datasource"] == '[{"id":"x"}]'
    settings = json.loads(docs_by_type["settings"].replace(nested_json, '"deep"'))
    assert (settings["x"], settings[long_key], settings["settings"]["purge"]) == (
        "deep",
        1,
        {"keep": 1},
    )


def test_large_user_listing_is_aggregated_by_role_set(assembled):
    users = [{"doc": {"_id": f"u{n}", "roles": [f"r{n % 2}"]}} for n in range(20_000)]
    [(summary,)] = collect_sorted_rows(
        assembled(make_scrape_responses(make_response("users", {"rows": users}))),
        "users",
    )
    assert summary["n_accounts"] == 20_000
    assert [role_set["n_ids"] for role_set in summary["role_sets"]] == [10_000, 10_000]
