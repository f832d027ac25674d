"""Tests for adding instance labels to report rows and converting them to gauge samples."""

from datetime import date

import pytest

from fleetpulse.operators import exports
from fleetpulse.operators.gauges import GAUGE, exposition_lines, gauge_samples
from fleetpulse.queries import exports as export_queries
from tests.support import AS_OF, parse_utc, make_df, collect_sorted_rows


@pytest.fixture
def urls(spark):
    url_rows = [
        (1, "https://a.example", "p"),
        (2, "HTTPS://b.example/", "p"),
        (3, "c", None),
    ]
    return make_df(spark, "urls", [(*row, None, False, 1) for row in url_rows])


def test_exports_define_26_unique_gauge_names():
    names = [
        f"{export.prefix}_{name}"
        for export in exports.EXPORTS
        for name in export.columns(GAUGE)
    ]
    assert (len(exports.EXPORTS), len(names), len(set(names))) == (16, 26, 26)


def test_url_join_fanout_counts_toward_recent_purges_limit(spark, urls):
    schema = (
        "partner_name string, completion_date timestamp, duration_minutes bigint, "
        "skipped_contacts string, error string"
    )
    days = ["2023-12-10", "2023-12-15", "2024-01-30T12:00", "2024-01-31T12:00"]
    purges = [
        (partner, parse_utc(day), 1, None, None)
        for day in days
        for partner in ("p", "no_url")
    ]
    actual_df = exports.RECENT_PURGES.table(make_df(spark, schema, purges), urls, AS_OF)
    assert collect_sorted_rows(actual_df, "days", "instance") == [
        (-1, "HTTPS://b.example/"),
        (-1, "a.example"),
        (1, "HTTPS://b.example/"),
        (1, "a.example"),
        (46, "HTTPS://b.example/"),
    ]


def test_supplied_gateway_report_is_filtered_to_last_90_days(spark, urls):
    rows = [("p", date(2023, 11, day), 1, 2, 3, "down", "yesterday") for day in (2, 3)]
    samples_df = exports.GATEWAY_HEALTH.samples(
        make_df(spark, "gateway", rows), urls, AS_OF
    )
    labels = (
        'delivered="2",gateway_state="down",last_delivered="yesterday",'
        'reported="2023-11-03",scheduled="3"'
    )
    actual = collect_sorted_rows(samples_df, "metric", "labels", "value")
    assert actual == [("gateway_health_due", labels, 1.0)] * 2


def test_label_values_are_escaped_and_null_gauges_are_preserved(spark):
    schema = "partner_name string, instance string, z string, t timestamp, n int, x int, y int"
    row = ("p", "i", 'a\\"b"\n\t', parse_utc("2024-01-02T03:04:05.9"), None, 1, None)
    input_df = make_df(spark, schema, [row])
    labels = 'n="",t="2024-01-02 03:04:05",z="a\\\\\\"b\\"\\n\t"'
    assert collect_sorted_rows(
        gauge_samples(input_df, "m", ["z", "t", "n"], ["x", "y"])
    ) == [
        ("m_x", "p", "i", labels, 1.0),
        ("m_y", "p", "i", labels, None),
    ]


def test_exposition_emits_type_line_before_each_metric(spark):
    schema = "metric string, partner_name string, instance string, labels string, value double"
    samples = [("n", 'p"', "i", "", None), ("m", "p", "i", 'a="1"', 3.0)]
    assert [
        row.line for row in exposition_lines(make_df(spark, schema, samples)).collect()
    ] == [
        "# TYPE m gauge",
        'm{partner_name="p",instance="i",a="1"} 3.0',
        "# TYPE n gauge",
        'n{partner_name="p\\"",instance="i"} NaN',
    ]


def test_series_aggregate_label_collisions_per_gauge_and_deduplicate_urls(spark):
    duplicate_urls_df = make_df(
        spark,
        "urls",
        [(id_, "https://a.example", "p", None, True, 1) for id_ in (1, 2)],
    )
    schema = "partner_name string, chw string, task string, docs int, cancelled int, completed int"
    task_counts_df = make_df(
        spark, schema, [("p", "w", None, 3, 1, 0), ("p", "w", "", 2, 1, 0)]
    )
    series_df = exports.TASKS_BY_USER.series(task_counts_df, duplicate_urls_df, AS_OF)
    assert collect_sorted_rows(series_df, "value") == [(0.0,), (2.0,), (5.0,)]
    schema = "partner_name string, user_name string, free_storage_mb int"
    storage_df = make_df(spark, schema, [("p", None, 30), ("p", "", 20)])
    assert collect_sorted_rows(
        exports.LOW_DISK.series(storage_df, duplicate_urls_df, AS_OF), "value"
    ) == [(20.0,)]


@pytest.mark.parametrize(
    "query, key",
    [
        (export_queries.export_low_disk, lambda row: row.free_storage_mb),
        (export_queries.export_replication_limit, lambda row: row.partner_name),
        (
            export_queries.export_failure_reasons,
            lambda row: (row[0], -(row["count"] or 0)),
        ),
    ],
)
def test_exports_are_sorted(spark, fleets, query, key):
    sort_keys = [key(row) for row in query(spark, fleets["sample"]).collect()]
    assert sort_keys == sorted(sort_keys)
