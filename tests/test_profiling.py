"""Tests for field profiling against a reference implementation using the stdlib JSON parser."""

import json
import re
from collections import Counter

from fleetpulse.operators.profiling import field_profile
from fleetpulse.queries.jobs import profile_document_fields
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    make_tenant_df,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

DOCUMENTS_SQL = """
    WITH active AS (SELECT partner_name AS partner FROM partners WHERE status = 'Active')
    SELECT 'docs', partner, NULL, doc FROM docs JOIN active USING (partner)
    UNION ALL SELECT 'users_meta', partner, NULL, doc FROM users_meta JOIN active USING (partner)
    UNION ALL SELECT 'snapshots', partner_name, doctype, doc
    FROM snapshots LEFT JOIN urls ON url_id = urls.id
"""


def walk_json_values(value, path="$"):
    yield path, JSON_TYPE_NAMES.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_json_values(
                member, path + "." + re.sub(r"[\\.[]", r"\\\g<0>", key)
            )
    elif isinstance(value, list):
        for element in value:
            yield from walk_json_values(element, f"{path}[]")


def reference_profile(documents) -> list[tuple]:
    value_counts, doc_counts = Counter(), Counter()
    for table, partner, kind, text in documents:
        try:
            # int() raises on NaN and Infinity, correctly rejecting them as invalid JSON.
            doc = json.loads(text, parse_constant=int)
            fields = list(walk_json_values(doc))
        except (TypeError, ValueError):
            doc, fields = None, [("$", "invalid")]
        if (
            table != "snapshots"
            and isinstance(doc, dict)
            and isinstance(doc.get("type"), str)
        ):
            kind = doc["type"]
        keys = [(table, partner, kind, *field) for field in fields]
        value_counts.update(keys)
        doc_counts.update(set(keys))
    return sort_rows((*key, n, doc_counts[key]) for key, n in value_counts.items())


def profile_texts(spark, texts):
    docs = make_tenant_df(spark, "docs", [("p", text) for text in texts])
    return field_profile(
        docs, docs.limit(0), make_df(spark, "snapshots", []), make_df(spark, "urls", [])
    )


def test_fleet_profile_matches_reference(spark, fleet_dir):
    expected = reference_profile(collect_sorted_rows(run_sql(fleet_dir, DOCUMENTS_SQL)))
    assert_same_rows(
        collect_sorted_rows(profile_document_fields(spark, fleet_dir)), expected
    )


def test_profile_handles_special_characters_duplicate_keys_and_malformed_json(spark):
    # These documents are synthetic test data, and many are deliberately malformed.
    texts = [
        r'{"type": "t", "a.b": [1, -2.5e3, [null, "x\": 1"]], "c\\[0]": {"": true}, "é": {}}',
        '{"type": 7, "k": {"old": 1}, "k" : "new", "type": "t"}',
        '{"type": ["t"], "12": "{\\"a\\": 1}"}',
        *['"text"', " 12 ", "null", "[]", "[]", "false", "-0", "1e400"],
        *[
            None,
            "",
            "{",
            '{"a": 1} 2',
            '1,"a":2',
            "1,2",
            "[01]",
            "[1.]",
            "[--1]",
            "[1e]",
            "[1-2]",
        ],
        *[
            '{"a": "\\q"}',
            '{"a": "raw\ttab"}',
            '{"a": NaN}',
            "{'a': 1}",
            '["a": 1]',
            "[1,]",
            "tru",
        ],
    ]
    expected = reference_profile(("docs", "p", None, text) for text in texts)
    assert_same_rows(collect_sorted_rows(profile_texts(spark, texts)), expected)


def test_profile_handles_deep_nesting_and_long_keys(spark):
    key = "k" * 60_000
    text = f'{{"type": "t", "{key}": 1, "x": {"[" * 2500}{"]" * 2500}}}'
    actual = collect_sorted_rows(profile_texts(spark, [text]), "kind", "path")
    assert len(actual) == 2503 and {
        ("t", f"$.{key}"),
        ("t", "$.x" + "[]" * 2499),
    } < set(actual)
