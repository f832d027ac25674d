"""Tests for JSON parsing. The malformed documents are synthetic test data."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.functions import variants
from fleetpulse.functions.json import (
    may_contain,
    may_contain_at_least,
    parse_json,
    text_members,
    with_paths,
)
from tests.support import apply_to_texts, make_df, collect_sorted_rows


def read_path(spark, path, texts):
    df = make_df(spark, "position int, doc string", list(enumerate(texts)))
    return [value for _, value in collect_sorted_rows(with_paths(df, {"value": path}))]


def apply_to_variants(spark, function, cases: dict):
    return apply_to_texts(
        spark, lambda text: function(parse_json(text, "variant")), cases
    )


def test_malformed_or_non_object_json_returns_null(spark):
    invalid_docs = [
        '{"a": 1',
        '{"a": 1, "b": "cut',
        '{"a": 1} trailing',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}, "b": 2',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": 01}',
        '{"b": tru, "a": 1}',
        '{"a": 1, "b": "\\q"}',
        '{"a": 1, "b": "raw\ttab"}',
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]
    assert read_path(spark, "a", invalid_docs) == [None] * len(invalid_docs)


def test_values_are_extracted_as_strings(spark):
    cases = {
        '{"a": "x"}': "x",
        '{"a": ""}': "",
        '{"a": null}': None,
        '{"A": 1}': None,
        '{"b": {"a": 1}}': None,
        '{"a": 12.0}': "12.0",
        '{"a": {"z": [1, 2], "b": true}}': '{"z":[1,2],"b":true}',
        '{"a": 1, "a": 2}': "2",
        '{"a": 1, "a": null}': None,
        ' \n{"\\u0061": "\\u00e9"} ': "é",
    }
    assert dict(zip(cases, read_path(spark, "a", cases))) == cases


def test_type_mismatch_nulls_only_the_affected_field(spark):
    texts = [
        {"a": non_object, "c": "kept"}
        for non_object in ("text", '{"b": 1}', "", 3, [{"b": 1}], None)
    ]
    df = with_paths(make_df(spark, "doc string", zip(texts)), {"b": "a.b", "c": "c"})
    assert collect_sorted_rows(df) == [(None, "kept")] * len(texts)


def test_path_cannot_be_both_leaf_and_parent(spark):
    with pytest.raises(ValueError):
        with_paths(make_df(spark, "doc string", []), {"x": "a", "y": "a.b"})


class _RawJson(str):
    """A number or other JSON value, stored as raw text and serialized verbatim."""


class _JsonObjectPairs(list):
    """A JSON object as a list of key-value pairs, preserving duplicate keys."""


def _to_compact_json(value) -> str:
    if isinstance(value, _JsonObjectPairs):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(item)}"
                for key, item in value
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value if isinstance(value, _RawJson) else json.dumps(value, ensure_ascii=False)
    )


def _object_strategy(value_strategy):
    return st.lists(
        st.tuples(st.sampled_from("aabb0"), value_strategy), max_size=4
    ).map(_JsonObjectPairs)


_NUMBERS = [
    "0.0005",
    "1706700000.123",
    "12345678.5",
    "3600.0",
    "1e400",
    "-1.50E+3",
    "7" * 30,
]
_STRINGS = ["😀", "C:\\uD83D\\uDE00", '{"b":1.5}', "1.0E7"]
_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([*map(_RawJson, _NUMBERS), *_STRINGS])
    | st.text('ab"\\é{}[]:, \n1.', max_size=5),
    lambda children: st.lists(children, max_size=3) | _object_strategy(children),
    max_leaves=8,
)
_INJECTION_SUFFIXES = [
    '],"x":[1',
    "]}",
    ',{"":""}]}',
    '],"rejected":null,"x":[{}',
    ",1",
]


@st.composite
def _document_strategy(draw):
    text = _to_compact_json(
        draw(_object_strategy(_object_strategy(_VALUE_STRATEGY) | _VALUE_STRATEGY))
    )
    split_index = draw(st.integers(0, len(text)))
    suffix = draw(st.sampled_from(_INJECTION_SUFFIXES))
    corrupted = [text[:split_index], text + text[split_index:], text + suffix]
    return draw(st.sampled_from([text, text, f"\n {text} ", *corrupted]))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(_document_strategy(), min_size=25, max_size=40))
def test_path_extraction_matches_stdlib_parser(spark, texts):
    def extract_with_stdlib(text):
        try:
            value = json.loads(
                text, object_pairs_hook=_JsonObjectPairs, parse_float=_RawJson
            )
        except ValueError:
            return None
        for key in "ab":
            value = (
                dict(value).get(key) if isinstance(value, _JsonObjectPairs) else None
            )
        return (
            value
            if value is None or isinstance(value, str)
            else _to_compact_json(value)
        )

    assert read_path(spark, "a.b", texts) == [
        extract_with_stdlib(text) for text in texts
    ]


@pytest.mark.parametrize(
    "schema", ["struct<a: string>", "map<string, string>", "variant"]
)
def test_parse_json_rejects_injected_suffixes(spark, schema):
    cases = {'{"a":1}' + suffix: bool(suffix) for suffix in ["", *_INJECTION_SUFFIXES]}
    assert (
        apply_to_texts(spark, lambda text: parse_json(text, schema).isNull(), cases)
        == cases
    )


def test_duplicate_keys_use_last_value_regardless_of_type(spark):
    cases = {
        '{"a": {"b": 1}, "a": "x"}': None,
        '{"a": {"b": 1}, "a": "{\\"b\\": 2}"}': None,
        '{"a": {"b": 1}, "a": [{"b": 2}]}': None,
        '{"a": 7, "a": {"b": 2}}': "2",
    }
    assert dict(zip(cases, read_path(spark, "a.b", cases))) == cases


def test_values_preserve_original_representation(spark):
    values = [
        *_NUMBERS,
        '{"z":1706700000.123,"r":[0.0005]}',
        '["😀","C:\\\\uD83D\\\\uDE00"]',
    ]
    texts = [f'{{"k\\\\": "2.50", "a": {value}}}' for value in values]
    assert read_path(spark, "a", texts) == values
    members = apply_to_texts(spark, text_members, texts)
    assert [dict(members[text]) for text in texts] == [
        {"k\\": "2.50", "a": v} for v in values
    ]


def test_large_and_deeply_nested_documents_are_valid(spark):
    extra_fields = [f'"x": {"[" * depth}{"]" * depth}' for depth in (1100, 200_000)]
    extra_fields += [
        f'"x": {"9" * 1200}',
        f'"{"k" * 60_000}": 1',
        '"' + "\\n😀" * 30_000 + '" : 1',
    ]
    texts = [
        f'{{{extra}, "a": {a}, "a": {{"b": 1}}}}'
        for extra in extra_fields
        for a in ("{}", 3)
    ]
    assert read_path(spark, "a.b", texts) == ["1"] * len(texts)
    assert read_path(spark, "a", [f'{{"{"k" * 60_000}\\q": 1, "a": 1}}']) == [None]


def test_deeply_nested_values_and_long_keys_are_not_truncated(spark):
    key = json.dumps("k😀\\" * 10_000, ensure_ascii=False)
    nested = '[{"a":' * 550 + '[1.50,"} \\" ["]' + "}]" * 550
    values = [
        f'{{{key}:0.0005,"rest":"{"x" * 60_000}"}}',
        f'{{"{"k" * 60_000}":[{nested},{nested}],{key}:{{{key}:{key}}}}}',
        nested,
        "[" * 100_000 + "]" * 100_000,
    ]
    texts = [f'{{"a": {value.replace(":", " : ")}}}' for value in values]
    assert read_path(spark, "a", texts) == values
    [members] = apply_to_texts(
        spark, text_members, [f"{{{key}: 1, {key} : {nested}}}"]
    ).values()
    assert members == [(json.loads(key), nested)]


def test_valid_json_of_any_depth_parses_as_variant(spark):
    cases = {
        f'[1, {"[" * 3000}{inner}{"]" * 3000}]': n
        for inner, n in [("", 2), ("1 2", None)]
    }
    cases[f'[{{"{"k" * 60_000}": 1}}]'] = 1
    assert apply_to_variants(spark, variants.array_length, cases) == cases


def test_text_members_uses_last_value_for_duplicate_keys(spark):
    cases = {
        '{"a.b": 1, "c": "x", "a.b": 2, "d": null}': '{"a.b":"2","c":"x","d":null}',
        "{}": "{}",
        "[]": None,
        '{"a": 1': None,
    }
    assert (
        apply_to_texts(spark, lambda text: F.to_json(text_members(text)), cases)
        == cases
    )


def test_substring_prefilter_keeps_unicode_escaped_matches(spark):
    cases = {
        '{"type": "task"}': True,
        '{"type": "t\\u0061sk"}': True,
        '{"type": "info"}': False,
    }
    assert (
        apply_to_texts(spark, lambda text: may_contain(text, '"task"'), cases) == cases
    )


def test_lower_bound_prefilter_drops_only_definite_non_matches(spark):
    candidates = ['{"t" :\n"0100"}', '{"t": 1, "t": 100}', '{"t": 100, "x": {"t": 1}}']
    candidates += ['{"\\u0074": 100}']
    non_matches = [
        '{"t": 99}',
        '{"t": -100}',
        '{"t": null}',
        '{"at": 100}',
        {"t": 10**30},
    ]
    df = make_df(spark, "doc string", zip(candidates + non_matches))
    assert collect_sorted_rows(
        df.filter(may_contain_at_least(F.col("doc"), "t", 100))
    ) == sorted(zip(candidates))


def test_truthiness(spark, either_ansi_mode):
    falsy = ["null", "false", "0", "0.0", "-0", "0e0", '""', "cut {"]
    truthy = ["true", "1", "-1", "0.5", '"false"', '"0"', '" "', "{}", "[]"]
    cases = {**dict.fromkeys(falsy, False), **dict.fromkeys(truthy, True)}
    assert apply_to_variants(spark, variants.truthy, cases) == cases


def test_variant_integer_requires_integer_syntax(spark):
    cases = {
        "12": 12,
        '"-12"': -12,
        "12.0": None,
        "1e2": None,
        "true": None,
        str(2**63): None,
    }
    assert apply_to_variants(spark, variants.integer, cases) == cases


def test_variant_strings_returns_only_string_elements(spark, either_ansi_mode):
    cases = {'["a", 1, null, ["b"], "1"]': ["a", "1"], '"a"': [], '"[\\"a\\"]"': []}
    assert apply_to_variants(spark, variants.strings, cases) == cases


def test_drop_paths_preserves_other_fields(spark):
    cases = {
        '{"a": {"b": 1, "k": null}, "c": 2, "d": {"c": 3}}': '{"a":{"k":null},"d":{"c":3}}',
        '{"a": {"b": null}}': '{"a":{}}',
        '{"a": [{"b": 1}]}': '{"a":[{"b":1}]}',
        '{"a": null}': '{"a":null}',
    }
    actual = apply_to_variants(
        spark, lambda doc: F.to_json(variants.drop_paths(doc, ["a.b", "c"])), cases
    )
    assert actual == cases


def test_variants_use_last_value_for_duplicate_keys(spark):
    cases = {'{"a": {"b": 1, "b": 2}}': "2", '{"a": {"b": 1}, "a": 5}': None}
    assert (
        apply_to_variants(spark, lambda doc: variants.text(doc, "a.b"), cases) == cases
    )


def test_very_long_strings_are_not_truncated(spark):
    length = 25_000_000
    text = F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), F.col("n")), F.lit('"}'))
    df = spark.range(length, length + 1).select(F.col("id").cast("int").alias("n"))
    actual = with_paths(df.select(text.alias("doc")), {"a": "a"})
    assert collect_sorted_rows(actual.select(F.length("a"))) == [(length,)]
