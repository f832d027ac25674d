"""Profile the field paths and JSON types of schemaless documents.

Documents differ mostly in their values, so each is first reduced to its *shape*: the same JSON with
string values masked as "" and numbers as 0. Spark counts the shapes, and only distinct ones are
validated and traversed. Traversal is the only step that needs Python, as nesting is unbounded.
"""

import json
import re
import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import variants
from fleetpulse.functions.json import is_json, with_json
from fleetpulse.functions.spelling import STRING_PATTERN
from fleetpulse.sources.registry import instances

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_KEY = ("table_name", "partner_name", "kind")

# Only well-formed values are masked, so a shape is valid JSON if and only if its document is.
_VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{STRING_PATTERN}\s*+:)*+){_VALID_STRING_PATTERN}'
)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\d.eE+-])"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{STRING_PATTERN})*+){_NUMBER_PATTERN}'

_TOKEN_PATTERN = re.compile(
    rf'({STRING_PATTERN})\s*+:|(""|[\[\]{{}}0]|true|false|null)'
)
_SCALAR_TYPES = {
    '""': "string",
    "0": "number",
    "true": "boolean",
    "false": "boolean",
    "null": "null",
}
_PATH_ESCAPES = str.maketrans({"\\": "\\\\", ".": "\\.", "[": "\\["})


def field_profile(
    docs: DataFrame, users_meta: DataFrame, snapshots: DataFrame, urls: DataFrame
) -> DataFrame:
    """Compute `n_values` and `n_docs` per table, partner, kind, `path` and `json_type`.

    `kind` is a snapshot's doctype, or another document's top-level `type` if that is a string.
    Paths look like `$.errors[].code`; any `\\`, `.` or `[` within a key is backslash-escaped.
    Containers and nulls count as values, and duplicate keys keep only the last value. A null or
    malformed document counts as one value of type `invalid`.
    """
    partner_snapshots = snapshots.join(instances(urls), "url_id", "left")
    history = partner_snapshots.select(
        F.lit("snapshots"), "partner_name", "doctype", "doc"
    )
    documents = (
        _with_kind(docs, "docs")
        .union(_with_kind(users_meta, "users_meta"))
        .union(history)
    )
    shapes = documents.groupBy(
        *SOURCE_KEY, _mask_json_values(F.col("doc")).alias("shape")
    ).count()
    profile_udf = F.arrow_udf(
        _profile_shapes, "array<struct<path: string, json_type: string, n: bigint>>"
    )
    valid_shape = F.when(is_json(F.col("shape")), F.make_valid_utf8("shape"))
    return (
        shapes.select(*SOURCE_KEY, "count", F.inline(profile_udf(valid_shape)))
        .groupBy(*SOURCE_KEY, "path", "json_type")
        .agg(
            F.sum(F.col("n") * F.col("count")).alias("n_values"),
            F.sum("count").alias("n_docs"),
        )
    )


def _with_kind(df: DataFrame, table: str) -> DataFrame:
    parsed = with_json(df, "parsed", "doc", "struct<type: variant>")
    kind = variants.string(F.col("parsed.type")).alias("kind")
    return parsed.select(F.lit(table).alias("table_name"), "partner_name", kind, "doc")


def _mask_json_values(doc: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(doc, _NEXT_STRING_VALUE_PATTERN, '$1""'),
        _NEXT_NUMBER_PATTERN,
        "$1 0",
    )


def _profile_shapes(shapes: pa.Array) -> pa.Array:
    encoded = shapes.dictionary_encode(null_encoding="encode")
    fields = [
        [
            {"path": path, "json_type": type_, "n": n}
            for (path, type_), n in _count_field_types(shape).items()
        ]
        for shape in encoded.dictionary.to_pylist()
    ]
    return pa.array(fields).take(encoded.indices)


def _count_field_types(shape: str | None) -> Counter:
    """Count the values in a valid shape by path and JSON type."""
    counts = Counter()
    stack = [("$", "invalid" if shape is None else _parse_type_tree(shape))]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{key.translate(_PATH_ESCAPES)}", v)
                for key, v in value.items()
            ]
            counts[path, "object"] += 1
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
            counts[path, "array"] += 1
        else:
            counts[path, value] += 1
    return counts


def _parse_type_tree(shape: str) -> dict | list | str:
    """Parse a shape into nested dicts and lists of type names. Iterative, unlike `json.loads`."""
    stack, key = [[]], None
    for quoted_key, token in _TOKEN_PATTERN.findall(shape):
        if quoted_key:
            # An escape sequence may decode to a lone surrogate, which UTF-8 cannot encode.
            key = json.loads(quoted_key).encode(errors="replace").decode()
        elif token in "]}":
            stack.pop()
        else:
            value = _SCALAR_TYPES.get(token) or ({} if token == "{" else [])
            if isinstance(stack[-1], dict):
                stack[-1][key] = value
            else:
                stack[-1].append(value)
            if token in "[{":
                stack.append(value)
    return stack[0][0]
