"""Parse JSON text that may be truncated, malformed or inconsistent with the expected schema.

Text that is not valid JSON as a whole parses to null, while a schema mismatch in one field nulls
only that field.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from fleetpulse.functions.evaluation import evaluate_once, bind_once
from fleetpulse.functions.folding import (
    fold_json,
    unfold_json,
    unfold_key,
    blank_long_keys,
)
from fleetpulse.functions.spelling import (
    MARKER,
    may_be_rewritten,
    escape_literals,
    unescape_literals,
)

# Variants are built recursively, so JSON nested deeper than this goes through `fold_json` first.
_VARIANT_DEPTH = 2000

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}


def parse_json(text: Column, schema: str) -> Column:
    """Parse `text` as one JSON value of type `schema`: a struct, a map of strings or a variant.

    Nested structs and arrays support two leaf types. A `string` leaf holds a JSON string's
    content, or any other value as compact JSON with its numbers formatted as in `text`. A
    `variant` leaf preserves the value's type. For duplicate object keys, the last value is kept.

    Nesting depth and key length are unlimited, and a `string` leaf is never truncated. Each row is
    parsed once, unless the first pass fails or may have reformatted a value.
    """
    data_type = _parse_ddl(schema)
    if data_type == VariantType():
        return parse_variant(text)["value"]

    def accept_or_reparse(first_pass: Column) -> Column:
        is_lossless = first_pass.isNotNull() & ~_any_rewritten(
            first_pass, data_type
        ).eqNullSafe(True)
        return F.when(is_lossless, first_pass).when(
            is_json_object(text), bind_once(fold_json(text), reparse)
        )

    def reparse(folded: Column) -> Column:
        trimmed = F.regexp_replace(folded["text"], r"^\s+", "")
        return bind_once(
            escape_literals(trimmed), _build_nested_parser(data_type, folded["parts"])
        )

    return bind_once(_parse_strict(text, data_type), accept_or_reparse)


def parse_variant(text: Column) -> Column:
    """Parse `text` into a struct of a variant `value` and the `parts` the variant cannot hold.

    `parts` is null unless the text had to be folded. See `folding` for how to restore them.
    """

    def build_result(value: Column, parts: Column) -> Column:
        return F.struct(
            value.alias("value"), parts.cast("array<string>").alias("parts")
        )

    def reparse(folded: Column) -> Column:
        return build_result(
            _parse_strict(folded["text"], VariantType()), folded["parts"]
        )

    def accept_or_reparse(first_pass: Column) -> Column:
        result = F.when(first_pass.isNotNull(), build_result(first_pass, F.lit(None)))
        return result.when(is_json(text), bind_once(fold_json(text), reparse))

    return bind_once(_parse_strict(text, VariantType()), accept_or_reparse)


def is_json_object(text: Column) -> Column:
    """Return whether all of `text` is a valid JSON object of any size and depth; never null."""
    placeholder_schema = StructType().add(f"{MARKER}_absent", "string")
    return _parse_strict(blank_long_keys(text), placeholder_schema).isNotNull()


def is_json(text: Column) -> Column:
    """Return whether `text` is a single valid JSON value of any type; never null.

    Only a single value is valid both when wrapped in an object and when wrapped in an array.
    """
    wrappers = [('{"":', "}"), ('{"":[', "]}")]
    wrapped = [
        F.concat(F.lit(prefix), text, F.lit(suffix)) for prefix, suffix in wrappers
    ]
    return F.forall(F.array(*wrapped), is_json_object)


def text_members(text: Column) -> Column:
    """Parse a JSON object into a map of strings. Return null for any other input."""
    return bind_once(parse_json(text, "map<string, string>"), _deduplicate_map_keys)


def with_json(df: DataFrame, name: str, text: Column | str, schema: str) -> DataFrame:
    """Parse `text` (a column or column name) with `parse_json` and add it as the column `name`."""
    parsed = (
        _build_parsed_column(text, schema)
        if isinstance(text, str)
        else parse_json(text, schema)
    )
    return df.withColumn(name, evaluate_once(parsed))


def with_paths(
    df: DataFrame, paths: Mapping[str, str], source: str = "doc"
) -> DataFrame:
    """Replace the JSON column `source` with a string column per name and dotted path in `paths`."""
    path_keys = {
        name: [_quote_identifier(key) for key in path.split(".")]
        for name, path in paths.items()
    }
    parsed = with_json(
        df, "_parsed", source, _build_schema_from_paths(path_keys.values())
    ).drop(source)
    fields = {
        name: F.col(".".join(["_parsed", *keys])) for name, keys in path_keys.items()
    }
    return parsed.withColumns(fields).drop("_parsed")


def may_contain(text: Column, *substrings: str) -> Column:
    """Pre-filter JSON text: false only if it has none of `substrings` and need not be parsed.

    A substring search is far cheaper than a parse. Text with Unicode escapes always passes,
    because it could contain a substring in escaped form.
    """
    condition = text.contains("\\u")
    for substring in substrings:
        condition = text.contains(substring) | condition
    return condition


def may_contain_at_least(text: Column, key: str, min_value: int) -> Column:
    """Pre-filter JSON text: false only if no `key`, at any depth, has an integer >= `min_value`."""
    matches = F.regexp_extract_all(
        text, F.lit(rf'"{re.escape(key)}"\s*:\s*"?(-?\d+)'), 1
    )
    meets_minimum = F.array_max(matches.try_cast("array<bigint>")) >= min_value
    # With `|`, Spark would merge this into an adjacent substring filter and not push that down.
    return F.greatest(meets_minimum, may_contain(text))


@cache
def _build_parsed_column(name: str, schema: str) -> Column:
    """Build a column's parse expression. It is large, so it is cached across jobs and batches."""
    return parse_json(F.col(name), schema)


@cache
def _parse_ddl(schema: str) -> DataType:
    return DataType.fromDDL(schema)


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse `text` in one pass. Return null on invalid JSON or any schema mismatch.

    from_json ignores trailing content after the first value. To detect it, the text is wrapped in
    an array, followed by an unguessable sentinel, and must parse to exactly these two elements.
    """
    envelope = F.concat(F.lit(f'{{"{MARKER}":['), text, F.lit(f',{{"{MARKER}":""}}]}}'))
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType(list(data_type)).add(MARKER, "string") if is_struct else data_type
    )
    schema = StructType().add(MARKER, ArrayType(element_type)).add("rejected", "string")

    def unwrap(parsed: Column) -> Column:
        value = parsed[MARKER][0]
        sentinel = parsed[MARKER][1]
        if data_type == VariantType():
            sentinel = F.try_variant_get(sentinel, "$", f"struct<{MARKER}: string>")
        is_valid = parsed["rejected"].isNull() & (F.array_size(parsed[MARKER]) == 2)
        result = F.when(
            sentinel[MARKER].isNotNull(),
            value.dropFields(MARKER) if is_struct else value,
        )
        return F.when(is_valid, result)

    return bind_once(_from_json(envelope, schema), unwrap)


def _from_json(text: Column, data_type: DataType) -> Column:
    limits = (
        {"maxNestingDepth": str(_VARIANT_DEPTH)}
        if '"variant"' in data_type.json()
        else {}
    )
    return F.from_json(text, data_type, _PARSER_OPTIONS | limits)


def _any_rewritten(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_checks = [
            _any_rewritten(value[field.name], field.dataType) for field in data_type
        ]
        return F.greatest(*field_checks, F.lit(False))
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _any_rewritten(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.exists(F.map_values(value), may_be_rewritten)
    return may_be_rewritten(value) if data_type == StringType() else F.lit(False)


def _build_nested_parser(
    data_type: DataType, parts: Column
) -> Callable[[Column], Column]:
    """Build a level-by-level parser for folded, escaped JSON that reads members as text first."""

    def restore_text(escaped: Column) -> Column:
        return unfold_json(unescape_literals(escaped), parts)

    def parse_struct(escaped: Column) -> Column:
        string_fields = [
            field.name for field in data_type if field.dataType == StringType()
        ]

        def parse_members(members: Column) -> Column:
            def parse_field(restored: Column | None, field: StructField) -> Column:
                if field.name in string_fields:
                    return restored[string_fields.index(field.name)]
                if field.dataType == VariantType():
                    return _from_json(unescape_literals(escaped), StructType([field]))[
                        field.name
                    ]
                return _build_nested_parser(field.dataType, parts)(members[field.name])

            def build_struct(restored: Column | None) -> Column:
                return F.struct(
                    *[
                        parse_field(restored, field).alias(field.name)
                        for field in data_type
                    ]
                )

            if not string_fields:
                return build_struct(None)
            # Restoring all string fields in one transform keeps the query plan small.
            string_values = F.array(*[members[name] for name in string_fields])
            return bind_once(F.transform(string_values, restore_text), build_struct)

        string_schema = StructType(
            [StructField(field.name, StringType()) for field in data_type]
        )
        return F.when(
            escaped.startswith("{"),
            bind_once(_from_json(escaped, string_schema), parse_members),
        )

    def parse_array(escaped: Column) -> Column:
        elements = _from_json(
            F.when(escaped.startswith("["), escaped), ArrayType(StringType())
        )
        return F.transform(elements, _build_nested_parser(data_type.elementType, parts))

    def parse_map(escaped: Column) -> Column:
        members = bind_once(_from_json(escaped, data_type), _deduplicate_map_keys)
        with_unescaped_keys = F.transform_keys(
            members, lambda key, _: unescape_literals(key)
        )
        with_restored_keys = F.transform_keys(
            with_unescaped_keys, lambda key, _: unfold_key(key, parts)
        )
        return F.transform_values(
            with_restored_keys, lambda _, value: restore_text(value)
        )

    parsers = {StructType: parse_struct, ArrayType: parse_array, MapType: parse_map}
    return parsers.get(type(data_type), restore_text)


def _deduplicate_map_keys(parsed: Column) -> Column:
    keys = F.map_keys(parsed)
    distinct_keys = F.array_distinct(F.map_keys(parsed))

    def get_last_value(key: Column) -> Column:
        position_from_end = F.array_position(F.reverse(keys), key).cast("int")
        return F.element_at(F.map_values(parsed), -position_from_end)

    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_value)
    )
    return F.when(
        F.array_size(distinct_keys) < F.array_size(keys), deduplicated
    ).otherwise(parsed)


def _quote_identifier(key: str) -> str:
    return "`" + key.replace("`", "``") + "`"


def _build_schema_from_paths(paths: Iterable[list[str]]) -> str:
    """Build the minimal DDL schema with a string field at the end of every path."""
    paths = list(paths)
    if not any(paths):
        return "string"
    if not all(paths):
        raise ValueError("a JSON path cannot be read both as a value and as an object")
    children: dict[str, list[list[str]]] = {}
    for key, *subpath in paths:
        children.setdefault(key, []).append(subpath)
    fields = ", ".join(
        f"{key}: {_build_schema_from_paths(subpaths)}"
        for key, subpaths in children.items()
    )
    return f"struct<{fields}>"
