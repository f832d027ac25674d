"""Accessors and predicates for semi-structured JSON stored in a `variant` column.

`path` uses dot notation, and the empty path refers to the value itself. Where an array or an object
is expected, any other type is treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions import scalars


def get(value: Column, path: str = "", schema: str = "variant") -> Column:
    """Extract the value at `path` as `schema`, with null for each part that cannot be cast."""
    if not path and schema == "variant":
        return value
    return F.try_variant_get(value, f"$.{path}" if path else "$", schema)


def text(value: Column, path: str = "") -> Column:
    """Return a string's content, or any other value as compact JSON with sorted keys."""
    serialized = get(value, path, "string")
    # A variant serializes 12.0 as 12. Only its decimal type shows that it had a fractional part.
    is_decimal = F.schema_of_variant(get(value, path)).startswith("DECIMAL")
    is_fraction_dropped = is_decimal & scalars.integer(serialized).isNotNull()
    with_fraction = F.when(is_fraction_dropped, F.concat(serialized, F.lit(".0")))
    return F.coalesce(string(value, path), with_fraction, serialized)


def string(value: Column, path: str = "") -> Column:
    """Return a string's content, or null for other types, as only strings can be cast to binary."""
    return get(value, path, "binary").cast("string")


def strings(value: Column, path: str = "") -> Column:
    """Return the string elements of an array, or an empty array for any other value."""
    elements = get(value, path, "array<binary>").cast("array<string>")
    return F.coalesce(F.array_compact(elements), F.array())


def integer(value: Column, path: str = "") -> Column:
    """Extract a 64-bit integer from a number or string in integer format."""
    is_bigint_or_string = F.schema_of_variant(get(value, path)).isin("BIGINT", "STRING")
    return F.when(is_bigint_or_string, scalars.integer(get(value, path, "string")))


def get_object_map(value: Column, path: str = "") -> Column:
    """Return an object as a map from its keys to variants."""
    return get(value, path, "map<string, variant>")


def is_object(value: Column, path: str = "") -> Column:
    """Return whether the value at `path` is an object; never null."""
    return get(value, path, "struct<_: boolean>").isNotNull()


def array_length(value: Column, path: str = "") -> Column:
    """Return the length of an array. Reading the elements as booleans avoids copying them."""
    return F.array_size(get(value, path, "array<boolean>"))


def count_keys(value: Column, path: str = "") -> Column:
    """Return the number of keys in an object."""
    return F.array_size(F.map_keys(get(value, path, "map<string, boolean>")))


def truthy(value: Column, path: str = "") -> Column:
    """Return false for a missing value, null, false, 0 and "", as in JavaScript; otherwise true."""
    extracted = get(value, path)
    return F.coalesce(
        string(value, path) != "",
        get(value, path, "boolean"),
        extracted.isNotNull() & ~F.is_variant_null(extracted),
    )


def drop_paths(value: Column, paths: Sequence[str]) -> Column:
    """Remove the keys at `paths` from `value`. Parent objects are kept even if left empty."""
    top_level_keys = [path for path in paths if "." not in path]
    nested_paths: dict[str, list[str]] = {}
    for parent, _, subpath in (path.partition(".") for path in paths if "." in path):
        nested_paths.setdefault(parent, []).append(subpath)

    def drop_nested_paths(key: Column, member: Column) -> Column:
        pruned = [
            F.when(key == parent, drop_paths(member, subpaths))
            for parent, subpaths in nested_paths.items()
        ]
        return F.coalesce(*pruned, member)

    members = get_object_map(value)
    if top_level_keys:
        members = F.map_filter(members, lambda key, _: ~key.isin(top_level_keys))
    if nested_paths:
        members = F.transform_values(members, drop_nested_paths)
    return F.coalesce(F.to_variant_object(members), value)
