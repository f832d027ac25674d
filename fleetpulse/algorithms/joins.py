"""Skew-resistant joins, and insert and upsert helpers for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.ordering import Order, get_first_per_key, get_last_per_key


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle,
    which is not true of a side just grouped by the same keys. Using a hash of the keys as the first
    join key forces a shuffle on that side, and lets both sides sort by a number instead of a
    string. The keys must have the same types on both sides.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    hash_condition = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [hash_condition, *key_conditions],
        how,
    )
    return joined_df.drop(*key_aliases.values())


def get_rows_to_insert(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first incoming row for each new key, for an insert-only merge."""
    return get_first_per_key(incoming_df, keys, order_by).join(
        existing_df, list(keys), "left_anti"
    )


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge `updates_df` into `existing_df`, inserting new keys and replacing matching rows."""
    old_df = existing_df.withColumn("_changed", F.lit(False))
    new_df = updates_df.withColumn("_changed", F.lit(True))
    return get_last_per_key(old_df.unionByName(new_df), keys, ["_changed"]).drop(
        "_changed"
    )
