"""Key integrity checks. Parquet enforces no constraints, so violations are reported, not rejected.

Every check returns `rule, partner_name, key_value, n_rows`, with no rows if it passes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.registry import instances


def duplicate_keys(rule: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate keys within each partner. As in a unique index, nulls are never duplicates."""
    non_null_df = df.dropna(subset=["partner_name", *keys])
    counts = non_null_df.groupBy("partner_name", *keys).agg(
        F.count("*").alias("n_rows")
    )
    return _format_violations(rule, counts.filter(F.col("n_rows") > 1), keys)


def ambiguous_keys(rule: str, df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Find keys that map to multiple distinct values within a partner."""
    has_conflict = F.min(value_col) != F.max(value_col)
    counts = (
        df.dropna(subset=["partner_name", key])
        .groupBy("partner_name", key)
        .agg(F.count("*").alias("n_rows"), has_conflict.alias("differs"))
    )
    return _format_violations(rule, counts.filter("differs"), [key])


def null_keys(rule: str, df: DataFrame, key: str) -> DataFrame:
    """Count the rows with a null `key` per partner."""
    null_df = df.filter(F.col(key).isNull())
    return _format_violations(
        rule, null_df.groupBy("partner_name").agg(F.count("*").alias("n_rows")), []
    )


def orphan_keys(rule: str, df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Find values of the foreign key `key` that have no match in `parent_df`."""
    counts = df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("n_rows"))
    orphans = counts.join(parent_df, key, "left_anti")
    if key == "partner_name":
        return _format_violations(rule, orphans, [])
    return _format_violations(
        rule, orphans.withColumn("partner_name", _null_string()), [key]
    )


def key_violations(
    *,
    feedback: DataFrame,
    logins: DataFrame,
    snapshots: DataFrame,
    progress: DataFrame,
    checkpoints: DataFrame,
    urls: DataFrame,
    partners: DataFrame,
) -> DataFrame:
    """Report input rows that violate warehouse key constraints or would duplicate a report key."""
    snapshot_times = snapshots.join(instances(urls), "url_id").withColumn(
        "micros", F.unix_micros("created")
    )
    checks = [
        duplicate_keys("duplicate_feedback", feedback, ["uuid"]),
        ambiguous_keys("duplicate_worker", logins, "chw_id", "chw_username"),
        duplicate_keys("duplicate_snapshot_time", snapshot_times, ["micros"]),
        null_keys("null_source", progress, "source"),
        orphan_keys("orphan_snapshot", snapshots, "url_id", instances(urls)),
        orphan_keys("orphan_url", urls, "partner_name", partners),
        orphan_keys("orphan_checkpoint", checkpoints, "partner_name", partners),
    ]
    return reduce(DataFrame.union, checks)


def _format_violations(rule: str, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_parts = [F.col(key).cast("string") for key in keys]
    key_value = F.concat_ws(",", *key_parts) if key_parts else _null_string()
    return counts.select(
        F.lit(rule).alias("rule"),
        "partner_name",
        key_value.alias("key_value"),
        "n_rows",
    )


def _null_string() -> Column:
    return F.lit(None).cast("string")
