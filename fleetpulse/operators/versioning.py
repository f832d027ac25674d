"""Collapse consecutive identical snapshots into versions with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.snapshots import TIME_ORDER, Timeline, drop_undated
from fleetpulse.sources.scratch import Scratch

_SERIES_KEY = ("url_id", "doctype")


def snapshot_versions(snapshots: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per run of consecutive identical documents for each instance and doctype.

    A version is valid from its first snapshot until the next version starts, or is open-ended. An
    undated snapshot forms its own version and does not split a run. Changes are detected on SHA-256
    digests to avoid sorting the documents by time. The result reads from `scratch`.
    """
    digest = F.unhex(F.sha2("doc", 256)).alias("digest")
    digests = scratch.store(
        drop_undated(snapshots).select(*_SERIES_KEY, *TIME_ORDER, digest)
    )
    timeline = Timeline(digests, _SERIES_KEY)
    sort_key = F.struct(*TIME_ORDER)
    is_new_version = ~F.col("digest").eqNullSafe(F.col("previous.digest"))
    flagged = timeline.with_previous(digests, ["digest"]).select(
        *_SERIES_KEY, *TIME_ORDER, F.when(is_new_version, sort_key).alias("opening")
    )
    # Snapshots belong to the same version if they share the start of the next version (`later`).
    versions = (
        timeline.with_least_later(scratch.store(flagged), "opening")
        .groupBy(*_SERIES_KEY, "later")
        .agg(
            F.min(sort_key)["id"].alias("id"),
            F.max("created").alias("last_seen"),
            F.count("*").alias("n_snapshots"),
        )
    )
    first_snapshots = snapshots.join(versions.drop(*_SERIES_KEY), "id", "left").filter(
        F.col("n_snapshots").isNotNull() | F.col("created").isNull()
    )
    return first_snapshots.select(
        F.col("id").alias("first_snapshot_id"),
        *_SERIES_KEY,
        F.col("created").alias("valid_from"),
        F.col("later.created").alias("valid_to"),
        "last_seen",
        F.coalesce("n_snapshots", F.lit(1)).alias("n_snapshots"),
        "doc",
    )
