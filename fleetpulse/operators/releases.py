"""App versions across the fleet and instance upgrade history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.ordering import get_last_per_key
from fleetpulse.functions import versions
from fleetpulse.functions.dates import to_utc_date
from fleetpulse.functions.json import with_paths
from fleetpulse.operators.snapshots import (
    TIME_ORDER,
    Timeline,
    drop_undated,
    get_latest_snapshots,
    filter_by_doctype,
)
from fleetpulse.sources.registry import instances

_VERSION_PATHS = {"version": "version.app"}


def core_version(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each instance's last monitored version as comma-separated components."""
    return _get_current_versions(snapshots, urls).select(
        "url_id",
        "partner_name",
        F.col("created").alias("last_monitored"),
        F.array_join(versions.version_parts(F.col("version")), ",").alias(
            "core_version"
        ),
    )


def version_distribution(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Count instances per major version, and how many of them run the fleet's latest release."""
    releases = (
        _get_current_versions(snapshots, urls)
        .groupBy(versions.parse_release(F.col("version")).alias("release"))
        .agg(F.count("*").alias("n"))
    )
    latest = releases.agg(F.max("release")).scalar()
    counts = releases.withColumn(
        "on_latest", F.when(F.col("release") == latest, F.col("n"))
    )
    return counts.groupBy(F.col("release")[0].try_cast("bigint").alias("major")).agg(
        F.sum("n").alias("n_instances"),
        F.coalesce(F.sum("on_latest"), F.lit(0)).alias("n_on_latest"),
    )


def version_upgrades(
    snapshots: DataFrame, urls: DataFrame, as_of: datetime
) -> DataFrame:
    """Return snapshots in the month of `as_of` with a newer release than the previous snapshot."""
    month_start = to_utc_date(as_of).replace(day=1)
    release = versions.parse_release(F.col("version"))
    history = drop_undated(filter_by_doctype(snapshots, "monitoring")).filter(
        F.col("created") < F.add_months(F.lit(month_start), 1)
    )
    with_release = with_paths(history, _VERSION_PATHS).filter(release.isNotNull())
    with_previous = Timeline(history).with_previous(with_release, ["version"])
    upgrades = with_previous.filter(
        (F.col("created") >= month_start)
        & (F.col("version") != F.col("previous.version"))
        & (release > versions.parse_release(F.col("previous.version")))
    )
    return upgrades.join(instances(urls), "url_id").select(
        F.col("id").alias("snapshot_id"),
        "url_id",
        "url",
        F.col("created").alias("upgraded_at"),
        F.col("previous.version").alias("from_version"),
        F.col("version").alias("to_version"),
    )


def partner_versions(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the last version per observed day on each partner's first-registered instance."""
    primary = (
        instances(urls).groupBy("partner_name").agg(F.min("url_id").alias("url_id"))
    )
    history = drop_undated(filter_by_doctype(snapshots, "monitoring")).join(
        primary.dropna(), "url_id"
    )
    readings = with_paths(history, _VERSION_PATHS).dropna(subset="version")
    dated_readings = readings.withColumn("day", F.to_date("created"))
    return get_last_per_key(dated_readings, ["partner_name", "day"], TIME_ORDER).select(
        "partner_name", "day", F.col("version").alias("app_version")
    )


def _get_current_versions(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    return with_paths(
        get_latest_snapshots(snapshots, "monitoring"), _VERSION_PATHS
    ).join(instances(urls), "url_id")
