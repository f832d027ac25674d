"""Server-side health metrics for each instance, derived from its snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.ordering import get_first_per_key
from fleetpulse.functions import scalars, variants, versions
from fleetpulse.functions.dates import MICROS_PER_SECOND
from fleetpulse.functions.evaluation import evaluate_once
from fleetpulse.functions.json import parse_json
from fleetpulse.operators.snapshots import filter_by_doctype
from fleetpulse.sources.registry import instances

# The first release that reports the background-processing backlog reliably.
RELIABLE_BACKLOG_RELEASE = (3, 12, 0)

# A data source counts as failed once it has missed this many refresh intervals.
FAILED_AFTER_INTERVALS = 5


def sentinel_backlog(readings: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each instance's background-processing backlog from its first reading of each day.

    Dates are based on the instance's own clock. A null `partner_name` falls back to the URL.
    """
    monitoring = (
        filter_by_doctype(readings, "monitoring")
        .withColumn("clock", scalars.epoch_instant(F.col("clock")))
        .select(
            "url_id",
            F.to_date("clock").alias("reported"),
            "id",
            "clock",
            "backlog",
            "version",
        )
    )
    first_per_day = get_first_per_key(
        monitoring, ["url_id", "reported"], ["clock", "id"]
    )
    is_unreliable = versions.is_plain_release_below(
        F.col("version"), RELIABLE_BACKLOG_RELEASE
    )
    return first_per_day.join(instances(urls), "url_id").select(
        "url_id",
        F.coalesce("partner_name", "url").alias("partner_name"),
        "reported",
        F.when(~is_unreliable, scalars.integer(F.col("backlog"))).alias(
            "sentinel_backlog"
        ),
    )


def replication_limit(readings: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the number of users over the replication limit per snapshot, defaulting to 0."""
    user_count = scalars.parse_counter(F.col("users_past_replication_limit"))
    return readings.join(instances(urls), "url_id", "left").select(
        F.col("id").alias("snapshot_id"),
        "created",
        "partner_name",
        user_count.alias("users_past_replication_limit"),
    )


def datasource_freshness(
    snapshots: DataFrame, urls: DataFrame, factor: int = FAILED_AFTER_INTERVALS
) -> DataFrame:
    """Count fresh, late and failed dashboard data sources per snapshot with a scheduled source.

    `percent_failed_refresh` is `overdue_ratio` rounded down: 1 if every source is overdue.
    """

    def parse_refresh_timing(source: Column) -> Column:
        interval = variants.integer(source["refresh_interval"]).cast("double")
        refreshed_at = scalars.iso_instant(source["date_last_refresh"])
        age = (
            F.unix_micros("created") - F.unix_micros(refreshed_at)
        ) / MICROS_PER_SECOND
        return F.struct(interval.alias("interval"), age.alias("age"))

    def count_scheduled(condition) -> Column:
        def is_match(source: Column) -> Column:
            return (source["interval"] != 0) & condition(
                source["age"], source["interval"]
            )

        return F.array_size(F.filter("sources", is_match)).cast("bigint")

    schema = "array<struct<refresh_interval: variant, date_last_refresh: string>>"
    sources = F.transform(
        variants.get(parse_json(F.col("doc"), "variant"), "", schema),
        parse_refresh_timing,
    )
    scheduled_snapshots = (
        filter_by_doctype(snapshots, "dashboard_datasource")
        .withColumn("sources", evaluate_once(sources))
        .filter(F.exists("sources", lambda source: source["interval"] != 0))
    )
    n_total = F.array_size("sources").cast("bigint")
    n_fresh = count_scheduled(lambda age, interval: age <= interval)
    n_late = count_scheduled(
        lambda age, interval: (age > interval) & (age <= factor * interval)
    )
    n_failed = count_scheduled(lambda age, interval: age > factor * interval)
    overdue_ratio = count_scheduled(lambda age, interval: age > interval) / n_total
    return scheduled_snapshots.join(instances(urls), "url_id", "left").select(
        F.col("id").alias("snapshot_id"),
        "created",
        "partner_name",
        n_total.alias("total_datasources"),
        n_fresh.alias("successful_refresh"),
        n_late.alias("potential_failed_refresh"),
        n_failed.alias("failed_refresh"),
        F.floor(overdue_ratio).alias("percent_failed_refresh"),
        overdue_ratio.alias("overdue_ratio"),
    )
