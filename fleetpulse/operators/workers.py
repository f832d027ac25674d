"""Compute field workers' last sync dates and identify lapsed workers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.functions.dates import to_utc_date, days_since, first_full_day

WORKER_KEY = ("partner_name", "chw_id")
RECORD_KEY = ("partner_name", "uuid")

LAPSED_AFTER_DAYS = 30
GONE_AFTER_DAYS = 60


def record_authors(submissions: DataFrame) -> DataFrame:
    """Map each record to the worker who submitted it, as `partner_name, uuid, chw_id`."""
    return submissions.select(*RECORD_KEY, F.col("chw").alias("chw_id")).filter(
        F.col("uuid").isNotNull() & F.col("chw_id").isNotNull()
    )


def sync_days(authors: DataFrame, replications: DataFrame) -> DataFrame:
    """Return the distinct days on which each worker's records synced to the server."""
    matched = join_lookup(
        authors.distinct(), replications.dropna().distinct(), RECORD_KEY
    )
    return matched.select(*WORKER_KEY, "synced_on").distinct()


def latest_syncs(authors: DataFrame, replications: DataFrame) -> DataFrame:
    """Return each worker's `last_sync`, deduplicating both sides first to avoid join fan-out."""
    records = (
        replications.dropna()
        .groupBy(*RECORD_KEY)
        .agg(F.max("synced_on").alias("synced_on"))
    )
    matched = join_lookup(authors.distinct(), records, RECORD_KEY)
    return matched.groupBy(*WORKER_KEY).agg(F.max("synced_on").alias("last_sync"))


def latest_syncs_bucketed(submissions: DataFrame, replications: DataFrame) -> DataFrame:
    """Compute `latest_syncs` from stored extracts (bucketed by record, with few duplicates)."""
    matched = record_authors(submissions).join(replications.dropna(), list(RECORD_KEY))
    return latest_per_worker(matched.withColumnRenamed("synced_on", "last_sync"))


def latest_per_worker(syncs: DataFrame) -> DataFrame:
    """Return the maximum `last_sync` per worker."""
    return syncs.groupBy(*WORKER_KEY).agg(F.max("last_sync").alias("last_sync"))


def last_sync(
    submissions: DataFrame, replications: DataFrame, logins: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the last sync of each worker who has a login, with one row per username."""
    return with_logins(
        latest_syncs(record_authors(submissions), replications), logins, as_of
    )


def with_logins(syncs: DataFrame, logins: DataFrame, as_of: datetime) -> DataFrame:
    """Build the `last_sync` report by joining logins to the per-worker output of `latest_syncs`."""
    usernames = logins.dropna(subset="chw_id").distinct()
    return join_lookup(usernames, syncs, WORKER_KEY).select(
        *WORKER_KEY,
        "chw_username",
        "last_sync",
        days_since(F.col("last_sync"), as_of).alias("days_since_last_sync"),
    )


def is_lapsed(
    as_of: datetime,
    after_days: int = LAPSED_AFTER_DAYS,
    gone_days: int = GONE_AFTER_DAYS,
) -> Column:
    """Check whether `last_sync` is between `after_days` and `gone_days` days before `as_of`.

    These workers are overdue for a sync, but were active recently enough to follow up.
    """
    return F.col("last_sync").between(
        first_full_day(as_of, gone_days), to_utc_date(as_of, after_days)
    )


def lapsed_workers(
    syncs: DataFrame,
    as_of: datetime,
    after_days: int = LAPSED_AFTER_DAYS,
    gone_days: int = GONE_AFTER_DAYS,
) -> DataFrame:
    """Filter a `last_sync` report to workers who have recently stopped syncing."""
    return syncs.filter(is_lapsed(as_of, after_days, gone_days))
