"""Outcomes of syncs between phones and servers, from `replication:<database>:...` telemetry."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.dates import REPORT_DAYS
from fleetpulse.operators.telemetry import count_events_where, recent_telemetry

# Metric name pattern per outcome. Errors cover every database; other outcomes only `main`.
OUTCOME_PATTERNS = {
    "replication_success_count": "%:main:%:success",
    "replication_failure_count": "%:main:%:failure",
    "replication_denied_count": "%:main:%:denied",
    "replication_error_count": "%:failure:reason:error",
}
FAILURE_REASON_PATTERN = "replication:main:%:failure:reason:%"

DRILL_DOWN_ROWS = 10_000


def replication_by_status(
    telemetry: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Count recent successful, failed, denied and errored syncs per partner and period."""
    metric = F.col("metric")
    totals = [
        count_events_where(metric.like(pattern)).alias(name)
        for name, pattern in OUTCOME_PATTERNS.items()
    ]
    return (
        recent_telemetry(telemetry, as_of, days)
        .filter(metric.startswith("replication:"))
        .groupBy("partner_name", "period_start")
        .agg(*totals)
    )


def replication_failure_reasons(
    telemetry: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Count recent failed syncs per partner and reason."""
    return (
        _filter_main_database(recent_telemetry(telemetry, as_of, days))
        .filter(F.col("metric").like(FAILURE_REASON_PATTERN))
        .groupBy("partner_name", "metric")
        .agg(F.sum("count").alias("count"))
    )


def top_failure_reasons(
    reasons: DataFrame,
    partner_names: Sequence[str] | None = None,
    limit: int = DRILL_DOWN_ROWS,
) -> DataFrame:
    """Sum `replication_failure_reasons` over the given partners (or all); rank the top `limit`."""
    if partner_names is not None:
        reasons = reasons.filter(F.col("partner_name").isin(list(partner_names)))
    order = [F.desc_nulls_first("count"), F.asc("metric")]
    top = (
        reasons.groupBy("metric")
        .agg(F.sum("count").alias("count"))
        .orderBy(*order)
        .limit(limit)
    )
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def replication_by_version(
    telemetry: DataFrame, partner_versions: DataFrame
) -> DataFrame:
    """Compute sync failure rates by the app version each partner was running at the time.

    This is an as-of join: both sides, at one row per partner and day, are unioned and the last
    known version is forward-filled, which avoids the fan-out of a range join.
    """
    succeeded = F.col("metric").like("replication:main:%:success")
    failed = F.col("metric").like("replication:main:%:failure")
    outcomes = (
        _filter_main_database(telemetry)
        .filter(F.col("period_start").isNotNull() & (succeeded | failed))
        .groupBy("partner_name", F.col("period_start").alias("day"))
        .agg(
            count_events_where(succeeded).alias("successes"),
            count_events_where(failed).alias("failures"),
        )
    )
    fill_window = Window.partitionBy("partner_name").orderBy("day")
    totals = (
        outcomes.unionByName(partner_versions, allowMissingColumns=True)
        .withColumn(
            "app_version", F.last("app_version", ignorenulls=True).over(fill_window)
        )
        .filter(F.col("successes").isNotNull())
        .groupBy("app_version")
        .agg(
            F.count_distinct("partner_name").alias("n_partners"),
            F.sum("successes").alias("successes"),
            F.sum("failures").alias("failures"),
        )
    )
    attempts = F.col("successes") + F.col("failures")
    return totals.withColumn("failure_rate", F.try_divide("failures", attempts))


def _filter_main_database(telemetry: DataFrame) -> DataFrame:
    """Filter to `main` metrics by prefix, which pushes down to Parquet, unlike a pattern match."""
    return telemetry.filter(F.col("metric").startswith("replication:main:"))
