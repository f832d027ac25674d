"""Partner scorecard: one dashboard row per active partner, aggregated from the other reports."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.workers import is_lapsed
from fleetpulse.sources.registry import active_partners


def partner_scorecard(
    get_report: Callable[[str], DataFrame], partners: DataFrame, as_of: datetime
) -> DataFrame:
    """Return task, record, sync, worker and device metrics per partner.

    `get_report` looks up a report by name. Each report is aggregated to one row per partner before
    joining, to avoid join fan-out.
    """
    aggregates_by_report = {
        "tasks_by_user": [
            F.sum("docs").alias("tasks"),
            F.sum("completed").alias("tasks_completed"),
        ],
        "invalid_docs": [F.sum("invalid_doc_count").alias("invalid_docs")],
        "replication_by_status": [
            F.sum("replication_success_count").alias("syncs_succeeded"),
            F.sum("replication_failure_count").alias("syncs_failed"),
        ],
        "last_sync": [
            F.count_distinct("chw_id").alias("workers"),
            F.count_distinct(F.when(is_lapsed(as_of), F.col("chw_id"))).alias(
                "lapsed_workers"
            ),
        ],
        "outdated_browsers": [F.count("*").alias("outdated_browsers")],
        "low_disk_users": [F.count("*").alias("low_disk_users")],
        "purge_logs": [F.count("error").alias("failed_purges")],
    }
    scorecard = active_partners(partners).select("partner_name", "partner_short_name")
    for name, aggregates in aggregates_by_report.items():
        summary = get_report(name).groupBy("partner_name").agg(*aggregates)
        scorecard = scorecard.join(summary, "partner_name", "left")
    return scorecard.fillna(0)
