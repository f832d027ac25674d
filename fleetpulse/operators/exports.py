"""The 16 metric exports. Dashboards and alerts depend on these prefixes and column names."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.dates import calendar_age_days, to_utc_date, start_of_day
from fleetpulse.operators.gauges import GAUGE, INSTANCE_LABELS, LABEL, Export
from fleetpulse.operators.replication import OUTCOME_PATTERNS

PURGES_PER_PARTNER = 5


def _sum_by_failure_type(rows: DataFrame, as_of: datetime) -> DataFrame:
    return rows.groupBy(*INSTANCE_LABELS, "failure_type").agg(
        F.sum("count").alias("count")
    )


def _max_by_partner(rows: DataFrame) -> DataFrame:
    max_user_count = F.max("users_past_replication_limit").alias("user_count")
    return rows.groupBy("partner_name").agg(max_user_count)


def _count_identical_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partner_name", "reported", "source", "detail").count()


def _sum_by_text(rows: DataFrame, as_of: datetime) -> DataFrame:
    grouped = rows.groupBy(*INSTANCE_LABELS, "reported", "source", "detail")
    return grouped.agg(F.sum("count").alias("source_count"))


def _get_latest_purges(rows: DataFrame, as_of: datetime) -> DataFrame:
    # Spark applies the row-number limit in every task before the shuffle, so each task shuffles
    # only a few rows per partner, even when the data is skewed.
    tiebreakers = ["instance", "duration_minutes", "skipped_contacts", "error"]
    recency_window = Window.partitionBy("partner_name").orderBy(
        F.desc("completion_date"), *map(F.asc_nulls_last, tiebreakers)
    )
    return (
        rows.withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= PURGES_PER_PARTNER)
        .withColumn(
            "days",
            calendar_age_days(
                F.col("completion_date"), start_of_day(to_utc_date(as_of))
            ),
        )
    )


FAILURE_REASONS = Export(
    prefix="dwh_replication_failure_reasons",
    report="replication_failure_reasons",
    roles={"failure_type": LABEL, "count": GAUGE},
    rename={"metric": "failure_type"},
    reshape=_sum_by_failure_type,
    order=("partner_name", "-count"),
)

REPLICATION_LIMIT = Export(
    prefix="users_past_replication_limit",
    report="replication_limit",
    roles={"user_count": GAUGE},
    summarise=_max_by_partner,
    reshape=lambda rows, _: rows.distinct(),
    order=("partner_name",),
)

REPLICATION_STATUS = Export(
    prefix="replication_by_status",
    report="replication_by_status",
    roles={"period_start": LABEL, **dict.fromkeys(OUTCOME_PATTERNS, GAUGE)},
    recent="period_start",
)

REPLICATION_ACTIVITY = Export(
    prefix="replication_activity",
    report="messaging_daily",
    roles={"reported": LABEL, "delta_docs": GAUGE},
    rename={"delta_of_doc": "delta_docs"},
    recent="reported",
    reshape=lambda rows, _: rows.filter(F.col("delta_docs") > 0),
)

INITIAL_REPLICATIONS = Export(
    prefix="initial_replications",
    report="initial_replications",
    roles={"date": LABEL, "count_initial_replications": GAUGE},
    reshape=lambda rows, _: rows.filter(F.col("count_initial_replications") > 0),
)

GATEWAY_HEALTH = Export(
    prefix="gateway_health",
    report="gateway",
    roles={
        "reported": LABEL,
        "due": GAUGE,
        "delivered": LABEL,
        "scheduled": LABEL,
        "gateway_state": LABEL,
        "last_delivered": LABEL,
    },
    recent="reported",
)

LOW_DISK = Export(
    prefix="users_with_insufficient_disk",
    report="low_disk_users",
    roles={"user_name": LABEL, "free_storage_mb": GAUGE},
    reshape=lambda rows, _: rows.distinct(),
    order=("free_storage_mb",),
    merge=F.min,
)

OUTDATED_BROWSERS = Export(
    prefix="users_with_insufficient_chrome_version",
    report="outdated_browsers",
    roles={
        "user_name": LABEL,
        "chrome_version": GAUGE,
        "required_chrome_version": LABEL,
    },
    merge=F.min,
)

FEEDBACK = Export(
    prefix="feedback_docs",
    report="feedback_docs",
    roles={"reported": LABEL, "source": LABEL, "detail": LABEL, "source_count": GAUGE},
    recent="reported",
    summarise=_count_identical_rows,
    reshape=_sum_by_text,
)

LAPSED_WORKERS = Export(
    prefix="chw_engagement",
    report="lapsed_workers",
    roles={
        "chw_id": LABEL,
        "chw_username": LABEL,
        "last_sync": LABEL,
        "days_since_last_sync": GAUGE,
    },
    merge=F.max,
)

INVALID_DOCS = Export(
    prefix="invalid_docs",
    report="invalid_docs",
    roles={"reported": LABEL, "invalid_doc_count": GAUGE},
    rename={"day": "reported"},
)

INVALID_DOC_ERRORS = Export(
    prefix="invalid_doc_errors",
    report="invalid_doc_errors",
    roles={"reported": LABEL, "code": LABEL, "count": GAUGE},
    rename={"day": "reported"},
    recent="reported",
)

TASKS_BY_STATE = Export(
    prefix="tasks_by_state",
    report="tasks_by_state",
    roles={
        "reported": LABEL,
        "task": LABEL,
        "draft": GAUGE,
        "ready": GAUGE,
        "cancelled": GAUGE,
        "completed": GAUGE,
        "failed": GAUGE,
    },
    rename={"day": "reported"},
    recent="reported",
)

TASKS_BY_USER = Export(
    prefix="tasks_by_user",
    report="tasks_by_user",
    roles={
        "chw": LABEL,
        "task": LABEL,
        "docs": GAUGE,
        "cancelled": GAUGE,
        "completed": GAUGE,
    },
)

FORM_COMPLETIONS = Export(
    prefix="form_completions",
    report="form_completions",
    roles={"form_name": LABEL, "load_count": GAUGE, "complete_count": GAUGE},
)

RECENT_PURGES = Export(
    prefix="purge_logs",
    report="purge_logs",
    roles={
        "completion_date": LABEL,
        "days": LABEL,
        "duration_minutes": GAUGE,
        "skipped_contacts": LABEL,
        "error": LABEL,
    },
    reshape=_get_latest_purges,
    merge=F.max,
)

EXPORTS = (
    FAILURE_REASONS,
    REPLICATION_LIMIT,
    REPLICATION_STATUS,
    REPLICATION_ACTIVITY,
    INITIAL_REPLICATIONS,
    GATEWAY_HEALTH,
    LOW_DISK,
    OUTDATED_BROWSERS,
    FEEDBACK,
    LAPSED_WORKERS,
    INVALID_DOCS,
    INVALID_DOC_ERRORS,
    TASKS_BY_STATE,
    TASKS_BY_USER,
    FORM_COMPLETIONS,
    RECENT_PURGES,
)
