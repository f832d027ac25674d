"""Queries on tenant data: workers, tasks, records, forms, syncs and devices."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.dates import to_utc_date
from fleetpulse.operators import (
    devices,
    feedback,
    forms,
    lapse_risk,
    releases,
    replication,
    scorecard,
    workers,
)
from fleetpulse.plans.reports import REPORTS
from fleetpulse.queries.context import as_of, load_fleet, inputs, build_stored_report
from fleetpulse.sources.scratch import Scratch, materialize


def last_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which each field worker last synced a submitted form."""
    return build_stored_report(spark, data_dir, "last_sync")


def lapsed_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field workers whose last sync was 30 to 60 days ago."""
    return build_stored_report(spark, data_dir, "lapsed_workers")


def worker_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's lapse risk predicted at the start of the month, with the outcome."""
    submissions, replications = inputs(spark, data_dir, "submissions", "replications")
    sync_days = workers.sync_days(workers.record_authors(submissions), replications)
    return lapse_risk.worker_lapse_risk(
        sync_days, to_utc_date(as_of(spark)).replace(day=1)
    )


def tasks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 60 days' tasks in each state, per partner, day and title."""
    return build_stored_report(spark, data_dir, "tasks_by_state")


def tasks_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last 60 days' tasks by worker and title, with cancellation and completion rates."""
    return build_stored_report(spark, data_dir, "tasks_by_user")


def invalid_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with validation errors per partner and day for the last 60 days."""
    return build_stored_report(spark, data_dir, "invalid_docs")


def invalid_doc_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per partner, day and error code for the last 60 days."""
    return build_stored_report(spark, data_dir, "invalid_doc_errors")


def purge_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purge runs from the last 60 days, with their duration, skipped contacts and error."""
    return build_stored_report(spark, data_dir, "purge_logs")


def feedback_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all user feedback and crash reports into one table."""
    return build_stored_report(spark, data_dir, "feedback_docs")


def frequent_feedback_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that account for at least 1% of all feedback."""
    return feedback.frequent_feedback_messages(*inputs(spark, data_dir, "feedback"))


def feedback_issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feedback by issue and rank the groups by number of affected users."""
    return feedback.feedback_issue_groups(*inputs(spark, data_dir, "feedback"))


def form_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each form was opened and saved as a new entry in the last 60 days."""
    return build_stored_report(spark, data_dir, "form_completions")


def form_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact completion time percentiles for each partner's forms over the last 60 days."""
    return forms.form_completion_times(
        *inputs(spark, data_dir, "telemetry"), as_of(spark)
    )


def approx_form_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time, fleet-wide completion time percentiles for each form."""
    return forms.approx_form_completion_times(*inputs(spark, data_dir, "telemetry"))


def replication_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count syncs by status per partner and period for the last 60 days."""
    return build_stored_report(spark, data_dir, "replication_by_status")


def replication_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed syncs per partner and reason for the last 60 days."""
    return build_stored_report(spark, data_dir, "replication_failure_reasons")


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sync failure reasons across all active partners, most frequent first."""
    return replication.top_failure_reasons(
        *inputs(spark, data_dir, "replication_failure_reasons")
    )


def replication_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sync failure rates by the app version that each partner ran at the time."""
    telemetry, snapshots, urls = inputs(
        spark, data_dir, "telemetry", "snapshots", "urls"
    )
    return replication.replication_by_version(
        telemetry, releases.partner_versions(snapshots, urls)
    )


def initial_replications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device reports per partner for each of the last 61 days."""
    return build_stored_report(spark, data_dir, "initial_replications")


def outdated_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose latest device runs a browser below the minimum required version."""
    return build_stored_report(spark, data_dir, "outdated_browsers")


def low_disk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose device has reported 250 MB of free storage or less."""
    return build_stored_report(spark, data_dir, "low_disk_users")


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active users and devices, per partner and fleet-wide."""
    return devices.approx_active_devices(*inputs(spark, data_dir, "devices"))


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of user accounts connected by shared or reassigned devices."""
    return devices.shared_device_groups(*inputs(spark, data_dir, "devices"))


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of task, record, sync, worker and device metrics per active partner."""
    with Scratch(spark) as scratch:
        fleet = load_fleet(spark, data_dir).with_one_pass(
            REPORTS.values(), "docs", scratch
        )
        return materialize(
            scorecard.partner_scorecard(fleet.get, fleet.partners, fleet.as_of)
        )
