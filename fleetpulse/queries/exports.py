"""Individual metric exports, each returned as a table with one column per label and gauge."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.dates import EXPORT_DAYS, lookback_start
from fleetpulse.operators import exports, snapshots
from fleetpulse.operators.gauges import Export
from fleetpulse.queries.context import as_of, load_fleet, inputs, build_stored_report


def export_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export failed sync counts by reason, per instance."""
    return _build_export_table(spark, data_dir, exports.FAILURE_REASONS)


def export_replication_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each partner's all-time peak of users over the replication limit, per instance."""
    return _build_export_table(spark, data_dir, exports.REPLICATION_LIMIT)


def export_replication_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sync counts by period and status, per instance."""
    return _build_export_table(spark, data_dir, exports.REPLICATION_STATUS)


def export_replication_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export positive document growth for the last 90 days, per instance."""
    fleet = load_fleet(spark, data_dir)
    start = lookback_start(fleet.as_of, EXPORT_DAYS)
    recent_snapshots = snapshots.since(fleet.get("snapshots"), "monitoring", start)
    report = fleet.using({"snapshots": recent_snapshots}).get(
        exports.REPLICATION_ACTIVITY.report
    )
    return exports.REPLICATION_ACTIVITY.table(report, fleet.get("urls"), fleet.as_of)


def export_initial_replications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily device report counts per instance, omitting days with no reports."""
    return _build_export_table(spark, data_dir, exports.INITIAL_REPLICATIONS)


def export_gateway_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last 90 days of the supplied SMS gateway report, per instance."""
    return _build_export_table(spark, data_dir, exports.GATEWAY_HEALTH)


def export_low_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export free storage for users whose devices are low on disk space, per instance."""
    return _build_export_table(spark, data_dir, exports.LOW_DISK)


def export_outdated_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export browser versions for users below the minimum required version, per instance."""
    return _build_export_table(spark, data_dir, exports.OUTDATED_BROWSERS)


def export_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily counts of each feedback message for the last 90 days, per instance."""
    return _build_export_table(spark, data_dir, exports.FEEDBACK)


def export_lapsed_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the number of days since each lapsed worker's last sync, per instance."""
    lapsed_df = build_stored_report(spark, data_dir, "lapsed_workers")
    return exports.LAPSED_WORKERS.table(
        lapsed_df, *inputs(spark, data_dir, "urls"), as_of(spark)
    )


def export_invalid_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily counts of records with validation errors, per instance."""
    return _build_export_table(spark, data_dir, exports.INVALID_DOCS)


def export_invalid_doc_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily validation error counts by error code, per instance."""
    return _build_export_table(spark, data_dir, exports.INVALID_DOC_ERRORS)


def export_tasks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily task counts by state, per instance."""
    return _build_export_table(spark, data_dir, exports.TASKS_BY_STATE)


def export_tasks_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export task totals by worker and title, per instance."""
    return _build_export_table(spark, data_dir, exports.TASKS_BY_USER)


def export_form_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export open and save counts for each form, per instance."""
    return _build_export_table(spark, data_dir, exports.FORM_COMPLETIONS)


def export_recent_purges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the duration and age of each partner's five latest purge rows, per instance."""
    return _build_export_table(spark, data_dir, exports.RECENT_PURGES)


def _build_export_table(
    spark: SparkSession, data_dir: str, export: Export
) -> DataFrame:
    return export.table(*inputs(spark, data_dir, export.report, "urls"), as_of(spark))
