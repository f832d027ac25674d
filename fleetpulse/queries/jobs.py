"""Batch job entry points. Each runs once against a new warehouse."""

from datetime import date
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.dates import to_utc_date, subtract_days
from fleetpulse.plans import (
    audit,
    capture,
    cycle,
    declared,
    extracts,
    guard,
    ingest,
    publish,
    refresh,
    upkeep,
)
from fleetpulse.plans.publish import GatewayReport, supplied_gateway
from fleetpulse.plans.reports import REPORTS
from fleetpulse.queries.context import DEFAULT_FIRST_DAY, as_of, create_warehouse
from fleetpulse.sources.warehouse import Warehouse

EXAMPLE_EXPORTS = files(__package__) / "example_exports.toml"


def ingest_scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed responses and return the snapshots added to the stored history."""
    new_snapshots = ingest.ingest_scrape_runs(create_warehouse(spark, data_dir))
    return new_snapshots.select("run_id", "url_id", "doctype", "created", "id", "doc")


def capture_sync_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each day's first sync position to the checkpoint table and return the table."""
    return capture.capture_sync_checkpoints(create_warehouse(spark, data_dir))


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 18 dashboard reports and return each one's new log entry and row count."""
    warehouse = create_warehouse(spark, data_dir)
    label = "full-refresh"
    refresh.refresh_reports(warehouse, as_of(spark), label=label)
    counts = {
        report.table: warehouse.table(report.table).count()
        for report in REPORTS.values()
    }
    log_df = warehouse.table("refresh_log").read(label).drop("elapsed_us")
    return log_df.join(audit.row_counts(spark, counts, "view_name"), "view_name")


def guarded_report_refresh(
    spark: SparkSession, data_dir: str, days_back: int = 7
) -> DataFrame:
    """Refresh `days_back`-day-old reports, reject any with duplicate keys and return outcomes."""
    warehouse = create_warehouse(spark, data_dir)
    refresh.refresh_reports(warehouse, subtract_days(as_of(spark), days_back))
    return guard.refresh_with_validation(warehouse, as_of(spark))


def export_gauge_samples(
    spark: SparkSession, data_dir: str, gateway: GatewayReport = supplied_gateway
) -> DataFrame:
    """Refresh the exported reports and publish all gauges as labelled samples."""
    warehouse = _build_refreshed_warehouse(
        spark, data_dir, "last_sync", *publish.EXPORTED_REPORTS
    )
    return publish.publish_gauges(warehouse, as_of(spark), gateway=gateway)


def metric_exposition(
    spark: SparkSession, data_dir: str, gateway: GatewayReport = supplied_gateway
) -> DataFrame:
    """Return all gauges in the text exposition format read by metrics collectors."""
    warehouse = _build_refreshed_warehouse(
        spark, data_dir, "last_sync", *publish.EXPORTED_REPORTS
    )
    return publish.publish_series(warehouse, as_of(spark), gateway)


def publish_declared_exports(
    spark: SparkSession, data_dir: str, declarations: Path = EXAMPLE_EXPORTS
) -> DataFrame:
    """Refresh the reports referenced in `declarations` and publish its exports as samples."""
    text = declarations.read_text(encoding="utf-8")
    warehouse = _build_refreshed_warehouse(
        spark, data_dir, *[name for name in REPORTS if name in text.lower()]
    )
    return declared.publish_declared(warehouse, declarations, as_of(spark)).samples


def monitoring_cycle(
    spark: SparkSession, data_dir: str, gateway: GatewayReport = supplied_gateway
) -> DataFrame:
    """Run a full monitoring cycle and return the row count of each of its 25 outputs."""
    return cycle.run_cycle(create_warehouse(spark, data_dir), as_of(spark), gateway)


def build_task_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all task documents to a typed table that can be read by day."""
    return extracts.build_task_extract(create_warehouse(spark, data_dir))


def build_error_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents with errors to a typed table."""
    return extracts.build_error_extract(create_warehouse(spark, data_dir)).drop(
        "error_codes"
    )


def quarantine_tenant_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine documents that are malformed or lack a valid ID or date, recording the reason."""
    return upkeep.quarantine_documents(create_warehouse(spark, data_dir))


def reconcile_submitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each submitted form across its three sources and report its sync latency."""
    return upkeep.reconcile_records(create_warehouse(spark, data_dir))


def profile_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of every field and JSON type in each partner's documents."""
    return upkeep.profile_fields(create_warehouse(spark, data_dir))


def compact_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact snapshots into versions, each with its validity interval."""
    return upkeep.compact_history(create_warehouse(spark, data_dir))


def backfill_worker_engagement(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Backfill daily counts of active, lapsed, lost, new and returning workers per partner."""
    warehouse = create_warehouse(spark, data_dir)
    return upkeep.backfill_engagement(warehouse, first_day, to_utc_date(as_of(spark)))


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, *reports: str
) -> Warehouse:
    warehouse = create_warehouse(spark, data_dir)
    refresh.refresh_reports(warehouse, as_of(spark), reports)
    return warehouse
