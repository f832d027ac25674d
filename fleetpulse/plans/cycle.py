"""Run one scheduled pipeline cycle, from landed responses and sync readings to published gauges."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetpulse.functions.dates import format_timestamp_label
from fleetpulse.plans.audit import row_counts
from fleetpulse.plans.capture import capture_sync_checkpoints
from fleetpulse.plans.consolidate import consolidate_tenant_tables
from fleetpulse.plans.guard import refresh_with_validation
from fleetpulse.plans.ingest import ingest_scrape_runs
from fleetpulse.plans.pickup import ingest_feeds, pick_up
from fleetpulse.plans.publish import (
    SAMPLES_TABLE,
    GatewayReport,
    publish_gauges,
    supplied_gateway,
)
from fleetpulse.plans.pull import UnreadableSourcesError, pull_databases
from fleetpulse.plans.refresh import refresh_reports
from fleetpulse.plans.reports import REPORTS
from fleetpulse.plans.summaries import store_or_extend, refresh_summary_inputs
from fleetpulse.plans.views import live_views
from fleetpulse.session import run_concurrently
from fleetpulse.sources.databases import Databases
from fleetpulse.sources.schemas import TENANT_SCHEMAS
from fleetpulse.sources.tenants import FolderStores, TenantStores
from fleetpulse.sources.warehouse import Warehouse


def run_cycle(
    warehouse: Warehouse,
    as_of: datetime,
    gateway: GatewayReport = supplied_gateway,
    stores: TenantStores | None = None,
    guarded: bool = False,
) -> DataFrame:
    """Run the ingest, capture, refresh and publish stages, and return each output's row count.

    Every cycle reloads tenant data from `stores`, or from the source folder by default. Folder
    stores and incremental database sources load only new data; other stores are copied in full.
    If `guarded` is set, a report with duplicate keys keeps its previous version.

    A failure aborts the remaining stages, except that `UnreadableSourcesError` is deferred until
    the cycle completes for the other databases. All writes are labelled with `as_of`, so rerunning
    the same cycle skips completed work.
    """
    label = format_timestamp_label(as_of)
    if not warehouse.table("snapshots").has(label):
        ingest_scrape_runs(warehouse, label)
    extracts, deferred_error = {}, None
    if isinstance(stores, FolderStores):
        extracts = pick_up(warehouse, stores, TENANT_SCHEMAS)
    elif isinstance(stores, Databases):
        try:
            pull_databases(warehouse, stores, as_of)
        except UnreadableSourcesError as error:
            deferred_error = error
        extracts = ingest_feeds(warehouse, TENANT_SCHEMAS)
    elif stores is not None:
        consolidate_tenant_tables(warehouse, stores, label)
        warehouse = warehouse.reading_copies()
    if not warehouse.table("checkpoints").has(label):
        capture_sync_checkpoints(warehouse, label, extracts.get("progress"))

    precomputed = refresh_summary_inputs(warehouse, extracts, as_of) if extracts else {}
    if guarded:
        refresh_with_validation(warehouse, as_of, label=label, ready=precomputed)
    else:
        writer = store_or_extend if extracts else None
        refresh_reports(warehouse, as_of, label=label, ready=precomputed, store=writer)
    if not warehouse.table(SAMPLES_TABLE).has(label):
        publish_gauges(warehouse, as_of, label, gateway)
    if deferred_error:
        raise deferred_error
    return count_output_rows(warehouse, as_of)


def count_output_rows(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Count the rows of every dashboard dataset. Reports and samples reuse write-time counts."""
    table_names = {name: report.table for name, report in REPORTS.items()}
    table_names[SAMPLES_TABLE] = SAMPLES_TABLE
    count_fns = [warehouse.table(table).count for table in table_names.values()]
    outputs = {
        **{
            name: warehouse.table(name).read()
            for name in ("snapshots", "checkpoints", "refresh_log")
        },
        **dict(zip(table_names, run_concurrently(warehouse.spark, count_fns))),
        **live_views(warehouse, as_of),
    }
    return row_counts(warehouse.spark, outputs, "output_name")
