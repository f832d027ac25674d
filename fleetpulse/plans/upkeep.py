"""Maintenance jobs that run outside the regular cycle: audits, compaction and backfill."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.engagement import worker_engagement
from fleetpulse.operators.ledger import record_ledger
from fleetpulse.operators.profiling import field_profile
from fleetpulse.operators.quarantine import quarantined_documents
from fleetpulse.operators.versioning import snapshot_versions
from fleetpulse.operators.workers import record_authors, sync_days
from fleetpulse.sources.documents import (
    INFOS,
    LOGINS,
    RECORDS,
    REPLICATIONS,
    extract_single_pass,
)
from fleetpulse.sources.registry import filter_active_partner_rows
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.warehouse import Warehouse


def quarantine_documents(warehouse: Warehouse) -> DataFrame:
    """Rebuild the quarantine table of documents that reports skip. Tenant tables are unchanged."""
    invalid_df = quarantined_documents(
        _read_active_rows(warehouse, "docs"), _read_active_rows(warehouse, "users_meta")
    )
    return warehouse.table("quarantine").replace(invalid_df)


def reconcile_records(warehouse: Warehouse) -> DataFrame:
    """Rebuild the reconciliation ledger of submitted forms in a single pass over the documents."""
    with Scratch(warehouse.spark) as scratch:
        doc_types = [RECORDS, INFOS, LOGINS]
        records, infos, logins = extract_single_pass(
            _read_active_rows(warehouse, "docs"), doc_types, scratch
        ).values()
        ledger = record_ledger(
            records, infos, _read_active_rows(warehouse, "submissions"), logins
        )
        return warehouse.table("record_ledger").replace(ledger)


def profile_fields(warehouse: Warehouse) -> DataFrame:
    """Rebuild the field profile of tenant documents and snapshots."""
    tenant_dfs = [_read_active_rows(warehouse, name) for name in ("docs", "users_meta")]
    profile = field_profile(
        *tenant_dfs, warehouse.read("snapshots"), warehouse.read("urls")
    )
    return warehouse.table("field_profile").replace(profile)


def compact_history(warehouse: Warehouse) -> DataFrame:
    """Rebuild the snapshot versions table. The snapshots table is unchanged."""
    with Scratch(warehouse.spark) as scratch:
        versions = snapshot_versions(warehouse.read("snapshots"), scratch)
        return warehouse.table("snapshot_versions").replace(versions)


def backfill_engagement(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite an inclusive date range of worker engagement history and return its rows."""
    table = warehouse.table("worker_engagement")
    in_range = F.col("day").between(start_date, end_date)
    with Scratch(warehouse.spark) as scratch:
        parsed = extract_single_pass(
            _read_active_rows(warehouse, "docs"), [REPLICATIONS, LOGINS], scratch
        )
        sync_days_df = sync_days(
            record_authors(_read_active_rows(warehouse, "submissions")),
            parsed[REPLICATIONS.name],
        )
        partners = warehouse.read("partners")
        df = worker_engagement(
            sync_days_df, parsed[LOGINS.name], partners, start_date, end_date
        )
        if table.exists():
            df = df.unionByName(table.read().filter(~in_range))
        return table.replace(df).filter(in_range)


def _read_active_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    return filter_active_partner_rows(
        warehouse.read(table_name), warehouse.read("partners")
    )
