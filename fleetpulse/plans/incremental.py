"""Incremental refresh: reads and parses only newly landed files in the partners' stores.

New rows are parsed and appended to the extracts (see `pickup`), then reduced to partial aggregates
(see `summaries`). Reports are built from those aggregates, so the cost of a run depends on the size
of the new data and the aggregates.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.plans.pickup import pick_up
from fleetpulse.plans.refresh import refresh_reports
from fleetpulse.plans.reports import TENANT_REPORTS
from fleetpulse.plans.summaries import store_or_extend, refresh_summary_inputs
from fleetpulse.sources.documents import FAULTY_DOCS, TASKS
from fleetpulse.sources.registry import active_partners
from fleetpulse.sources.tenants import FolderStores
from fleetpulse.sources.warehouse import Warehouse

REPORTED_TABLES = ("docs", "users_meta", "telemetry", "devices", "submissions")

# Each output has at most one of these columns. Its sum is a control total for reconciling a run.
CONTROL_COLUMNS = (
    "n_errors",
    "days_since_last_sync",
    "invalid_doc_count",
    "count",
    "duration_minutes",
    "completed",
    "load_count",
    "count_initial_replications",
    "replication_success_count",
    "chrome_version",
    "free_storage_mb",
)


def refresh_incrementally(
    warehouse: Warehouse, stores: FolderStores, as_of: datetime
) -> DataFrame:
    """Ingest new files, update the tenant reports and return control totals for the outputs.

    The result has one row per output and active partner, with `n_rows` and the `total` of the
    control column. Both are 0 if there are no rows.
    """
    inputs = refresh_summary_inputs(
        warehouse, pick_up(warehouse, stores, REPORTED_TABLES), as_of
    )
    outputs = {
        "build_task_extract": inputs[TASKS.name],
        "build_error_extract": inputs[FAULTY_DOCS.name],
        **refresh_reports(
            warehouse, as_of, TENANT_REPORTS, ready=inputs, store=store_or_extend
        ),
    }
    output_name = F.explode(F.lit(list(outputs))).alias("output_name")
    expected_df = active_partners(warehouse.read("partners")).select(
        output_name, "partner_name"
    )
    control_df = reduce(
        DataFrame.union,
        [_select_control_columns(name, df) for name, df in outputs.items()],
    )
    totals_df = control_df.groupBy(expected_df.columns).agg(
        F.count("*").alias("n_rows"), F.try_sum("figure").alias("total")
    )
    return expected_df.join(totals_df, expected_df.columns, "left").fillna(0)


def _select_control_columns(name: str, df: DataFrame) -> DataFrame:
    value = next(
        (F.col(column) for column in df.columns if column in CONTROL_COLUMNS), F.lit(0)
    )
    columns = (
        F.lit(name).alias("output_name"),
        "partner_name",
        value.cast("long").alias("figure"),
    )
    return df.select(*columns)
