"""Incrementally maintained partial aggregates that avoid rescanning the extracts' full history.

A *summary* holds the daily counts or the latest row per key of one extract. Each run aggregates
only the extract's new rows and appends the result. Reports merge these partial aggregates and apply
their lookback window. A summary's label records the last extract load it processed. If the extract
is rebuilt, the summary is rebuilt too.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import format_timestamp_label
from fleetpulse.operators import devices, records, tasks, workers
from fleetpulse.operators.feedback import feedback_docs
from fleetpulse.plans.extracts import extract_table
from fleetpulse.plans.refresh import store_report
from fleetpulse.plans.reports import REPORTS, Fleet
from fleetpulse.session import run_concurrently
from fleetpulse.sources.registry import filter_active_partner_rows
from fleetpulse.sources.tenants import store_addresses
from fleetpulse.sources.warehouse import MAX_LOADS, Warehouse

Transform = Callable[[DataFrame], DataFrame]


def summed(parts: DataFrame) -> DataFrame:
    """Merge partial counts by summing the bigint columns, grouped by all other columns."""
    count_cols = [name for name, dtype in parts.dtypes if dtype == "bigint"]
    group_cols = [name for name in parts.columns if name not in count_cols]
    return parts.groupBy(group_cols).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


@dataclass(frozen=True)
class Summary:
    """An incremental aggregation over the `source` extract.

    `reduce` computes a partial aggregate from extract rows, and `merge` combines partial aggregates.
    """

    source: str
    reduce: Transform
    merge: Transform = summed


SUMMARIES = {
    "task_days": Summary("tasks", tasks.state_counts),
    "worker_task_days": Summary("tasks", partial(tasks.worker_counts, per=["day"])),
    "invalid_days": Summary("faulty_docs", records.invalid_counts),
    "error_days": Summary("faulty_docs", records.error_counts),
    "metric_days": Summary("telemetry", lambda df: summed(df.drop("sum"))),
    "device_days": Summary("devices", devices.report_counts),
    "latest_devices": Summary(
        "devices", devices.latest_devices, devices.latest_devices
    ),
    "low_readings": Summary(
        "devices", devices.latest_low_readings, devices.latest_low_readings
    ),
}


def refresh_summary_inputs(
    warehouse: Warehouse, extracts: dict[str, DataFrame], as_of: datetime
) -> dict[str, DataFrame]:
    """Update the summaries and return the precomputed inputs for the tenant reports.

    Among the `extracts`, only logins, purges and unversioned uploads still need a full scan.
    """
    partners_df = warehouse.read("partners")
    jobs = {name: partial(_follow, warehouse, name) for name in SUMMARIES}
    jobs["latest_syncs"] = partial(_follow_syncs, warehouse)
    results = zip(jobs, run_concurrently(warehouse.spark, jobs.values()))
    summaries = {
        name: filter_active_partner_rows(df, partners_df) for name, df in results
    }
    worker_counts_df = summed(
        tasks.recent(summaries["worker_task_days"], as_of).drop("day")
    )
    syncs_df = workers.latest_per_worker(summaries["latest_syncs"])
    uploads_df = extracts["unversioned_uploads"]
    return {
        **extracts,
        "telemetry": summaries["metric_days"],
        "tasks_by_state": summed(tasks.recent(summaries["task_days"], as_of)),
        "tasks_by_user": tasks.with_percentages(worker_counts_df),
        "invalid_docs": summed(records.recent(summaries["invalid_days"], as_of)),
        "invalid_doc_errors": summed(records.recent(summaries["error_days"], as_of)),
        "initial_replications": devices.sum_daily_counts(
            summaries["device_days"], partners_df, as_of
        ),
        "outdated_browsers": devices.outdated_browsers(
            summaries["latest_devices"], uploads_df
        ),
        "low_disk_users": devices.low_disk_users(summaries["low_readings"]),
        "last_sync": workers.with_logins(syncs_df, extracts["logins"], as_of),
    }


def store_or_extend(warehouse: Warehouse, fleet: Fleet, name: str) -> DataFrame:
    """Like `store_report`, but append only new rows to the feedback report, which has no lookback.

    That report is fully rewritten if its extract was rebuilt or the set of active partners changed.
    """
    if name != feedback_docs.__name__:
        return store_report(warehouse, fleet, name)
    target = warehouse.table(REPORTS[name].table)
    source = extract_table(warehouse, "feedback")
    active_partners = sorted(
        row.partner_name for row in store_addresses(fleet.partners)
    )
    partners_hash = sha256(repr(active_partners).encode()).hexdigest()[:12]
    new_df = source.read_since(
        (target.last_label() or "").partition(f"_{partners_hash}_")[2]
    )
    df = feedback_docs(
        filter_active_partner_rows(
            source.read() if new_df is None else new_df, fleet.partners
        )
    )
    write = target.replace if new_df is None else target.append
    write(
        df.hint("rebalance"),
        f"{format_timestamp_label(fleet.as_of)}_{partners_hash}_{source.last_label()}",
    )
    target.compact(beyond_loads=MAX_LOADS)
    return target.read()


def _follow(warehouse: Warehouse, name: str) -> DataFrame:
    summary = SUMMARIES[name]
    target = warehouse.table(f"{name}_summary")
    source = extract_table(warehouse, summary.source)
    target_label = target.last_label()
    source_label = source.last_label()
    if target_label != source_label:
        new_df = source.read_since(target_label)
        if new_df is None:
            target.replace(summary.reduce(source.read()), source_label)
        else:
            target.append(summary.reduce(new_df), source_label)
        target.compact(summary.merge, MAX_LOADS)
    return target.read()


def _follow_syncs(warehouse: Warehouse) -> DataFrame:
    """Update the latest-syncs summary by incrementally joining submissions to replications.

    A submission and its replication can arrive in either order and arbitrarily far apart, so each
    side's new rows are joined to all rows of the other. Both tables are bucketed by the join key,
    so the join scans them but never shuffles them.
    """
    target = warehouse.table("latest_syncs_summary")
    sources = [
        extract_table(warehouse, name) for name in ("submissions", "replications")
    ]
    target_label = target.last_label() or "_"
    source_label = "_".join(source.last_label() for source in sources)
    if target_label != source_label:
        submissions_df, syncs_df = (source.read() for source in sources)
        new_submissions_df, new_syncs_df = (
            source.read_since(label)
            for source, label in zip(sources, target_label.split("_"))
        )
        if new_submissions_df is None or new_syncs_df is None:
            target.replace(
                workers.latest_syncs_bucketed(submissions_df, syncs_df), source_label
            )
        else:
            matched_df = workers.latest_syncs_bucketed(new_submissions_df, syncs_df)
            target.append(
                matched_df.union(
                    workers.latest_syncs_bucketed(submissions_df, new_syncs_df)
                ),
                source_label,
            )
        target.compact(workers.latest_per_worker, MAX_LOADS)
    return target.read()
