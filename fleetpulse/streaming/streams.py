"""The five streaming queries. Each is named after the warehouse table that it maintains."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.algorithms.ordering import get_first_per_key
from fleetpulse.functions.dates import lookback_start
from fleetpulse.operators.availability import instance_status
from fleetpulse.operators.checkpoints import (
    CHECKPOINT_KEY,
    READING_ORDER,
    parse_checkpoints,
)
from fleetpulse.operators.tasks import tasks_by_state
from fleetpulse.operators.workers import RECORD_KEY, WORKER_KEY, record_authors
from fleetpulse.plans.ingest import append_snapshots
from fleetpulse.sources.documents import REPLICATIONS, TASKS, extract
from fleetpulse.sources.registry import filter_active_partner_rows, require_instances
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.warehouse import Warehouse
from fleetpulse.streaming.runner import Pace, start, make_upsert_writer


def start_snapshots(
    warehouse: Warehouse, pace: Pace = Pace(), with_history: bool = True
) -> StreamingQuery:
    """Ingest scrapes as they arrive. All responses from one scrape must be in the same file.

    If `with_history` is true, a new table is initialized with a copy of the source's snapshots.
    """
    responses = warehouse.sources.stream("responses", pace.files_per_batch)
    urls = require_instances(warehouse.read("urls"))
    table = (
        warehouse.history("snapshots") if with_history else warehouse.table("snapshots")
    )
    return start(
        responses,
        warehouse,
        "snapshots",
        lambda batch: append_snapshots(table, batch, urls),
        pace,
    )


def start_checkpoints(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Maintain each day's earliest sync position, with no cutoff for late-arriving readings.

    Imported checkpoints have a null `observed_at`. Nulls sort first, so they are never replaced.
    Each micro-batch rewrites only the affected days and leaves all other files untouched.
    """
    table = warehouse.history("checkpoints")

    def merge_batch(readings: DataFrame) -> None:
        with Scratch(warehouse.spark) as scratch:
            earliest = scratch.store(
                get_first_per_key(readings, CHECKPOINT_KEY, READING_ORDER)
            )
            date_range = earliest.agg(F.min("created"), F.max("created")).first()
            in_range = table.read().filter(F.col("created").between(*date_range))
            affected = in_range.join(
                earliest.select("created").distinct(), "created", "left_semi"
            )
            table.patch(
                get_first_per_key(
                    affected.unionByName(earliest), CHECKPOINT_KEY, READING_ORDER
                )
            )

    readings = parse_checkpoints(_read_tenant_stream(warehouse, "progress", pace))
    return start(readings, warehouse, "checkpoints", merge_batch, pace)


def start_task_counts(
    warehouse: Warehouse, as_of: datetime, pace: Pace = Pace()
) -> StreamingQuery:
    """Count tasks by state since `lookback_start(as_of)`, with one state store row per output row."""
    tasks = extract(
        _read_tenant_stream(warehouse, "docs", pace), TASKS, lookback_start(as_of)
    )
    upsert = make_upsert_writer(
        warehouse.table("task_counts"), ["partner_name", "day", "task"]
    )
    return start(tasks_by_state(tasks, as_of), warehouse, "task_counts", upsert, pace)


def start_instance_status(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Upsert each instance's current status, with one state store row per instance."""
    status = instance_status(
        warehouse.sources.stream("snapshots", pace.files_per_batch)
    )
    upsert = make_upsert_writer(warehouse.table("instance_status"), ["url_id"])
    return start(status, warehouse, "instance_status", upsert, pace)


def start_worker_syncs(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Maintain each worker's last sync date from submissions and replication records.

    Either input can arrive arbitrarily late, and a stream-stream join would multiply duplicates.
    Both are therefore unioned into one aggregation with one state store row per record, holding
    its authors and latest sync date. Each micro-batch reads and emits only the affected records.
    A worker's last sync date can only increase, so replaying a batch is idempotent.
    """
    table = warehouse.table("worker_syncs")

    def merge_batch(records: DataFrame) -> None:
        matched = records.dropna().withColumn("chw_id", F.explode("authors"))
        merged = table.read().unionByName(matched.select(*WORKER_KEY, "last_sync"))
        table.replace(
            merged.groupBy(*WORKER_KEY).agg(F.max("last_sync").alias("last_sync"))
        )

    authors = record_authors(_read_tenant_stream(warehouse, "submissions", pace))
    replications = extract(
        _read_tenant_stream(warehouse, "docs", pace), REPLICATIONS
    ).dropna()
    records = (
        authors.unionByName(replications, allowMissingColumns=True)
        .groupBy(*RECORD_KEY)
        .agg(
            F.collect_set("chw_id").alias("authors"),
            F.max("synced_on").alias("last_sync"),
        )
    )
    return start(
        records, warehouse, "worker_syncs", merge_batch, pace, large_state=True
    )


def _read_tenant_stream(warehouse: Warehouse, table_name: str, pace: Pace) -> DataFrame:
    stream_df = warehouse.sources.stream(table_name, pace.files_per_batch)
    return filter_active_partner_rows(stream_df, warehouse.read("partners"))
