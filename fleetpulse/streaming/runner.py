"""Helpers for starting streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.algorithms.joins import upsert
from fleetpulse.session import overridden
from fleetpulse.sources.warehouse import StoredTable, Warehouse

# RocksDB state store with changelog checkpointing, which saves only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default a query processes all available files, then stops.

    With an `interval` such as "5 minutes" it keeps running. `files_per_batch` limits batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame], object],
    trigger_config: Pace,
    large_state: bool = False,
) -> StreamingQuery:
    """Start an update-mode query that calls `write_batch` per batch, checkpointing under `name`.

    With `large_state`, state is kept in RocksDB on the executors' disks instead of in memory.
    """
    return start_with_batch_id(
        stream_df,
        warehouse,
        name,
        lambda batch_df, _: write_batch(batch_df),
        trigger_config,
        large_state,
    )


def start_with_batch_id(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    trigger_config: Pace = Pace(),
    large_state: bool = False,
) -> StreamingQuery:
    """Like `start`, but also pass `write_batch` the batch id, which is stable across replays."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A query copies the session config on start, so no other may start while it is overridden.
    with _QUERY_START_LOCK, overridden(
        warehouse.spark, LARGE_STATE_SETTINGS if large_state else {}
    ):
        return writer.start()


def make_upsert_writer(
    table: StoredTable, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a writer that upserts each micro-batch into `table` on `keys`."""
    return lambda batch_df: table.replace(upsert(table.read(), batch_df, keys))
