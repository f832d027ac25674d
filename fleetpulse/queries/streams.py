"""Streaming jobs that process all landed files into a new warehouse and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.queries.context import as_of, create_warehouse
from fleetpulse.streaming import streams


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed scrapes into an empty snapshots table."""
    warehouse = create_warehouse(spark, data_dir)
    streams.start_snapshots(warehouse, with_history=False).awaitTermination()
    snapshots = warehouse.table("snapshots").read()
    return snapshots.select("run_id", "url_id", "doctype", "created", "doc")


def stream_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the checkpoint table from a stream of sync readings."""
    warehouse = create_warehouse(spark, data_dir)
    streams.start_checkpoints(warehouse).awaitTermination()
    return (
        warehouse.table("checkpoints")
        .read()
        .select("partner_name", "created", "source", "seq")
    )


def stream_tasks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily task counts by state from a stream of documents."""
    warehouse = create_warehouse(spark, data_dir)
    streams.start_task_counts(warehouse, as_of(spark)).awaitTermination()
    return warehouse.table("task_counts").read()


def stream_instance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each instance's reachability, last success and version from a stream of snapshots."""
    warehouse = create_warehouse(spark, data_dir)
    streams.start_instance_status(warehouse).awaitTermination()
    return warehouse.table("instance_status").read()


def stream_last_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each worker's last sync from streams of submissions and documents."""
    warehouse = create_warehouse(spark, data_dir)
    streams.start_worker_syncs(warehouse).awaitTermination()
    return warehouse.table("worker_syncs").read()
