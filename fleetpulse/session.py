"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # All reports use UTC day and month boundaries.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; by default the document is rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses tenfold and is costly to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Let identical stages, such as scans of many partner stores, reuse the same compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}

# By default, a table with many directories is listed with one task per directory, however small.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

DEFAULT_SETTINGS = {
    "spark.app.name": "fleetpulse",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation slows building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Parquet has no statistics for the default INT96 type, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, plus any preferred settings not already set."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    listing_conf = {
        _LISTING_PARALLELISM_SETTING: spark.conf.get("spark.sql.shuffle.partitions")
    }
    for key, value in (PREFERRED_SETTINGS | listing_conf).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a configured session. The master and sizing come from spark-submit or `settings`."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return configure(SparkSession.builder.config(map=options).getOrCreate())


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
