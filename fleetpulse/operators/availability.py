"""Instance availability based on scrape results: current status and outage history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.json import parse_json
from fleetpulse.operators.snapshots import Timeline, drop_undated


def instance_status(snapshots: DataFrame) -> DataFrame:
    """Return one status row per instance. Uses a single aggregation, so it supports streaming."""
    is_error = F.col("doctype") == "error"
    is_monitoring = F.col("doctype") == "monitoring"
    scrape_result = F.struct(
        "created", "id", F.when(is_error, F.col("doc")).alias("error_doc")
    )
    summary = (
        drop_undated(snapshots)
        .groupBy("url_id")
        .agg(
            F.max(scrape_result).alias("newest"),
            F.max(F.when(~is_error, F.col("created"))).alias("last_ok"),
            F.count_if(is_error).alias("n_errors"),
            F.max(F.when(is_monitoring, F.struct("created", "id", "doc"))).alias(
                "monitored"
            ),
        )
    )
    error_doc = F.col("newest.error_doc")
    monitoring_doc = parse_json(
        F.col("monitored.doc"), "struct<version: struct<app: string>>"
    )
    return summary.select(
        "url_id",
        F.col("newest.created").alias("last_seen"),
        F.when(error_doc.isNull(), "ok")
        .otherwise(_parse_error_status(error_doc))
        .alias("status"),
        "last_ok",
        "n_errors",
        monitoring_doc["version"]["app"].alias("app_version"),
    )


def scrape_outages(snapshots: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive failed scrapes of an instance.

    Failures are grouped into outages by their recovery, i.e. the next successful snapshot.
    """
    is_error = F.col("doctype") == "error"
    scrapes = drop_undated(snapshots).select(
        "url_id",
        "created",
        "id",
        F.when(~is_error, F.struct("created", "id")).alias("success"),
        F.when(is_error, _parse_error_status(F.col("doc"))).alias("status"),
    )
    failures = (
        Timeline(scrapes)
        .with_least_later(scrapes, "success")
        .filter(F.col("success").isNull())
    )
    outages = failures.groupBy("url_id", F.col("later").alias("recovery")).agg(
        F.min(F.struct("created", "id", "status")).alias("first"),
        F.max("created").alias("last_error_at"),
        F.count("*").alias("n_errors"),
    )
    return outages.select(
        F.col("first.id").alias("first_snapshot_id"),
        "url_id",
        F.col("first.created").alias("started_at"),
        "last_error_at",
        F.col("recovery.created").alias("recovered_at"),
        "n_errors",
        F.col("first.status").alias("first_status"),
    )


def _parse_error_status(error_doc: Column) -> Column:
    return parse_json(error_doc, "struct<status: string>")["status"]
