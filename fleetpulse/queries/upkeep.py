"""Queries on warehouse health: report freshness and key integrity."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import integrity, refresh_log
from fleetpulse.plans import audit, refresh
from fleetpulse.queries.context import as_of, inputs, create_warehouse
from fleetpulse.sources.documents import FEEDBACK, LOGINS, extract
from fleetpulse.sources.tables import Sources


def refresh_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's last refresh time and its age in days."""
    return refresh_log.refresh_staleness(
        *inputs(spark, data_dir, "refresh_log"), as_of(spark)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, null and orphan keys in the input tables, including for inactive partners."""
    read = Sources(spark, data_dir).read

    def read_tenant_table(name: str) -> DataFrame:
        return read(name).withColumnRenamed("partner", "partner_name")

    return integrity.key_violations(
        feedback=extract(read_tenant_table("users_meta"), FEEDBACK),
        logins=extract(read_tenant_table("docs"), LOGINS),
        snapshots=read("snapshots"),
        progress=read_tenant_table("progress"),
        checkpoints=read("checkpoints"),
        urls=read("urls"),
        partners=read("partners"),
    )


def report_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reports and return duplicate keys that would cause double counting."""
    reports = refresh.refresh_reports(create_warehouse(spark, data_dir), as_of(spark))
    return audit.report_key_violations(reports)
