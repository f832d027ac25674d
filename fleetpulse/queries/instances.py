"""Queries on the snapshot history: instance health, versions and configuration."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import (
    adoption,
    availability,
    checkpoints,
    messaging,
    releases,
    trends,
)
from fleetpulse.queries.context import as_of, inputs, build_stored_report


def core_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's app version from its latest monitoring snapshot."""
    return releases.core_version(*inputs(spark, data_dir, "snapshots", "urls"))


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily replication lag between each instance database and its warehouse copy."""
    return checkpoints.sync_backlog(
        *inputs(spark, data_dir, "checkpoints", "snapshots", "urls")
    )


def sentinel_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's background-processing backlog at its first reading of each day."""
    return build_stored_report(spark, data_dir, "sentinel_backlog")


def messaging_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily SMS counters, users over the replication limit and doc growth per partner."""
    return build_stored_report(spark, data_dir, "messaging_daily")


def replication_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users over the replication limit per snapshot."""
    return build_stored_report(spark, data_dir, "replication_limit")


def datasource_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fresh, late and long-overdue dashboard data sources per snapshot."""
    return build_stored_report(spark, data_dir, "datasource_freshness")


def gateway_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's daily SMS gateway status and last delivery time."""
    return messaging.gateway_health(
        *inputs(spark, data_dir, "message_readings", "urls")
    )


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed scrapes into outages with start, recovery and initial cause."""
    return availability.scrape_outages(*inputs(spark, data_dir, "snapshots"))


def version_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instances on each major version and the number on the latest release."""
    return releases.version_distribution(*inputs(spark, data_dir, "snapshots", "urls"))


def version_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app upgrades detected in the current month."""
    return releases.version_upgrades(
        *inputs(spark, data_dir, "snapshots", "urls"), as_of(spark)
    )


def declarative_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instances that currently use declarative configuration."""
    return adoption.declarative_instances(*inputs(spark, data_dir, "snapshots", "urls"))


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current adoption of outbound push and of each transition across instances."""
    return adoption.feature_adoption(*inputs(spark, data_dir, "snapshots", "urls"))


def permission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current fleet-wide user counts per permission."""
    return adoption.permission_totals(*inputs(spark, data_dir, "snapshots"))


def monthly_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide settings deployments and form changes per month."""
    return adoption.monthly_deployments(*inputs(spark, data_dir, "snapshots"))


def config_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's configuration changes between consecutive analysis snapshots."""
    return adoption.config_change_log(*inputs(spark, data_dir, "snapshots"))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily time series of the tracked monitoring metrics, with their deltas."""
    return trends.metric_history(*inputs(spark, data_dir, "snapshots"))


def doc_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's daily document growth and its projected size in 30 days."""
    return trends.doc_growth_forecast(
        *inputs(spark, data_dir, "snapshots"), as_of(spark)
    )
