"""The two registries: partners (tenants) and urls (monitored instances).

Registry joins use no broadcast hint. Spark broadcasts a registry that fits within
`spark.sql.autoBroadcastJoinThreshold`, and otherwise uses a shuffle join with skew handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyRegistryError(ValueError):
    """Raised when no instance is registered, which suggests a wrong path, not an idle fleet."""


def require_instances(urls: DataFrame) -> DataFrame:
    """Return `urls`, raising `EmptyRegistryError` if it is empty."""
    if urls.isEmpty():
        raise EmptyRegistryError("the instance registry is empty")
    return urls


def instances(urls: DataFrame) -> DataFrame:
    """Return all registered instances as `url_id, url, partner_name`."""
    return urls.select(F.col("id").alias("url_id"), "url", "partner_name")


def enabled_instances(urls: DataFrame) -> DataFrame:
    """Return the instances enabled for scraping, with their access settings."""
    return urls.filter("enabled").select(
        F.col("id").alias("url_id"), "url", "access_level", "dashboard_client_id"
    )


def active_partners(partners: DataFrame) -> DataFrame:
    """Return the partners whose status is exactly `Active`."""
    return partners.filter(F.col("status") == "Active").drop("status")


def filter_active_partner_rows(tenant_df: DataFrame, partners: DataFrame) -> DataFrame:
    """Filter a tenant table to active partners and rename `partner` to `partner_name`."""
    renamed_df = tenant_df.withColumnRenamed("partner", "partner_name")
    return renamed_df.join(active_partners(partners), "partner_name", "left_semi")


def with_short_name(report: DataFrame, partners: DataFrame) -> DataFrame:
    """Add `partner_short_name` after `partner_name`. Intended for already aggregated rows."""
    other_columns = [name for name in report.columns if name != "partner_name"]
    return report.join(partners, "partner_name").select(
        "partner_name", "partner_short_name", *other_columns
    )
