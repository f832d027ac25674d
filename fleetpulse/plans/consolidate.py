"""Consolidation job: combine the active partners' tenant stores into six fleet-wide tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import run_concurrently
from fleetpulse.sources.registry import active_partners
from fleetpulse.sources.schemas import TENANT_SCHEMAS
from fleetpulse.sources.tenants import TenantStores, store_addresses
from fleetpulse.sources.warehouse import Warehouse


def consolidate_tenant_tables(
    warehouse: Warehouse, stores: TenantStores, label: str | None = None
) -> DataFrame:
    """Overwrite the tenant tables, partitioned by partner, and return their row counts.

    Jobs read these copies through `Warehouse.reading_copies`. The copy needs no shuffle, because
    every input split already belongs to a single partner. A rerun with the same `label` copies
    only the tables that are still missing. See `count_tenant_rows` for the returned counts.
    """
    partners = warehouse.read("partners")
    addresses = store_addresses(partners)

    def copy_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        if table.has(label):
            return table.read()
        return table.replace(stores.read(warehouse.spark, name, addresses), label)

    tables = run_concurrently(
        warehouse.spark, [partial(copy_table, name) for name in TENANT_SCHEMAS]
    )
    return count_tenant_rows(
        dict(zip(TENANT_SCHEMAS, tables)), active_partners(partners)
    )


def count_tenant_rows(
    tables: Mapping[str, DataFrame], partners: DataFrame
) -> DataFrame:
    """Count total and distinct rows per table and partner. Both are 0 for partners with no rows."""
    counts = reduce(
        DataFrame.union, [_count_table_rows(name, df) for name, df in tables.items()]
    )
    expected = partners.select(
        F.explode(F.lit(list(tables))).alias("table_name"),
        "partner_name",
        "partner_short_name",
    )
    return expected.join(counts, ["table_name", "partner_name"], "left").fillna(0)


def count_distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `n_distinct_rows` grouped by `keys`. Nulls compare as equal."""
    if "doc" in df.columns:
        # Compare documents by SHA-256 digest to avoid shuffling their contents.
        df = df.withColumn("doc", F.unhex(F.sha2("doc", 256)))
    occurrences = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return occurrences.groupBy(*keys).agg(
        F.sum("copies").alias("n_rows"), F.count("*").alias("n_distinct_rows")
    )


def _count_table_rows(name: str, df: DataFrame) -> DataFrame:
    counts = count_distinct_rows(df, ["partner"]).withColumnRenamed(
        "partner", "partner_name"
    )
    return counts.withColumn("table_name", F.lit(name))
