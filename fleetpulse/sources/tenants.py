"""Readers that combine a table from multiple partner stores into a single DataFrame."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources import files
from fleetpulse.sources.registry import active_partners
from fleetpulse.sources.schemas import SCHEMAS, TENANT_SCHEMAS
from fleetpulse.sources.tables import STREAM_OPTIONS, require_folder, empty_df
from fleetpulse.sources.warehouse import read_partitioned

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def store_addresses(partners: DataFrame) -> list[Row]:
    """Collect the name and port used to locate each active partner's store."""
    return active_partners(partners).select("partner_name", "port").collect()


class TenantStores(Protocol):
    """Interface for reading tenant tables from per-partner stores."""

    def read(
        self, spark: SparkSession, table: str, partners: Sequence[Row]
    ) -> DataFrame:
        """Read `table` from the stores of the given partners, adding a `partner` column."""


@dataclass(frozen=True)
class FolderStores:
    """Parquet exports under `<root>/<table>/partner=<name>/`; a missing one is treated as empty.

    Partitions are read in one scan, so the query plan does not grow with the number of partners.
    """

    root: str

    def read(
        self, spark: SparkSession, table: str, partners: Sequence[Row]
    ) -> DataFrame:
        base_path, partitions = self._folders(spark, table, partners)
        if not partitions:
            return empty_df(spark, SCHEMAS[table])
        folders = [f"{base_path}/{name}" for name in partitions]
        return read_partitioned(spark, base_path, folders, SCHEMAS[table], "partner")

    def stream(
        self, spark: SparkSession, table: str, partners: Sequence[Row]
    ) -> DataFrame | None:
        """Return the same data as `read` as a file stream, or None if no partition exists yet."""
        base_path, partitions = self._folders(spark, table, partners)
        if not partitions:
            return None
        glob_alternatives = ",".join(
            re.sub(r"[,}]", r"\\\g<0>", name) for name in partitions
        )
        schema = f"{TENANT_SCHEMAS[table]}, partner string"
        reader = spark.readStream.schema(schema).options(
            basePath=base_path, **STREAM_OPTIONS
        )
        df = reader.parquet(f"{base_path}/{{{glob_alternatives}}}")
        return df.fillna({"partner": ""}).select("partner", *df.drop("partner").columns)

    def _folders(
        self, spark: SparkSession, table: str, partners: Sequence[Row]
    ) -> tuple[str, list[str]]:
        base_path = f"{require_folder(spark, self.root, 'tenant store')}/{table}"
        requested = {
            f"partner={row.partner_name or _HIVE_DEFAULT_PARTITION}" for row in partners
        }
        existing = [
            path.rpartition("/")[2]
            for path in files.glob(spark, f"{base_path}/partner=*")
        ]
        return base_path, [name for name in existing if unquote(name) in requested]


@dataclass(frozen=True)
class ConnectorStores:
    """Stores accessed through a Spark data source, typically one JDBC database per partner.

    `address` holds reader option templates with `{partner_name}`, `{port}` and `{table}`
    placeholders. `options`, such as credentials, are passed unchanged. `table_options` extends or
    overrides both per table, e.g. with its remote name or a partition column for parallel reads.
    `partner_options` does the same per partner and table, e.g. to size the partition bounds.
    """

    format: str
    address: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    partner_options: Mapping[str, Mapping[str, Mapping[str, str]]] = field(
        default_factory=dict
    )

    def reader_options(self, table: str, partner: Row) -> dict[str, str]:
        """Return the merged reader options for one partner's table."""
        values = {**partner.asDict(), "table": table}
        address = {
            key: template.format(**values) for key, template in self.address.items()
        }
        partner_overrides = self.partner_options.get(partner.partner_name, {}).get(
            table, {}
        )
        return {
            **address,
            **self.options,
            **self.table_options.get(table, {}),
            **partner_overrides,
        }

    def read(
        self, spark: SparkSession, table: str, partners: Sequence[Row]
    ) -> DataFrame:
        empty = empty_df(spark, SCHEMAS[table])
        cast_columns = [
            F.col(column.name).cast(column.dataType) for column in empty.schema
        ]
        # JDBC sources supply their own schema, which is then cast to the declared types.
        schema = None if self.format == "jdbc" else TENANT_SCHEMAS[table]
        partner_dfs = [
            spark.read.load(
                format=self.format, schema=schema, **self.reader_options(table, row)
            )
            .withColumn("partner", F.lit(row.partner_name))
            .select(*cast_columns)
            for row in partners
        ]
        return reduce(DataFrame.union, partner_dfs, empty)
