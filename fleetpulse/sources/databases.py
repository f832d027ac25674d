"""Incremental reads from partner databases with monotonically increasing row IDs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.sources.schemas import TENANT_SCHEMAS
from fleetpulse.sources.tenants import ConnectorStores


class RowRange(NamedTuple):
    """An inclusive range of row IDs in a partner's table, open-ended if `last` is None."""

    partner: Row
    first: int
    last: int | None = None


@dataclass(frozen=True)
class Databases(ConnectorStores):
    """A source whose tables each have a positive, monotonically increasing ID in `number_column`.

    Rows must become visible in ID order, and an updated row must get a new ID. Over JDBC, a range
    is read with one partition per `rows_per_task` IDs, capped at `max_connections` partitions.
    File sources can be used in place of a database and are partitioned by Spark.
    """

    number_column: str = "row_id"
    rows_per_task: int = 200_000
    max_connections: int = 32

    def occupied(
        self, spark: SparkSession, table: str, row_ranges: Sequence[RowRange]
    ) -> list[RowRange]:
        """Narrow each open-ended range to its min and max row ID, dropping empty ranges."""
        id_dfs = [
            self._load(spark, row_range, "", self.probe_options(table, row_range))
            for row_range in row_ranges
        ]
        bounds_df = (
            _union_all(id_dfs).groupBy("partner").agg(F.min("number"), F.max("number"))
        )
        partners = {
            row_range.partner.partner_name: row_range.partner
            for row_range in row_ranges
        }
        return [
            RowRange(partners[name], first, last)
            for name, first, last in bounds_df.collect()
        ]

    def fetch(
        self,
        spark: SparkSession,
        table: str,
        row_ranges: Sequence[RowRange],
        condition: str,
    ) -> DataFrame:
        """Read the rows in `row_ranges`, adding `partner` and `number` columns.

        `condition` is pushed down to PostgreSQL sources only. Other sources rely on Spark's
        predicate pushdown of the caller's own filter.
        """
        schema = TENANT_SCHEMAS[table]
        dfs = [
            self._load(
                spark,
                row_range,
                f", {schema}",
                self.fetch_options(table, row_range, condition),
            )
            for row_range in row_ranges
        ]
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
        return _union_all(dfs).select("partner", *columns, "number")

    def probe_options(self, table: str, row_range: RowRange) -> dict[str, str]:
        """Return reader options to find a range's min and max ID, an index lookup in a database."""
        options = self.reader_options(table, row_range.partner)
        id_col = self.number_column
        if self.format != "jdbc":
            return options
        suffix = (
            f"AS {id_col} FROM {options['dbtable']} WHERE {self._within(row_range)}"
        )
        subquery = f"(SELECT min({id_col}) {suffix} UNION ALL SELECT max({id_col}) {suffix}) ends"
        return options | {"dbtable": subquery}

    def fetch_options(
        self, table: str, row_range: RowRange, condition: str
    ) -> dict[str, str]:
        """Return reader options for a closed range, using its bounds for JDBC partitioning."""
        options = self.reader_options(table, row_range.partner)
        id_col = self.number_column
        if self.format != "jdbc":
            return options
        columns = [column.split()[0] for column in TENANT_SCHEMAS[table].split(",")]
        predicate = self._within(row_range)
        if options["url"].startswith("jdbc:postgresql:"):
            # Cast jsonb to text so that it supports the substring filters Spark pushes down.
            columns = [
                "CAST(doc AS text) AS doc" if name == "doc" else name
                for name in columns
            ]
            predicate += f" AND ({condition})"
        query = f"SELECT {id_col}, {', '.join(columns)} FROM {options['dbtable']} WHERE {predicate}"
        n_partitions = math.ceil(
            (row_range.last - row_range.first + 1) / self.rows_per_task
        )
        return options | {
            "dbtable": f"({query}) wanted",
            "partitionColumn": id_col,
            "lowerBound": str(row_range.first),
            "upperBound": str(row_range.last + 1),
            "numPartitions": str(min(n_partitions, self.max_connections)),
        }

    def _within(self, row_range: RowRange) -> str:
        if row_range.last is None:
            return f"{self.number_column} >= {row_range.first}"
        return f"{self.number_column} BETWEEN {row_range.first} AND {row_range.last}"

    def _load(
        self,
        spark: SparkSession,
        row_range: RowRange,
        schema_suffix: str,
        options: dict,
    ) -> DataFrame:
        # JDBC sources get their schema from the database.
        schema = (
            None
            if self.format == "jdbc"
            else f"{self.number_column} bigint{schema_suffix}"
        )
        df = spark.read.load(
            format=self.format, schema=schema, **{"mode": "FAILFAST", **options}
        )
        row_id = F.col(self.number_column).cast("bigint")
        metadata_columns = {
            "partner": F.lit(row_range.partner.partner_name),
            "number": row_id,
        }
        return df.filter(self._within(row_range)).withColumns(metadata_columns)


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
