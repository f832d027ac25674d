"""Data quality checks and row counts for stored job outputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.integrity import duplicate_keys
from fleetpulse.plans.reports import REPORTS
from fleetpulse.sources.tables import single_row_df


def report_key_violations(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each report. `rule` holds the report name."""
    checks = [
        duplicate_keys(name, df, REPORTS[name].key)
        for name, df in reports.items()
        if REPORTS[name].key
    ]
    return reduce(DataFrame.union, checks)


def row_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame | int], name_column: str
) -> DataFrame:
    """Return each table's row count as `n_rows`. Integer values are used as precomputed counts."""
    known_counts = {name: n if isinstance(n, int) else 0 for name, n in tables.items()}
    pairs = F.arrays_zip(F.lit(list(known_counts)), F.lit(list(known_counts.values())))
    count_dfs = [single_row_df(spark).select(F.inline(pairs).alias(name_column, "n"))]
    for name, table in tables.items():
        if isinstance(table, DataFrame):
            count_dfs.append(table.select(F.lit(name), F.lit(1)))
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy(name_column)
        .agg(F.sum("n").alias("n_rows"))
    )
