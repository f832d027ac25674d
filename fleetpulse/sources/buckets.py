"""Parquet directories bucketed by join key to avoid a shuffle.

Spark stores bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table to write it or plan its scan. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.files import qualify_path


def write_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], n_buckets: int, **options: str
) -> None:
    """Write one file per bucket into an empty directory, each sorted by `keys`."""
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(rows.sparkSession) as name:
        writer.saveAsTable(
            name, "parquet", path=qualify_path(rows.sparkSession, path), **options
        )


def read_bucketed(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read sibling directories in one scan. All must be bucketed with `keys` and `n_buckets`."""
    parents, _, dir_names = zip(*[path.rpartition("/") for path in paths])
    path_glob = f"{qualify_path(spark, parents[0])}/{{{','.join(dir_names)}}}"
    columns = ", ".join(keys)
    location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({columns}) "
            f"SORTED BY ({columns}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"fleetpulse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
