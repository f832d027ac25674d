"""Intermediate tables written to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="fleetpulse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


class Scratch:
    """A new scratch folder in shared storage, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(
            spark, f"{shared_folder(spark)}/fleetpulse-{uuid.uuid4().hex}"
        )
        self.location = self._folder.location

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` to Parquet and read it back, to avoid recomputation and truncate lineage."""
        path = f"{self.location}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in a scratch folder that is retained so the caller can keep reading it."""
    return Scratch(df.sparkSession).store(df)
