"""Batch and streaming readers for the input tables in the source folder."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import configure
from fleetpulse.sources import files
from fleetpulse.sources.schemas import SCHEMAS

# In order of preference. JSON means JSON Lines, the easiest format for a scraper to write.
FORMATS = ("parquet", "orc", "json")

# The default `maxFileAge` skips files over a week older than the newest one seen, which
# would drop late-arriving files that keep their original modification time.
STREAM_OPTIONS = {"mode": "FAILFAST", "maxFileAge": "36500d"}


class Sources:
    """A read-only folder with one `<table>.<format>` file or folder per input table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = require_folder(spark, root, "source")

    def has(self, name: str) -> bool:
        """Return whether the table `name` exists."""
        return self._find(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the table `name` with its declared schema. Raise if the table is missing."""
        format_ = self._require(name)
        reader = (
            self.spark.read.format(format_)
            .schema(SCHEMAS[name])
            .option("mode", "FAILFAST")
        )
        return reader.load(f"{self.root}/{name}.{format_}")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table `name` as a file stream."""
        format_ = self._require(name)
        options = dict(STREAM_OPTIONS)
        if files_per_batch is not None:
            options["maxFilesPerTrigger"] = str(files_per_batch)
        entry = f"{name}.{format_}"
        if not files.is_folder(self.spark, f"{self.root}/{entry}"):
            # A file stream requires a folder or a glob, so wrap a single file name in a glob.
            entry = "{" + entry + "}"
        return self.spark.readStream.load(
            f"{self.root}/{entry}", format_, SCHEMAS[name], **options
        )

    def delivered(
        self, name: str, last_manifest: int, max_manifests: int
    ) -> tuple[int, DataFrame]:
        """Read the next manifests of `name`; return the last number and the listed files' rows.

        Manifests are looked up by sequence number to avoid a directory listing.
        """
        manifest_dir = f"{self.root}/{name}.manifests"
        candidates = (
            f"{number}.txt"
            for number in range(last_manifest + 1, last_manifest + 1 + max_manifests)
        )
        manifests = list(
            takewhile(files.exists_below(self.spark, manifest_dir), candidates)
        )
        lines = self.spark.read.text(
            [f"{manifest_dir}/{manifest}" for manifest in manifests]
        ).collect()
        data_paths = sorted(
            {f"{self.root}/{line.value}" for line in lines if line.value}
        )
        df = empty_df(self.spark, SCHEMAS[name])
        if data_paths:
            df = self.spark.read.load(
                data_paths, self._require(name), SCHEMAS[name], mode="FAILFAST"
            )
        return last_manifest + len(manifests), df

    def _find(self, name: str) -> str | None:
        for format_ in FORMATS:
            if files.exists(self.spark, f"{self.root}/{name}.{format_}"):
                return format_
        return None

    def _require(self, name: str) -> str:
        format_ = self._find(name)
        if format_ is None:
            raise FileNotFoundError(f"missing input: no table {name} in {self.root}")
        return format_


def require_folder(spark: SparkSession, location: str, role: str) -> str:
    """Validate a user-supplied folder path, so that a typo is not mistaken for empty data."""
    if not location:
        raise ValueError(f"no {role} location given")
    if not files.is_folder(spark, str(location)):
        raise FileNotFoundError(f"the {role} folder does not exist: {location}")
    return str(location).rstrip("/")


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    return (
        single_row_df(spark)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
