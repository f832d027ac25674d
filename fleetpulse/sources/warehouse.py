"""The warehouse: Parquet tables with atomic appends and replacements.

Each write goes to a new numbered folder, a *load*, and is committed by its `_SUCCESS` marker.
A failed write therefore has no effect, readers never see partial results, and no files are
overwritten. Each table supports one writer at a time.

    snapshots/load=000001-replace/doctype=monitoring/part-...
    snapshots/load=000002-append-20240131T120000/doctype=monitoring/part-...

A `merge2` load supersedes earlier loads from number 2 on; a `patch` supersedes specific days.
A run deletes only superseded loads that it wrote itself. Others are left to a retention policy.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetpulse.sources import files
from fleetpulse.sources.buckets import read_bucketed, write_bucketed
from fleetpulse.sources.schemas import SCHEMAS, TENANT_SCHEMAS
from fleetpulse.sources.tables import Sources, require_folder, empty_df

# Jobs that repeatedly append to a table compact it once it has more loads than this.
MAX_LOADS = 8
SMALL_LOAD_BYTES = 128 << 20

_RECORD_BUCKET_LAYOUT = (None, None, ("partner_name", "uuid"))

# Each table's declared schema, then its optional partition column, sort column and bucket key.
LAYOUTS = {
    "snapshots": (f"{SCHEMAS['snapshots']}, run_id bigint", "doctype", "created"),
    "checkpoints": (
        f"{SCHEMAS['checkpoints']}, observed_at timestamp",
        None,
        "created",
    ),
    "refresh_log": (SCHEMAS["refresh_log"], None),
    "task_extract": (
        "partner_name string, doc_id string, authored_at timestamp, day date, task string, "
        "state string, chw string",
        "day",
    ),
    "task_counts": (
        "partner_name string, day date, task string, ready bigint, draft bigint, "
        "cancelled bigint, completed bigint, failed bigint",
        None,
    ),
    "instance_status": (
        "url_id bigint, last_seen timestamp, status string, last_ok timestamp, n_errors bigint, "
        "app_version string",
        None,
    ),
    "worker_syncs": ("partner_name string, chw_id string, last_sync date", None),
    "submissions_extract": (
        "partner_name string, uuid string, chw string",
        *_RECORD_BUCKET_LAYOUT,
    ),
    "replications_extract": (
        "partner_name string, uuid string, synced_on date",
        *_RECORD_BUCKET_LAYOUT,
    ),
    "worker_task_days_summary": (None, None, "day"),
    "metric_days_summary": (None, None, "period_start"),
    **{name: (SCHEMAS[name], "partner") for name in TENANT_SCHEMAS},
    **{
        f"{name}_feeds": (
            f"{SCHEMAS[name]}, number bigint, overlap boolean, feed string",
            "feed",
        )
        for name in TENANT_SCHEMAS
    },
}

_SUCCESS_MARKER = "_SUCCESS"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_LOAD_DIR_PATTERN = re.compile(
    r"load=(\d+)-(replace|append|patch|merge\d+)(?:\.(\d+))?(?:-([\w.-]+))?"
)


@dataclass(frozen=True, order=True)
class _Load:
    number: int
    folder: str
    mode: str
    n_buckets: int
    label: str | None

    @property
    def marker(self) -> str:
        return f"{self.folder.rpartition('/')[2]}/{_SUCCESS_MARKER}"

    @property
    def since(self) -> int:
        """The load number from which this load supersedes all earlier loads (inclusive)."""
        if self.mode.startswith("merge"):
            return int(self.mode.removeprefix("merge"))
        return 0 if self.mode == "replace" else self.number


class StagedLoad:
    """A load written by the current run. Its `rows` are invisible to readers until published."""

    def __init__(
        self,
        folder: files.ManagedFolder,
        rows: DataFrame,
        observation: Observation | None,
    ):
        self.rows = rows
        self.folder = folder
        self._tally = observation
        self._published = False

    def publish(self) -> DataFrame:
        """Commit the load and return its rows."""
        self.folder.touch(_SUCCESS_MARKER)
        self._published = True
        return self.rows

    def discard_unless_published(self) -> None:
        """Delete the load if it has not been committed."""
        if not self._published:
            self.folder.remove()

    def count(self) -> int:
        """Return the row count, using the metric observed during the write when available."""
        metrics = self._tally.get if self._tally else {}
        return metrics["n_rows"] if metrics else self.rows.count()


@dataclass(frozen=True)
class StoredTable:
    """A table made up of its latest committed replacement and the loads committed since.

    A write may have a `label` identifying its run or batch. A restarted job calls `has(label)` to
    check whether that write was already committed. Each file is sorted by `order_by`, so filters
    on that column can skip row groups and pages without partitioning by it. With `bucket_by`, the
    bucket count is the number of shuffle partitions at the table's last replacement.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: str | None = None
    order_by: str | None = None
    bucket_by: Sequence[str] = ()
    own_loads: dict[str, StagedLoad] = field(
        default_factory=dict, compare=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._completed(reversed(self._loads())))

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        if label is None:
            return False
        return any(
            self._completed(load for load in self._loads() if load.label == label)
        )

    def last_label(self) -> str | None:
        """Return the label of the latest committed write. Compaction preserves it."""
        return next(
            (load.label for load in self._completed(reversed(self._loads()))), None
        )

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table, or only the rows written with `label` and not yet compacted."""
        live_loads = self._live()
        if label is not None:
            live_loads = [
                load
                for load in live_loads
                if load.label == label and "merge" not in load.mode
            ]
        return self._rows(live_loads)

    def read_since(self, label: str | None) -> DataFrame | None:
        """Read rows appended after `label`; return None if it was replaced or merged with them."""
        live_loads = self._live()
        indices = [
            index
            for index, load in enumerate(live_loads)
            if label and load.label == label
        ]
        if not indices:
            return None
        newer_loads = live_loads[indices[-1] + 1 :]
        return (
            self._rows(newer_loads)
            if newer_loads
            else self._rows(live_loads[-1:]).limit(0)
        )

    def count(self) -> int:
        """Return the row count, using write metrics if possible when this run wrote the only load."""
        live_loads = self._live()
        if len(live_loads) == 1 and live_loads[0].folder in self.own_loads:
            return self.own_loads[live_loads[0].folder].count()
        return self._rows(live_loads).count() if live_loads else 0

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append `rows` and return them as stored."""
        return self._write(rows, "append", label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table with `rows`, which may be derived from it, and return them as stored."""
        return self._write(rows, "replace", label)

    def patch(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Write `rows`, replacing all existing rows with a matching `order_by` value."""
        return self._write(rows, "patch", label)

    def stage(self, rows: DataFrame, label: str | None = None) -> StagedLoad:
        """Write a replacement that takes effect only once it is published."""
        return self._stage(rows, "replace", label)

    def compact(
        self,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        beyond_loads: int = 1,
    ) -> None:
        """Compact the newest loads, applying `merge`, if more than `beyond_loads` are live.

        Older loads are included while they are small or at most twice the size selected so far.
        This keeps both write amplification and the live load count logarithmic in the table size.
        """
        live_loads = self._live()
        if len(live_loads) <= beyond_loads:
            return
        selected_loads, total_bytes = [], 0
        for load in reversed(live_loads):
            load_bytes = files.size(self.spark, load.folder)
            if selected_loads and load_bytes > max(SMALL_LOAD_BYTES, 2 * total_bytes):
                break
            selected_loads, total_bytes = [
                load,
                *selected_loads,
            ], total_bytes + load_bytes
        if any(load.mode == "patch" for load in selected_loads):
            selected_loads = live_loads
        if len(selected_loads) > 1:
            rows = self._rows(selected_loads)
            rebalanced = rows.hint("rebalance", *filter(None, [self.partition_by]))
            self._write(
                merge(rows) if merge else rebalanced,
                f"merge{selected_loads[0].since}",
                live_loads[-1].label,
            )
            self.remove_own_obsolete()

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and abandoned loads, which a retention policy may delete."""
        live_loads = self._live()
        latest_number = live_loads[-1].number if live_loads else 0
        return [
            load.folder
            for load in self._loads()
            if load.number < latest_number and load not in live_loads
        ]

    def remove_own_obsolete(self) -> None:
        """Delete the obsolete loads written by the current run. Their rows must not be in use."""
        for folder in self.obsolete_folders():
            if folder in self.own_loads:
                self.own_loads.pop(folder).folder.remove()

    def _write(self, rows: DataFrame, mode: str, label: str | None) -> DataFrame:
        return self._stage(rows, mode, label).publish()

    def _stage(self, rows: DataFrame, mode: str, label: str | None) -> StagedLoad:
        load = self._next_load(mode, label)
        observation = None
        schema = self.schema or rows.schema.toDDL()
        if self.schema is not None:
            rows = rows.to(StructType.fromDDL(self.schema))
        if self.order_by is not None:
            rows = rows.sortWithinPartitions(
                *filter(None, (self.partition_by, self.order_by))
            )
        folder = files.ManagedFolder(self.spark, load.folder)
        if self.bucket_by:
            write_bucketed(
                rows,
                load.folder,
                self.bucket_by,
                load.n_buckets,
                **_NO_SUCCESS_MARKER_OPTIONS,
            )
        else:
            # Skip `observe` for partitioned writes: it would hide the sort order from the writer.
            if mode == "replace" and self.partition_by is None:
                observation = Observation()
                rows = rows.observe(observation, F.count("*").alias("n_rows"))
            rows.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
                load.folder, "append", self.partition_by
            )
        self.own_loads[load.folder] = StagedLoad(
            folder, self._scan([load], schema), observation
        )
        return self.own_loads[load.folder]

    def _next_load(self, mode: str, label: str | None) -> _Load:
        number = 1 + max((load.number for load in self._loads()), default=0)
        name = f"load={number:06d}-{mode}"
        if self.bucket_by:
            bucket_counts = (
                [] if mode == "replace" else [load.n_buckets for load in self._live()]
            )
            name += f".{max(bucket_counts, default=0) or self.spark.conf.get('spark.sql.shuffle.partitions')}"
        load = self._load(f"{name}-{label}" if label else name)
        if load is None:
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        return load

    def _rows(self, loads: Sequence[_Load]) -> DataFrame:
        if not loads:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been stored in {self.path}")
            return empty_df(self.spark, self.schema)
        rows = self._scan(loads, self.schema)
        patches = [load for load in loads if load.mode == "patch"]
        return (
            _drop_superseded_rows(rows, self._scan(patches, self.schema), self.order_by)
            if patches
            else rows
        )

    def _scan(self, loads: Sequence[_Load], schema: str | None) -> DataFrame:
        folders = [load.folder for load in loads]
        if all(load.n_buckets for load in loads):
            return read_bucketed(
                self.spark, folders, schema, self.bucket_by, loads[0].n_buckets
            )
        if self.partition_by is None:
            return self.spark.read.load(folders, "parquet", schema)
        return read_partitioned(
            self.spark, self.path, folders, schema, self.partition_by
        )

    def _load(self, name: str) -> _Load | None:
        match = _LOAD_DIR_PATTERN.fullmatch(name)
        if match is None:
            return None
        number, mode, n_buckets, label = match.groups()
        return _Load(
            int(number), f"{self.path}/{name}", mode, int(n_buckets or 0), label
        )

    def _loads(self) -> list[_Load]:
        """Return all loads, committed or not, oldest first, using a single directory listing."""
        paths = files.glob(self.spark, f"{self.path}/load=*")
        return sorted(
            filter(None, (self._load(path.rpartition("/")[2]) for path in paths))
        )

    def _completed(self, loads: Iterable[_Load]) -> Iterator[_Load]:
        """Yield committed loads lazily, because each marker check costs a storage request."""
        exists = files.exists_below(self.spark, self.path)
        return (load for load in loads if exists(load.marker))

    def _live(self) -> list[_Load]:
        exists = files.exists_below(self.spark, self.path)
        newest_first, superseded_from = [], math.inf
        for load in reversed(self._loads()):
            if load.number < superseded_from and exists(load.marker):
                newest_first.append(load)
                superseded_from = load.since
        return newest_first[::-1]


def _drop_superseded_rows(
    rows: DataFrame, patches: DataFrame, column: str
) -> DataFrame:
    """Drop the scanned `rows` whose `column` value appears in a later load in `patches`."""
    load_number = F.regexp_extract(
        "_metadata.file_path", r"/load=(\d+)-[^/]*/[^/]*$", 1
    ).cast("bigint")
    latest_patches = patches.groupBy(F.col(column).alias("_value")).agg(
        F.max(load_number).alias("_patch")
    )
    is_superseded = F.col(column).eqNullSafe(F.col("_value")) & (
        F.col("_load") < F.col("_patch")
    )
    return (
        rows.withColumn("_load", load_number)
        .join(latest_patches, is_superseded, "left_anti")
        .drop("_load")
    )


def read_partitioned(
    spark: SparkSession,
    base_path: str,
    folders: list[str],
    schema: str,
    partition_by: str,
) -> DataFrame:
    """Read partitioned `folders` under `base_path`, restoring the declared column order."""
    declared_schema = StructType.fromDDL(schema)
    rows = spark.read.schema(schema).option("basePath", base_path).parquet(*folders)
    if declared_schema[partition_by].dataType == StringType():
        # Partition paths encode '' and null alike, and our string partition columns are never null.
        rows = rows.withColumn(partition_by, F.coalesce(partition_by, F.lit("")))
    return rows.select(*declared_schema.names)


class Warehouse:
    """The folder that jobs write to, together with the source folder that they read from.

    Tenant tables are read from the source folder or, if `consolidated` is set, from the copies
    written by the last consolidation. This is opt-in because copies do not refresh automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str,
        consolidated: bool = False,
    ):
        self.spark = spark
        self.consolidated = consolidated
        self.sources = Sources(spark, source_dir)
        self.root = require_folder(spark, warehouse_dir, "warehouse")
        self._own_loads: dict[str, StagedLoad] = {}

    def table(self, name: str) -> StoredTable:
        """Return the stored table `name`, which may not exist yet."""
        layout = LAYOUTS.get(name, ())
        return StoredTable(
            self.spark, f"{self.root}/{name}", *layout, own_loads=self._own_loads
        )

    def table_names(self) -> list[str]:
        """List the tables with at least one committed write."""
        markers = files.glob(self.spark, f"{self.root}/*/load=*/_SUCCESS")
        return sorted({path.split("/")[-3] for path in markers})

    def read(self, name: str) -> DataFrame:
        """Read a table. Tenant tables follow `consolidated`; others prefer the warehouse copy."""
        table = self.table(name)
        if name in TENANT_SCHEMAS and not self.consolidated:
            return self.sources.read(name)
        if name in TENANT_SCHEMAS and not table.exists():
            raise FileNotFoundError(
                f"{name} has not been consolidated into {self.root}"
            )
        return table.read() if table.exists() else self.sources.read(name)

    def reading_copies(self) -> "Warehouse":
        """Return a `Warehouse` on the same folders that reads the consolidated tenant tables."""
        return Warehouse(self.spark, self.sources.root, self.root, consolidated=True)

    def history(self, name: str) -> StoredTable:
        """Return a table that jobs append to, seeded on first use from the source table, if any."""
        table = self.table(name)
        if not table.exists() and self.sources.has(name):
            table.replace(self.sources.read(name))
        return table
