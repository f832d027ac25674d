"""Tests for stored tables, scratch directories and tenant stores."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetpulse.plans.consolidate import consolidate_tenant_tables
from fleetpulse.sources import files
from fleetpulse.sources.files import ManagedFolder
from fleetpulse.sources.schemas import TENANT_SCHEMAS
from fleetpulse.sources.scratch import Scratch, shared_folder
from fleetpulse.sources.tenants import ConnectorStores, FolderStores
from fleetpulse.sources.warehouse import StoredTable, Warehouse
from tests.support import make_df, append_to_table, collect_sorted_rows, make_warehouse

SCHEMA = "k string, v int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, partition_by="k")


def test_append_adds_rows_and_replace_overwrites_them(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.append(make_df(spark, SCHEMA, [("a", 1)]))
    table.append(make_df(spark, SCHEMA, [("a", 2)]), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.read("second")) == [("a", 2)]
    assert table.has("second") and not table.has("third") and not table.has(None)

    table.replace(table.read().filter("v = 2"))
    assert collect_sorted_rows(table.read()) == [("a", 2)]
    table.replace(make_df(spark, SCHEMA, []))
    assert table.read().isEmpty() and table.read().columns == ["k", "v"]
    assert len(table.obsolete_folders()) == 3


def test_partition_values_round_trip_through_directory_names(spark, table):
    rows = [("", 1), ("007", 2), ("a b/c=d%20*[x]", 3), ("é", 4)]
    assert collect_sorted_rows(table.replace(make_df(spark, SCHEMA, rows))) == rows


def test_incomplete_write_leaves_table_unchanged(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("v", F.raise_error("lost").cast("int")))
    uncommitted_writer = make_df(spark, SCHEMA, [("b", 2)]).write.partitionBy("k")
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/load=000007-append-crashed")

    assert collect_sorted_rows(table.read()) == [("a", 1)] and not table.has("crashed")
    table.append(make_df(spark, SCHEMA, [("b", 2)]), "crashed")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_compaction_skips_large_load_and_retains_previous_run_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetpulse.sources.warehouse.SMALL_LOAD_BYTES", 0)
    previous_run_table, table = (
        StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    previous_run_table.replace(spark.range(50_000), "base")
    previous_run_table.append(spark.range(1), "a")
    table.append(spark.range(2), "b")
    assert table.read_since("a").count() == 2
    table.compact()
    expected_loads = ["000001-replace-base", "000002-append-a", "000004-merge2-b"]
    assert sorted(folder.name[5:] for folder in tmp_path.iterdir()) == expected_loads
    assert table.obsolete_folders() == [f"{tmp_path}/load={expected_loads[1]}"]
    assert (table.count(), table.last_label()) == (50_003, "b")
    assert table.read_since("base").count() == 3 and table.read_since("b").isEmpty()
    assert table.read_since("a") is None


def test_staged_load_is_hidden_until_published_and_counted_without_scan(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(0))
    staged_load = table.stage(spark.range(5))
    assert (table.count(), staged_load.count()) == (0, 5)
    staged_load.publish()
    for file in tmp_path.rglob("*.parquet"):
        file.unlink()
    assert table.count() == 5


def test_skips_success_marker_checks_for_replaced_loads(spark, table, monkeypatch):
    for load_number in range(1, 200):
        folder = Path(table.path, f"load={load_number:06d}-replace-run{load_number}")
        folder.mkdir(parents=True)
        (folder / "_SUCCESS").touch()
    table.append(make_df(spark, SCHEMA, [("a", 1)]))
    checked_loads = []

    def exists_spy(marker):
        checked_loads.append(int(marker[5:11]))
        return Path(table.path, marker).exists()

    monkeypatch.setattr(files, "exists_below", lambda *_: exists_spy)
    assert (
        table.exists()
        and table.has("run7")
        and collect_sorted_rows(table.read()) == [("a", 1)]
    )
    assert checked_loads == [200, 7, 200, 199]


def test_snapshots_are_sorted_by_time_with_statistics_for_data_skipping(
    spark, tmp_path
):
    unsorted_df = spark.range(2000, numPartitions=1).selectExpr(
        "id",
        "1 AS url_id",
        "if(id % 2 = 0, 'monitoring', 'error') AS doctype",
        "timestamp_seconds(id * 7919 % 2003) AS created",
        "'{}' AS doc",
    )
    snapshots = make_warehouse(spark, tmp_path, tmp_path).table("snapshots")
    snapshots.append(unsorted_df)
    part_files = [
        pq.ParquetFile(path) for path in Path(snapshots.path).rglob("*.parquet")
    ]
    assert len(part_files) == 2
    for part_file in part_files:
        timestamps = part_file.read()["created"].to_pylist()
        column = part_file.metadata.row_group(0).column(
            part_file.schema.names.index("created")
        )
        assert (
            timestamps == sorted(timestamps) and column.statistics.max == timestamps[-1]
        )


def test_append_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError):
        table.append(make_df(spark, SCHEMA, []), "../elsewhere")


def test_warehouse_rejects_blank_or_nonexistent_paths(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "")
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "typo"), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path), str(tmp_path / "typo"))


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_subdirectory(spark):
    with Scratch(spark) as scratch:
        folder = Path(scratch.location)
        assert folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert scratch.store(spark.range(3)).count() == 3
    assert not folder.exists() and folder.parent.exists()


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_consolidation_reads_only_active_partners_and_is_idempotent(spark, tmp_path):
    special_name = "b c/[d]"
    statuses = {
        "a": "Active",
        special_name: "Active",
        "new": "Active",
        "gone": "Paused",
    }
    append_to_table(
        tmp_path,
        "partners",
        [(name, None, 1, status) for name, status in statuses.items()],
    )
    docs = [("a", None), ("a", None), ("a", "{}"), (special_name, "{}")]
    make_df(spark, "docs", docs).write.parquet(
        str(tmp_path / "stores/docs"), partitionBy="partner"
    )
    # Write a deliberately corrupt file so that reading the inactive partner's store would fail.
    (tmp_path / "stores/docs/partner=gone").mkdir()
    (tmp_path / "stores/docs/partner=gone/part.parquet").write_text("not Parquet")

    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    for _ in range(2):
        counts_df = consolidate_tenant_tables(
            warehouse, FolderStores(str(tmp_path / "stores"))
        )
        assert collect_sorted_rows(warehouse.reading_copies().read("docs")) == docs
    append_to_table(tmp_path, "docs", [("a", "landed later")])
    assert collect_sorted_rows(warehouse.read("docs")) == [("a", "landed later")]
    counts = collect_sorted_rows(
        counts_df, "table_name", "partner_name", "n_rows", "n_distinct_rows"
    )
    assert len(counts) == 3 * len(TENANT_SCHEMAS)
    assert [row for row in counts if row[2]] == [
        ("docs", "a", 3, 2),
        ("docs", special_name, 1, 1),
    ]


def test_connector_stores_read_one_source_per_partner(spark, tmp_path):
    for partner in ("a", "b"):
        (tmp_path / f"{partner}-submissions.json").write_text(
            '{"uuid": "r", "extra": 1}'
        )
    stores = ConnectorStores(
        "json", {"path": f"{tmp_path}/{{partner_name}}-{{table}}.json"}
    )
    partners = [Row(partner_name=name, port=1) for name in ("a", "b")]
    submissions_df = stores.read(spark, "submissions", partners)
    assert collect_sorted_rows(submissions_df) == [("a", "r", None), ("b", "r", None)]


def test_reader_options_interpolate_jdbc_url_but_not_credentials():
    # The password is a dummy test value.
    stores = ConnectorStores(
        "jdbc",
        {
            "url": "jdbc:postgresql://db.example:{port}/{partner_name}",
            "dbtable": "{table}",
        },
        {"password": "{not-a-field}"},
        {"docs": {"dbtable": "raw_documents"}},
    )
    assert stores.reader_options("docs", Row(partner_name="a", port=5433)) == {
        "url": "jdbc:postgresql://db.example:5433/a",
        "dbtable": "raw_documents",
        "password": "{not-a-field}",
    }
    assert "not-a-field" not in repr(stores)


def test_jdbc_partition_options_can_be_overridden_per_partner_and_table():
    defaults = {
        "partitionColumn": "id",
        "lowerBound": "0",
        "upperBound": "1000",
        "numPartitions": "2",
    }
    overrides = {"upperBound": "9000000", "numPartitions": "64"}
    stores = ConnectorStores(
        "jdbc", {}, {}, {"docs": defaults}, {"large": {"docs": overrides}}
    )
    assert stores.reader_options("docs", Row(partner_name="small")) == defaults
    assert (
        stores.reader_options("docs", Row(partner_name="large")) == defaults | overrides
    )
    assert stores.reader_options("devices", Row(partner_name="large")) == {}
