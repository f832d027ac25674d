"""Tests for incremental ingestion, rebuilds and compaction of extracts, in any order and with failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetpulse.plans import extracts
from fleetpulse.plans.pickup import compact_extracts, pick_up
from fleetpulse.queries.statements import statement
from fleetpulse.sources.tenants import FolderStores
from fleetpulse.sources.warehouse import MAX_LOADS, StagedLoad
from tests.support import (
    append_to_tenant_stores,
    final_plan,
    make_df,
    append_to_table,
    to_epoch_millis,
    collect_sorted_rows,
    run_sql,
    make_warehouse,
)


class IngestionHarness:
    """Test harness that writes the same documents to one partner's store and the warehouse source folder."""

    def __init__(self, spark, folder: Path):
        append_to_table(folder, "partners", [("p", None, 1, "Active")])
        self.spark, self.folder = spark, folder
        self.stores = FolderStores(str(folder / "stores"))
        self.warehouse = make_warehouse(spark, folder, folder)

    def add(self, *doc_ids):
        """Append task documents that also contain an error, so each belongs in both extracts."""
        fields = {
            "type": "task",
            "authoredOn": to_epoch_millis("2024-01-30"),
            "errors": [{}],
        }
        rows = [("p", {"_id": doc_id, **fields}) for doc_id in doc_ids]
        append_to_table(self.folder, "docs", rows)
        append_to_tenant_stores(
            make_df(self.spark, "docs", rows), self.folder / "stores", "docs"
        )

    def pick_up(self, rebuild=False):
        pick_up(self.warehouse, self.stores, ["docs"], rebuild)
        return self.ids()

    def ids(self) -> list[str]:
        extract_dfs = extracts.read_stored_extracts(self.warehouse).values()
        return [
            "".join(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))
            for df in extract_dfs
        ]

    def spoil_landed_files(self):
        """Deliberately corrupt the test store's Parquet files so that rereading them fails."""
        for file in self.folder.glob("stores/**/*.parquet"):
            file.write_text("not Parquet")


@pytest.fixture
def landing(spark, tmp_path):
    return IngestionHarness(spark, tmp_path)


def test_rebuild_includes_all_landed_files_and_compaction_preserves_rows(landing):
    landing.add("a")
    assert landing.pick_up() == ["a", "a"]
    landing.add("b", "a")
    assert landing.pick_up(rebuild=True) == ["aab", "aab"]
    landing.spoil_landed_files()
    landing.add("c")
    assert landing.pick_up() == ["aabc", "aabc"]
    landing.spoil_landed_files()
    compact_extracts(landing.warehouse, ["docs"])
    for name in ("task_extract", "error_extract"):
        assert len(list(landing.folder.glob(f"warehouse/{name}/**/*.parquet"))) == 1
    landing.add("d")
    landing.pick_up()

    expected = run_sql(landing.folder, statement("extract_census"))
    assert collect_sorted_rows(
        extracts.extract_census(landing.warehouse)
    ) == collect_sorted_rows(expected)
    single_day_df = landing.warehouse.read("task_extract").filter("day = '2024-01-30'")
    assert "PartitionFilters: [isnotnull(day" in final_plan(single_day_df)


def test_ingest_after_build_from_source_tables_does_not_duplicate_rows(landing):
    landing.add("a")
    landing.pick_up()
    landing.add("b")
    extracts.build_extracts(landing.warehouse)
    assert landing.pick_up() == ["ab", "ab"]


def test_publish_is_atomic_per_extract_and_next_ingest_recovers(landing, monkeypatch):
    original_publish = StagedLoad.publish

    def fail_on_error_extract(load):
        if "error_extract" in load.folder.location:
            raise InterruptedError("stopped")
        return original_publish(load)

    def run_with_publish_failure(action):
        with monkeypatch.context() as patch:
            patch.setattr(StagedLoad, "publish", fail_on_error_extract)
            with pytest.raises(
                (StreamingQueryException, InterruptedError), match="stopped"
            ):
                action()
        return landing.ids()

    landing.add("a")
    landing.pick_up()
    landing.add("b")
    assert run_with_publish_failure(lambda: landing.pick_up(rebuild=True)) == [
        "ab",
        "a",
    ]
    assert landing.pick_up() == ["ab", "ab"]
    landing.add("c")
    assert run_with_publish_failure(landing.pick_up) == ["abc", "ab"]
    compact_extracts(landing.warehouse, ["docs"])
    assert landing.pick_up() == ["abc", "abc"]
    assert run_with_publish_failure(
        lambda: compact_extracts(landing.warehouse, ["docs"])
    ) == ["abc", "abc"]


def test_file_count_stays_bounded_across_incremental_ingests(spark, landing):
    n_cycles = 2 * MAX_LOADS + 3
    for cycle in range(n_cycles):
        row = ("p", None, "metric", cycle, None)
        append_to_tenant_stores(
            make_df(spark, "telemetry", [row]), landing.folder / "stores", "telemetry"
        )
        ingested = pick_up(landing.warehouse, landing.stores, ["telemetry"])
        assert (
            len(list(landing.folder.glob("warehouse/*_extract/*/*.parquet")))
            <= MAX_LOADS + 1
        )
    assert collect_sorted_rows(ingested["telemetry"], "count") == list(
        zip(range(n_cycles))
    )
