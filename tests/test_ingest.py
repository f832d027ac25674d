"""Tests for the ingest and checkpoint jobs."""

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from fleetpulse.plans.capture import capture_sync_checkpoints
from fleetpulse.plans.ingest import append_snapshots, ingest_scrape_runs
from fleetpulse.queries import jobs, scrapes
from fleetpulse.queries.statements import statement
from fleetpulse.sources.registry import EmptyRegistryError
from tests.brute_force import (
    brute_force_redaction,
    canonicalize_json,
    normalize_snapshots,
    expected_snapshots,
)
from tests.support import (
    assert_same_rows,
    parse_utc,
    append_to_table,
    collect_sorted_rows,
    run_sql,
    make_warehouse,
)


def test_redaction_matches_brute_force(spark, fleet_dir):
    settings_rows = collect_sorted_rows(
        run_sql(fleet_dir, statement("settings_documents"))
    )
    expected = [(*row[:3], *brute_force_redaction(row[3])) for row in settings_rows]
    actual = collect_sorted_rows(scrapes.redact_settings(spark, fleet_dir))
    assert_same_rows(
        [(*row[:5], canonicalize_json(row[5])) for row in actual], expected
    )


def test_ingested_snapshots_match_brute_force(spark, fleet_dir):
    ingested_df = jobs.ingest_scrape_runs(spark, fleet_dir)
    assert_same_rows(normalize_snapshots(ingested_df), expected_snapshots(fleet_dir))


def test_reruns_append_only_new_scrapes_and_preserve_history(
    spark, data_root, tmp_path
):
    sample_dir = data_root / "sf0.01"
    tables = {
        n: pq.read_table(sample_dir / f"{n}.parquet")
        for n in ("urls", "snapshots", "responses")
    }
    responses = tables.pop("responses")
    for name, rows in tables.items():
        append_to_table(tmp_path, name, rows)
    warehouse = make_warehouse(spark, tmp_path, tmp_path)

    append_to_table(tmp_path, "responses", responses.filter(pc.field("run_id") > 2))
    assert not ingest_scrape_runs(warehouse).isEmpty()
    append_to_table(tmp_path, "responses", responses)
    assert set(collect_sorted_rows(ingest_scrape_runs(warehouse), "run_id")) == {
        (1,),
        (2,),
    }
    assert ingest_scrape_runs(warehouse).isEmpty()

    stored_df = warehouse.read("snapshots")
    assert collect_sorted_rows(
        stored_df.filter("run_id IS NULL").drop("run_id")
    ) == collect_sorted_rows(tables["snapshots"])
    assert_same_rows(
        normalize_snapshots(stored_df.filter("run_id IS NOT NULL")),
        expected_snapshots(sample_dir),
    )
    assert stored_df.select("id").distinct().count() == stored_df.count()


@pytest.mark.parametrize("stored_ids", [[7], [-(2**63), -5, 3, 2**63 - 2]])
def test_new_ids_are_dense_and_do_not_collide_with_stored_ids(
    spark, tmp_path, stored_ids
):
    append_to_table(tmp_path, "urls", [(1, "https://a.example", "p", None, True, 1)])
    append_to_table(
        tmp_path, "snapshots", [(id_, 1, "error", None, "{}") for id_ in stored_ids]
    )
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    new_ids = []
    for run_ids in (range(20), range(20, 40)):
        response = (1, parse_utc("2024-01-30"), "monitoring", 200, None, None, "{}")
        append_to_table(
            tmp_path, "responses", [(run_id, *response) for run_id in run_ids]
        )
        new_ids += [
            id_ for (id_,) in collect_sorted_rows(ingest_scrape_runs(warehouse), "id")
        ]
    assert len({*new_ids, *stored_ids}) == 40 + len(stored_ids)
    assert max(new_ids) - min(new_ids) < 5 * 40


def test_task_retries_do_not_drop_or_duplicate_snapshots(spark, data_root, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    sample_dir = data_root / "sf0.001"
    warehouse = make_warehouse(spark, sample_dir, tmp_path)
    responses_df = warehouse.sources.read("responses").repartition(3)
    flaky_df = responses_df.mapInArrow(fail_on_first_attempt, responses_df.schema)
    ingested_df = append_snapshots(
        warehouse.table("snapshots"), flaky_df, warehouse.read("urls")
    )
    warehouse.table("snapshots").replace(
        ingested_df.mapInArrow(fail_on_first_attempt, ingested_df.schema)
    )
    assert_same_rows(
        normalize_snapshots(warehouse.read("snapshots")), expected_snapshots(sample_dir)
    )


def test_missing_input_or_empty_registry_raises_before_writing(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    append_to_table(tmp_path, "urls", [])
    with pytest.raises(FileNotFoundError, match="responses"):
        ingest_scrape_runs(warehouse)
    append_to_table(tmp_path, "responses", [])
    with pytest.raises(EmptyRegistryError):
        ingest_scrape_runs(warehouse)
    with pytest.raises(EmptyRegistryError):
        scrapes.validate_responses(spark, str(tmp_path))
    assert warehouse.table_names() == []


def test_captured_checkpoint_is_never_overwritten(spark, tmp_path):
    append_to_table(
        tmp_path, "partners", [("p", None, 1, "Active"), ("off", None, 1, None)]
    )
    append_to_table(tmp_path, "checkpoints", [("p", date(2024, 1, 1), 5, "main")])
    times_by_seq = {
        "9-a": "2024-01-01T10:00",
        "130-b": "2024-01-02T11:00",
        "120-c": "2024-01-02T12:00",
    }
    progress_rows = [
        (p, seq, "host/main", parse_utc(t))
        for seq, t in times_by_seq.items()
        for p in ("p", "off")
    ]
    append_to_table(tmp_path, "progress", progress_rows)
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    expected = [
        ("p", date(2024, 1, 1), "main", 5, False),
        ("p", date(2024, 1, 2), "main", 130, True),
    ]
    assert collect_sorted_rows(capture_sync_checkpoints(warehouse)) == expected
    append_to_table(
        tmp_path,
        "progress",
        [("p", "1-late", "host/main", parse_utc("2024-01-02T01:00"))],
    )
    assert collect_sorted_rows(capture_sync_checkpoints(warehouse)) == expected
