"""Tests that streams match batch results regardless of arrival order, batch size or restarts."""

import os
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetpulse.plans.deliveries import ingest_deliveries
from fleetpulse.queries import streams as stream_queries
from fleetpulse.queries.statements import statement
from fleetpulse.sources.tables import Sources
from fleetpulse.sources.warehouse import StoredTable
from fleetpulse.streaming import streams
from fleetpulse.streaming.runner import Pace
from tests.brute_force import normalize_snapshots, expected_snapshots
from tests.support import (
    AS_OF,
    assert_same_rows,
    parse_utc,
    append_to_table,
    collect_sorted_rows,
    run_sql,
    make_warehouse,
)


def copy_tables(source: str, target: Path, *names: str) -> None:
    for name in names:
        append_to_table(target, name, pq.read_table(f"{source}/{name}.parquet"))


def run_until_crash(monkeypatch, start_stream, table_name):
    """Fail a stream after it writes a batch but before it commits that batch to the checkpoint."""
    original_write = StoredTable._write

    def write_then_fail(table, *args):
        result = original_write(table, *args)
        if table.path.endswith(table_name):
            raise InterruptedError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "_write", write_then_fail)
        start_stream().awaitTermination()


def start_task_counts(warehouse, pace):
    return streams.start_task_counts(warehouse, AS_OF, pace)


@pytest.mark.parametrize(
    "start, table, inputs, query",
    [
        (streams.start_checkpoints, "checkpoints", ["progress"], "stream_checkpoints"),
        (start_task_counts, "task_counts", ["docs"], "stream_tasks_by_state"),
        (
            streams.start_instance_status,
            "instance_status",
            ["snapshots"],
            "stream_instance_status",
        ),
        (
            streams.start_worker_syncs,
            "worker_syncs",
            ["submissions", "docs"],
            "stream_last_sync",
        ),
    ],
)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, fleets, tmp_path, monkeypatch, start, table, inputs, query
):
    source = fleets["damaged"]
    copy_tables(source, tmp_path, "partners", "checkpoints")
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    warehouse.history("checkpoints")

    def append_part_files(*parts):
        for name in inputs:
            for part in parts:
                append_to_table(
                    tmp_path,
                    name,
                    pq.read_table(f"{source}/{name}.parquet/part-{part}.parquet"),
                )

    append_part_files("0002")
    run_until_crash(monkeypatch, lambda: start(warehouse, Pace()), table)
    append_part_files("0000", "0001")
    start(warehouse, Pace(files_per_batch=1)).awaitTermination()

    expected = run_sql(source, statement(query))
    assert_same_rows(
        collect_sorted_rows(warehouse.read(table), *expected.column_names),
        collect_sorted_rows(expected),
    )


def test_scrapes_are_stored_exactly_once_despite_replays_and_late_duplicates(
    spark, fleets, tmp_path, monkeypatch
):
    source = fleets["damaged"]
    copy_tables(source, tmp_path, "urls")
    responses = pq.read_table(f"{source}/responses.parquet")
    warehouse = make_warehouse(spark, tmp_path, tmp_path)

    append_to_table(tmp_path, "responses", responses.filter(pc.field("run_id") >= 3))
    run_until_crash(
        monkeypatch, lambda: streams.start_snapshots(warehouse), "snapshots"
    )
    append_to_table(tmp_path, "responses", responses.filter(pc.field("run_id") <= 3))
    streams.start_snapshots(warehouse).awaitTermination()

    snapshots_df = warehouse.read("snapshots")
    assert_same_rows(normalize_snapshots(snapshots_df), expected_snapshots(source))
    assert snapshots_df.select("id").distinct().count() == snapshots_df.count()


def test_single_file_can_be_streamed(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    snapshots_df = stream_queries.stream_snapshots(spark, sample_dir)
    assert_same_rows(normalize_snapshots(snapshots_df), expected_snapshots(sample_dir))


@pytest.mark.parametrize("format_", ["json", "orc"])
def test_other_source_formats_match_parquet_result(spark, fleets, tmp_path, format_):
    for name in ("partners", "checkpoints", "progress"):
        source_df = Sources(spark, fleets["damaged"]).read(name)
        writer = source_df.write.option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
        writer.save(f"{tmp_path}/{name}.{format_}", format_)
        assert collect_sorted_rows(
            Sources(spark, tmp_path).read(name)
        ) == collect_sorted_rows(source_df)
    expected = run_sql(fleets["damaged"], statement("stream_checkpoints"))
    assert collect_sorted_rows(
        stream_queries.stream_checkpoints(spark, str(tmp_path))
    ) == collect_sorted_rows(expected)


def test_running_stream_joins_records_regardless_of_arrival_order(spark, tmp_path):
    def make_info_doc(doc_id, replication_date):
        return "p", {
            "type": "info",
            "doc_id": doc_id,
            "latest_replication_date": replication_date,
        }

    append_to_table(tmp_path, "partners", [("p", None, 1, "Active")])
    append_to_table(tmp_path, "submissions", [("p", "early", "w1")])
    append_to_table(tmp_path, "docs", [make_info_doc("late", "2024-01-20")])
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    stream = streams.start_worker_syncs(warehouse, Pace(interval="100 milliseconds"))
    try:
        stream.processAllAvailable()
        assert warehouse.read("worker_syncs").isEmpty()
        append_to_table(
            tmp_path, "submissions", [("p", "late", "w2"), ("p", "old", "w2")]
        )
        stream.processAllAvailable()
        append_to_table(
            tmp_path,
            "docs",
            [make_info_doc("early", "2024-01-05"), make_info_doc("old", "2010-01-01")],
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted_rows(warehouse.read("worker_syncs")) == [
        ("p", "w1", date(2024, 1, 5)),
        ("p", "w2", date(2024, 1, 20)),
    ]


def test_small_batch_accesses_state_only_for_its_keys(spark, tmp_path):
    def ingest_records(record_ids):
        info_doc = {"type": "info", "latest_replication_date": "2024-01-05"}
        append_to_table(
            tmp_path,
            "submissions",
            [("p", str(record_id), "w") for record_id in record_ids],
        )
        append_to_table(
            tmp_path,
            "docs",
            [("p", {**info_doc, "doc_id": str(record_id)}) for record_id in record_ids],
        )
        stream = streams.start_worker_syncs(warehouse)
        stream.awaitTermination()
        return stream.lastProgress.stateOperators[0]

    append_to_table(tmp_path, "partners", [("p", None, 1, "Active")])
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    ingest_records(range(5000))
    state_metrics = ingest_records([1, 5000])
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (2, 5001)
    assert state_metrics.customMetrics["rocksdbGetCount"] < 50
    assert warehouse.table_names() == ["worker_syncs"]


def test_batch_upserts_only_affected_days_and_applies_late_readings(spark, tmp_path):
    def ingest_readings(*readings):
        append_to_table(
            tmp_path,
            "progress",
            [("p", seq, "h/main", parse_utc(timestamp)) for seq, timestamp in readings],
        )
        streams.start_checkpoints(warehouse).awaitTermination()
        return [
            seq
            for _, seq in collect_sorted_rows(
                warehouse.read("checkpoints"), "created", "seq"
            )
        ]

    append_to_table(tmp_path, "partners", [("p", None, 1, "Active")])
    append_to_table(tmp_path, "checkpoints", [("p", date(2024, 1, 1), 1, "main")])
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    assert ingest_readings(("25", "2024-01-02T12:00"), ("30", "2024-01-03T12:00")) == [
        1,
        25,
        30,
    ]
    files_before = set(warehouse.read("checkpoints").inputFiles())
    assert ingest_readings(("20", "2024-01-02T08:00")) == [1, 20, 30]
    files_after = set(warehouse.read("checkpoints").inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
    assert ingest_readings(("junk", "2024-01-03T08:00")) == [1, 20, 30]
    warehouse.table("checkpoints").compact()
    assert collect_sorted_rows(warehouse.read("checkpoints"), "seq") == [
        (1,),
        (20,),
        (30,),
    ]


def test_manifest_deliveries_are_ingested_exactly_once_regardless_of_file_age(
    spark, tmp_path, monkeypatch
):
    def write_delivery(manifest_id, run_id):
        append_to_table(
            tmp_path,
            "responses",
            [(run_id, 1, AS_OF, "ping", None, None, "ETIMEDOUT", None)],
        )
        data_file = max((tmp_path / "responses.parquet").iterdir())
        os.utime(data_file, (0, 0))
        (manifest_dir / f"{manifest_id}.txt").write_text(
            f"{data_file.relative_to(tmp_path)}\n"
        )
        return data_file

    def raise_interrupted(*_):
        raise InterruptedError

    manifest_dir = tmp_path / "responses.manifests"
    manifest_dir.mkdir()
    append_to_table(tmp_path, "urls", [(1, "https://a.example", "p", None, True, 1)])
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    first_file = write_delivery(1, run_id=10)
    _ = write_delivery(3, run_id=30)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", raise_interrupted)
        ingest_deliveries(warehouse)
    assert ingest_deliveries(warehouse) == 1

    # Deliberately corrupt the ingested file so that reading it again would fail.
    first_file.write_text("not Parquet")
    write_delivery(2, run_id=20)
    assert ingest_deliveries(warehouse) == ingest_deliveries(warehouse) == 3
    assert collect_sorted_rows(warehouse.read("snapshots"), "run_id") == [
        (10,),
        (20,),
        (30,),
    ]
