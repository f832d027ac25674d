"""Tests for incremental ingestion from partner stores across cycles."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetpulse.operators.workers import latest_syncs_bucketed
from fleetpulse.plans.cycle import run_cycle
from fleetpulse.plans.extracts import extract_table
from fleetpulse.plans.incremental import (
    CONTROL_COLUMNS,
    REPORTED_TABLES,
    refresh_incrementally,
)
from fleetpulse.plans.pickup import pick_up
from fleetpulse.plans.reports import REPORTS, TENANT_REPORTS
from fleetpulse.queries.statements import statement
from fleetpulse.session import overridden
from fleetpulse.sources.databases import Databases
from fleetpulse.sources.schemas import SCHEMAS, TENANT_SCHEMAS
from fleetpulse.sources.tenants import ConnectorStores, FolderStores
from fleetpulse.sources.warehouse import StoredTable
from tests.support import (
    AS_OF,
    assert_same_rows,
    parse_utc,
    append_to_tenant_stores,
    final_plan,
    make_df,
    append_to_table,
    to_epoch_millis,
    collect_sorted_rows,
    run_sql,
    make_warehouse,
)


def test_incremental_refresh_matches_batch_results_after_crash(
    spark, fleets, tmp_path, monkeypatch
):
    source_dir = fleets["damaged"]
    stores_dir = tmp_path / "stores"
    warehouse = make_warehouse(spark, source_dir, tmp_path)
    original_write = StoredTable._write

    def ingest_and_refresh(part_glob):
        for table in REPORTED_TABLES:
            batch_df = spark.read.schema(SCHEMAS[table]).parquet(
                f"{source_dir}/{table}.parquet/{part_glob}"
            )
            append_to_tenant_stores(batch_df, stores_dir, table)
        return refresh_incrementally(warehouse, FolderStores(str(stores_dir)), AS_OF)

    def fail_on_logins(table, *args):
        if table.path.endswith("logins_extract"):
            raise InterruptedError("stopped")
        return original_write(table, *args)

    ingest_and_refresh("part-0002*")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "_write", fail_on_logins)
        ingest_and_refresh("part-0000*")
    control_totals = collect_sorted_rows(ingest_and_refresh("part-0001*"))

    tables = {name: REPORTS[name].table for name in TENANT_REPORTS}
    tables |= {
        "build_task_extract": "task_extract",
        "build_error_extract": "error_extract",
    }
    row_counts, control_sums = Counter(), Counter()
    for name, table in tables.items():
        expected = run_sql(source_dir, statement(name))
        assert_same_rows(
            collect_sorted_rows(warehouse.read(table), *expected.column_names),
            collect_sorted_rows(expected),
        )
        for row in expected.to_pylist():
            row_counts[name, row["partner_name"]] += 1
            control_sums[name, row["partner_name"]] += sum(
                row.get(column) or 0 for column in CONTROL_COLUMNS
            )
    assert len(control_totals) == 16 * run_sql(source_dir, statement("active")).num_rows
    assert control_totals == [
        (*row[:2], row_counts[row[:2]], control_sums[row[:2]]) for row in control_totals
    ]


def test_reads_only_new_files_for_active_partners(spark, tmp_path):
    stores_dir = tmp_path / "stores"
    special_char_partner = "b, c/{d}"

    def ingest_batch(cycle_num, *active_partners):
        registry_dir = tmp_path / f"source{cycle_num}"
        append_to_table(
            registry_dir,
            "partners",
            [(name, None, 1, "Active") for name in active_partners],
        )
        rows = [
            (partner, f"r{cycle_num}", "w")
            for partner in ("a", special_char_partner, "007")
        ]
        append_to_tenant_stores(
            make_df(spark, "submissions", rows), stores_dir, "submissions"
        )
        warehouse = make_warehouse(spark, registry_dir, tmp_path)
        extracts = pick_up(
            warehouse, FolderStores(str(stores_dir)), ["submissions", "docs"]
        )
        assert extracts["tasks"].isEmpty()
        return collect_sorted_rows(extracts["submissions"], "partner_name", "uuid")

    # These files are deliberately corrupt, so reading any of them would fail the test.
    (stores_dir / "submissions/partner=gone").mkdir(parents=True)
    (stores_dir / "submissions/partner=gone/part.parquet").write_text("not Parquet")
    assert ingest_batch(1, "a", special_char_partner) == [
        ("a", "r1"),
        (special_char_partner, "r1"),
    ]
    for file in stores_dir.glob("submissions/partner=a/*.parquet"):
        file.write_text("not Parquet")
    assert ingest_batch(2, "a", "007") == [
        ("007", "r1"),
        ("007", "r2"),
        ("a", "r1"),
        ("a", "r2"),
    ]


@pytest.mark.parametrize("kind", ["folders", "connector", "numbered"])
def test_row_added_between_cycles_is_ingested_in_next_cycle(spark, tmp_path, kind):
    stores_dir = tmp_path / "stores"
    stores = {
        "folders": FolderStores(str(stores_dir)),
        "connector": ConnectorStores(
            "parquet", {"path": f"{stores_dir}/{{table}}/partner=p"}
        ),
        "numbered": Databases("parquet", {"path": f"{stores_dir}/{{table}}/partner=p"}),
    }[kind]
    for table in TENANT_SCHEMAS:
        (stores_dir / table / "partner=p").mkdir(parents=True)
    append_to_table(tmp_path, "partners", [("p", None, 1, "Active")])
    append_to_table(tmp_path, "urls", [(1, "https://a.example", "p", None, True, 1)])
    append_to_table(tmp_path, "responses", [])
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    task = {
        "type": "task",
        "state": "Ready",
        "authoredOn": to_epoch_millis("2024-01-30"),
    }
    for cycle_num in (1, 2):
        as_of = AS_OF + timedelta(days=cycle_num)
        for table, row in {
            "docs": ("p", task),
            "progress": ("p", "5-a", "h/main", as_of),
        }.items():
            append_to_tenant_stores(
                make_df(spark, table, [row]).withColumn("row_id", F.lit(cycle_num)),
                stores_dir,
                table,
            )
        run_cycle(warehouse, as_of, stores=stores)
        ready_samples_df = warehouse.read("gauge_samples").filter(
            "metric = 'tasks_by_state_ready'"
        )
        assert collect_sorted_rows(ready_samples_df, "value") == [(cycle_num,)]
        assert warehouse.read("checkpoints").count() == cycle_num


def test_subsequent_cycles_read_only_new_rows_and_summaries(spark, tmp_path):
    stores = FolderStores(str(tmp_path / "stores"))
    warehouse_dir = tmp_path / "warehouse"

    def ingest_and_refresh(cycle_num, day, *active_partners):
        append_to_table(
            tmp_path / str(cycle_num),
            "partners",
            [(name, None, 1, "Active") for name in active_partners],
        )
        task = {
            "type": "task",
            "state": "Ready",
            "user": "w",
            "authoredOn": to_epoch_millis(day),
        }
        new_rows_by_table = {
            "docs": [(task,)],
            "users_meta": [({"type": "feedback", "_id": f"f{cycle_num}"},)],
            "telemetry": [(parse_utc(day).date(), "enketo:x:visit:add:save", 2, None)],
            "devices": [
                ("t", parse_utc(day).date(), "w", "d", None, f"{cycle_num}000000")
            ],
        }
        for table, rows in new_rows_by_table.items():
            partner_rows = [(partner, *row) for partner in "pq" for row in rows]
            append_to_tenant_stores(
                make_df(spark, table, partner_rows), tmp_path / "stores", table
            )
        warehouse = make_warehouse(spark, tmp_path / str(cycle_num), tmp_path)
        refresh_incrementally(warehouse, stores, parse_utc(day))
        return lambda name, *columns: collect_sorted_rows(
            warehouse.read(REPORTS[name].table), *columns
        )

    ingest_and_refresh(1, "2024-01-01", "p", "q")
    feedback_files = set(warehouse_dir.glob("fleet_report_feedback_docs/*/*.parquet"))
    for extract in ("task", "error", "telemetry", "devices"):
        for file in warehouse_dir.glob(f"{extract}_extract/**/*.parquet"):
            # Corrupt the data pages so no rows can be read, but keep the Parquet footer intact.
            content = file.read_bytes()
            footer_size = int.from_bytes(content[-8:-4], "little") + 8
            file.write_bytes(
                b"\xff" * (len(content) - footer_size) + content[-footer_size:]
            )
            file.with_name(f".{file.name}.crc").unlink()

    read_report = ingest_and_refresh(2, "2024-02-01", "p", "q")
    assert read_report("tasks_by_user", "docs") == [(2,), (2,)]
    assert read_report("form_completions", "complete_count") == [(4,), (4,)]
    assert read_report("low_disk_users", "free_storage_mb") == [(2,), (2,)]
    assert read_report("feedback_docs", "uuid") == [("f1",), ("f1",), ("f2",), ("f2",)]
    new_files = (
        set(warehouse_dir.glob("fleet_report_feedback_docs/*/*.parquet"))
        - feedback_files
    )
    assert sum(pq.ParquetFile(file).metadata.num_rows for file in new_files) == 2

    # The first day falls outside the lookback window, and partner "q" is no longer active.
    read_report = ingest_and_refresh(3, "2024-03-15", "p")
    assert read_report("tasks_by_user", "partner_name", "docs") == [("p", 2)]
    assert read_report("feedback_docs", "uuid") == [("f1",), ("f2",), ("f3",)]


def test_bucketed_submissions_and_replications_join_without_shuffle(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    day = AS_OF.date()
    submissions, replications = (
        extract_table(warehouse, name) for name in ("submissions", "replications")
    )
    for batch_id, num_partitions in enumerate(["4", "7"]):
        with overridden(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            submission_rows = [
                ("p", f"r{batch_id}-{n}", f"w{batch_id}-{n}") for n in range(20)
            ]
            submissions.append(make_df(spark, submissions.schema, submission_rows))
            replication_rows = [("p", f"r{1 - batch_id}-{n}", day) for n in range(20)]
            replications.append(make_df(spark, replications.schema, replication_rows))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = latest_syncs_bucketed(submissions.read(), replications.read())
        plan_below_join = final_plan(joined_df).partition("SortMergeJoin")[2]
    assert (
        plan_below_join.count("Bucketed: true") == 2
        and "Exchange" not in plan_below_join
    )
    assert joined_df.count() == 40 and not spark.catalog.listTables(
        pattern="fleetpulse_*"
    )
