"""Tests for incremental pulls from partner databases, simulated by Parquet files with row IDs."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from fleetpulse.operators.feeds import build_pushdown_predicate, with_feeds
from fleetpulse.plans import pull
from fleetpulse.plans.pickup import ingest_feeds
from fleetpulse.queries.statements import statement
from fleetpulse.session import overridden
from fleetpulse.sources.databases import Databases, RowRange
from fleetpulse.sources.schemas import SCHEMAS, TENANT_SCHEMAS
from fleetpulse.sources.warehouse import StagedLoad
from tests.support import (
    AS_OF,
    make_arrow_table,
    final_plan,
    append_to_table,
    collect_sorted_rows,
    run_sql,
    make_warehouse,
)

PARTNER = Row(partner_name="a", port=5432)
POSTGRES = Databases(
    "jdbc",
    {"url": "jdbc:postgresql://db.example:{port}/{partner_name}", "dbtable": "{table}"},
)


class FakeDatabaseSource:
    """Parquet-backed databases with one folder per partner and table, and auto-incrementing row IDs."""

    def __init__(self, folder, statuses):
        self.folder, self.sizes = folder, Counter()
        self.databases = Databases(
            "parquet", {"path": f"{folder}/{{partner_name}}/{{table}}.parquet"}
        )
        append_to_table(
            folder,
            "partners",
            [(name, None, 1, status) for name, status in statuses.items()],
        )
        for name in [name for name, status in statuses.items() if status == "Active"]:
            for table in TENANT_SCHEMAS:
                (folder / name / f"{table}.parquet").mkdir(parents=True)

    def add(self, partner, table, rows):
        if not isinstance(rows, pa.Table):
            rows = make_arrow_table(TENANT_SCHEMAS[table], rows)
        first_row_id = self.sizes[partner, table] + 1
        self.sizes[partner, table] += len(rows)
        row_ids = pa.array(range(first_row_id, first_row_id + len(rows)), pa.int64())
        append_to_table(
            self.folder / partner, table, rows.append_column("row_id", row_ids)
        )


def test_incremental_pulls_match_sql_after_publish_failure(
    spark, fleets, tmp_path, monkeypatch
):
    tables = {
        name: pq.read_table(f"{fleets['damaged']}/{name}.parquet")
        for name in TENANT_SCHEMAS
    }
    top_partners = [
        name
        for name, _ in Counter(tables["docs"]["partner"].to_pylist()).most_common(4)
    ]
    source = FakeDatabaseSource(
        tmp_path, {**dict.fromkeys(top_partners, "Active"), top_partners[-1]: "Paused"}
    )
    warehouse = make_warehouse(spark, tmp_path, tmp_path)

    def append_and_pull(batch_index):
        for name, rows in tables.items():
            batch = rows.take(list(range(batch_index, len(rows), 3)))
            append_to_table(tmp_path, name, batch)
            for partner in top_partners[:-1]:
                source.add(partner, name, batch.filter(pc.field("partner") == partner))
        pull.pull_databases(warehouse, source.databases, AS_OF)

    def fail_publish(_):
        raise InterruptedError

    append_and_pull(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedLoad, "publish", fail_publish)
        append_and_pull(1)
    append_and_pull(2)
    actual = pull.feed_census(warehouse)
    expected = run_sql(tmp_path, statement("feed_census"))
    assert actual.columns == expected.column_names and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)
    assert (
        len({feed for feed, _, n_rows, *_ in collect_sorted_rows(expected) if n_rows})
        == 11
    )


def test_unreadable_source_is_reported_and_isolated_and_keeps_high_water_mark(
    spark, tmp_path
):
    source = FakeDatabaseSource(tmp_path, dict.fromkeys("abc", "Active"))
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    multi_feed_doc = {
        "type": "info",
        "_id": "purgelog:1",
        "date": "2024-01-30T00:00:00Z",
    }
    for partner in "abc":
        source.add(partner, "docs", [(multi_feed_doc,), ({"type": "person"},)])
    # Simulate an unreadable source with a corrupt Parquet file.
    corrupt_file = tmp_path / "b/docs.parquet/corrupt.parquet"
    corrupt_file.write_text("not Parquet")
    with pytest.raises(pull.UnreadableSourcesError, match="could not read docs of b$"):
        pull.pull_databases(warehouse, source.databases, AS_OF)
    assert collect_sorted_rows(pull.get_high_water_marks(warehouse, "docs")) == [
        ("a", 2),
        ("c", 2),
    ]

    corrupt_file.unlink()
    pull.pull_databases(warehouse, source.databases, AS_OF)
    paths_before = set((tmp_path / "warehouse").rglob("*"))
    pull.pull_databases(warehouse, source.databases, AS_OF)
    assert set((tmp_path / "warehouse").rglob("*")) == paths_before
    feeds = pull.feed_table(warehouse, "docs").read()
    assert collect_sorted_rows(feeds.groupBy("feed").count()) == [
        ("info", 3),
        ("marks", 3),
        ("purges", 3),
    ]
    assert collect_sorted_rows(pull.restore_source_rows(feeds), "partner") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_pulled_rows_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pull, "TENANT_SCHEMAS", ["progress"])
    source = FakeDatabaseSource(tmp_path, {"a": "Active"})
    warehouse = make_warehouse(spark, tmp_path, tmp_path)
    assert ingest_feeds(warehouse, ["submissions"])["submissions"].isEmpty()
    for seq in "12":
        source.add("a", "progress", [(seq, "h/main", AS_OF), ("0", "h/main", AS_OF)])
        pull.pull_databases(warehouse, source.databases, AS_OF)
        ingest_feeds(warehouse, ["progress"])
    assert collect_sorted_rows(
        ingest_feeds(warehouse, ["progress"])["progress"], "seq"
    ) == [("1",), ("2",)]


def test_high_water_mark_and_lookback_filters_are_pushed_down_to_parquet(
    spark, tmp_path
):
    source = FakeDatabaseSource(tmp_path, {"a": "Active"})
    for _ in range(4):
        source.add("a", "telemetry", [(AS_OF.date(), "replication:x", 1, 1.0)] * 10)
    [row_range] = source.databases.occupied(spark, "telemetry", [RowRange(PARTNER, 11)])
    assert row_range == RowRange(PARTNER, 11, 40)
    feeds = with_feeds(
        source.databases.fetch(spark, "telemetry", [row_range], ""), "telemetry", AS_OF
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_filters = final_plan(feeds).partition("PushedFilters")[2]
    for condition in (
        "(row_id,11)",
        "(row_id,40)",
        "(period_start,2023-12-03)",
        "(metric,enketo:)",
    ):
        assert condition in pushed_filters
    assert feeds.selectExpr("spark_partition_id()").distinct().count() > 1


def test_jdbc_partition_options_are_derived_from_row_range():
    partition_options = ["partitionColumn", "lowerBound", "upperBound", "numPartitions"]
    for last_row_id, n_partitions in [(501, "1"), (1_000_500, "5"), (10**10, "32")]:
        options = POSTGRES.fetch_options(
            "devices", RowRange(PARTNER, 501, last_row_id), "TRUE"
        )
        assert [options[name] for name in partition_options] == [
            "row_id",
            "501",
            str(last_row_id + 1),
            n_partitions,
        ]


@pytest.mark.parametrize("table", TENANT_SCHEMAS)
def test_pushdown_query_returns_all_required_rows(spark, fleets, table):
    """Run the generated SQL in DuckDB, since it uses only syntax shared with PostgreSQL."""
    valid_json_filter = (
        " WHERE json_valid(doc)" if "doc string" in SCHEMAS[table] else ""
    )
    rows = run_sql(
        fleets["damaged"],
        f"SELECT *, row_number() OVER () AS row_id FROM {table}{valid_json_filter}",
    )
    row_range = RowRange(PARTNER, 8, len(rows))
    with duckdb.connect() as conn:
        conn.register(table, rows)
        bounds_query = POSTGRES.probe_options(table, RowRange(PARTNER, 8))["dbtable"]
        assert sorted(conn.sql(f"FROM {bounds_query}").fetchall()) == [
            (8,),
            (len(rows),),
        ]
        fetch_query = POSTGRES.fetch_options(
            table, row_range, build_pushdown_predicate(table, AS_OF)
        )["dbtable"]
        fetched_ids = set(conn.sql(f"SELECT row_id FROM {fetch_query}").fetchall())
    required_ids = set(
        collect_sorted_rows(
            with_feeds(spark.createDataFrame(rows[7:]), table, AS_OF), "row_id"
        )
    )
    assert (
        required_ids
        and required_ids <= fetched_ids
        and len(fetched_ids) < 1.05 * len(required_ids)
    )
