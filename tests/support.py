"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.sources.warehouse import Warehouse

AS_OF = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)

TABLES = list(SCHEMAS)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO-8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_epoch_millis(text: str) -> int:
    return round(parse_utc(text).timestamp() * 1000)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, serializing dict and list values as JSON."""
    fields = [column.split() for column in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(fields)

    def serialize_value(value):
        return (
            json.dumps(value, ensure_ascii=False)
            if isinstance(value, (dict, list))
            else value
        )

    return pa.table(
        {
            name: pa.array(map(serialize_value, values), _ARROW_TYPES[type_])
            for (name, type_), values in zip(fields, columns, strict=True)
        }
    )


def make_df(spark, schema: str, rows):
    """Build a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_tenant_df(spark, table: str, rows):
    """Build a tenant table DataFrame with the `partner_name` column that the operators expect."""
    return make_df(spark, table, rows).withColumnRenamed("partner", "partner_name")


def append_to_table(folder: Path, table: str, rows) -> None:
    """Append `rows` (tuples or an Arrow table) to a table's folder as a new Parquet file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[table], rows)
    )
    name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Spark skips hidden files, so a running stream never reads a partially written file.
    pq.write_table(arrow_table, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def append_to_tenant_stores(df, stores_dir: Path, table: str) -> None:
    """Append `df` to the tenant stores, writing one file for each partner it contains."""
    df.coalesce(1).write.parquet(
        str(stores_dir / table), mode="append", partitionBy="partner"
    )


def collect_sorted_rows(result, *columns) -> list[tuple]:
    """Collect a DataFrame or an Arrow table as sorted tuples, nulls first."""
    if columns:
        result = result.select(list(columns))
    table = result if isinstance(result, pa.Table) else result.toArrow()
    arrays = [
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*[column.to_pylist() for column in arrays]))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files).create_view(path.stem)
    return connection


def run_sql(folder, sql: str) -> pa.Table:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare ordered rows exactly, except for rounding error in floats."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
        return left == right

    pairs = zip(actual, expected)
    if len(actual) == len(expected) and all(
        all(map(values_match, *pair)) for pair in pairs
    ):
        return
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"{extra.total()} unexpected rows, such as {list(extra)[:3]}\n"
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def apply_to_texts(spark, column_fn, texts) -> dict:
    """Apply a column function to each text and return the results keyed by text."""
    texts_df = make_df(spark, "text string", zip(texts))
    table = texts_df.select("text", column_fn(F.col("text"))).toArrow()
    return dict(zip(*[column.to_pylist() for column in table.columns]))


def make_warehouse(spark, source, folder: Path) -> Warehouse:
    """Return a warehouse rooted at `folder/warehouse`, creating the directory if needed."""
    (folder / "warehouse").mkdir(exist_ok=True)
    return Warehouse(spark, str(source), str(folder / "warehouse"))


def submit_test_queries(request, query):
    """Submit `query(**params)` for each selected test in the module and yield futures by test.

    Intended for module-scoped fixtures. Queries on small tables spend most of their time
    waiting, so running a few concurrently shortens the test run.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(
            lambda params: query(**params).toArrow(), test.callspec.params
        )
        for test in tests
    }
    pool.shutdown(cancel_futures=True)
