"""Narrow, typed extract tables that let downstream queries avoid parsing raw documents.

The task and record operators and the refresh job can consume these tables directly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.workers import RECORD_KEY
from fleetpulse.sources.documents import (
    FAULTY_DOCS,
    LOGINS,
    REPLICATIONS,
    TASKS,
    UNVERSIONED_UPLOADS,
    DocumentKind,
    extract,
    extract_single_pass,
    get_document_kinds,
)
from fleetpulse.sources.registry import filter_active_partner_rows
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.warehouse import StoredTable, Warehouse

_TABLE_NAMES = {TASKS.name: "task_extract", FAULTY_DOCS.name: "error_extract"}

# Duplicate rows carry no information in these extracts, so they are dropped before writing.
_DEDUPLICATED_EXTRACTS = ("submissions", LOGINS.name, UNVERSIONED_UPLOADS.name)

_ROW_COUNT_COLUMNS = ("partner_name", "day", "doc_id")


def extract_names(table: str) -> list[str]:
    """Return a tenant table's extract names: one per document kind, or else the table name."""
    return [kind.name for kind in get_document_kinds(table)] or [table]


def split_into_extracts(
    rows: DataFrame, table: str, scratch: Scratch
) -> dict[str, DataFrame]:
    """Split the rows of a tenant table into its extracts in a single pass."""
    kinds = get_document_kinds(table)
    return extract_single_pass(rows, kinds, scratch) if kinds else {table: rows}


def extract_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the extract table for a document kind or tenant table."""
    return warehouse.table(_TABLE_NAMES.get(name, f"{name}_extract"))


def laid_out(name: str, rows: DataFrame) -> DataFrame:
    """Prepare typed rows for writing to their `extract_table`."""
    if name == TASKS.name:
        # Rebalance to write few files per day and split skewed days across Spark tasks.
        return rows.hint("rebalance", "day").sortWithinPartitions("day", "task")
    if name == REPLICATIONS.name:
        return (
            rows.dropna()
            .groupBy(*RECORD_KEY)
            .agg(F.max("synced_on").alias("synced_on"))
        )
    if name in _DEDUPLICATED_EXTRACTS:
        return rows.distinct()
    if name == FAULTY_DOCS.name:
        n_errors = F.array_size("error_codes").cast("bigint")
        rows = rows.withColumns(
            {"n_errors": n_errors, "codes": F.array_join("error_codes", ",")}
        )
    return rows.hint("rebalance")


def build_task_extract(warehouse: Warehouse) -> DataFrame:
    """Overwrite the task extract, partitioned by day and sorted by title within each file."""
    return _replace(warehouse, TASKS, extract(_read_active_docs(warehouse), TASKS))


def build_error_extract(warehouse: Warehouse) -> DataFrame:
    """Overwrite the error extract with all documents that have errors."""
    return _replace(
        warehouse, FAULTY_DOCS, extract(_read_active_docs(warehouse), FAULTY_DOCS)
    )


def build_extracts(warehouse: Warehouse) -> None:
    """Overwrite the task and error extracts in a single pass over the documents."""
    kinds = [TASKS, FAULTY_DOCS]
    with Scratch(warehouse.spark) as scratch:
        extracts = extract_single_pass(_read_active_docs(warehouse), kinds, scratch)
        for kind in kinds:
            _replace(warehouse, kind, extracts[kind.name])


def read_stored_extracts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the stored task and error extracts, keyed by document kind."""
    return {kind: warehouse.read(table) for kind, table in _TABLE_NAMES.items()}


def extract_census(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct IDs per extract (named after its build job), partner and day."""
    tasks_df, errors_df = (
        df.select(
            F.lit(f"build_{_TABLE_NAMES[kind]}").alias("extract_name"),
            *_ROW_COUNT_COLUMNS,
        )
        for kind, df in read_stored_extracts(warehouse).items()
    )
    grouped = tasks_df.union(errors_df).groupBy("extract_name", "partner_name", "day")
    return grouped.agg(
        F.count("*").alias("n_rows"), F.count_distinct("doc_id").alias("n_documents")
    )


def _read_active_docs(warehouse: Warehouse) -> DataFrame:
    return filter_active_partner_rows(
        warehouse.read("docs"), warehouse.read("partners")
    )


def _replace(warehouse: Warehouse, kind: DocumentKind, rows: DataFrame) -> DataFrame:
    return extract_table(warehouse, kind.name).replace(laid_out(kind.name, rows))
