"""Incremental ingestion, rebuilds and compaction of extracts, which can run in any order.

A tenant table's extracts and stream progress share a *generation* ID, which names the stream's
checkpoint and labels every load. Ingestion resumes from the checkpoint only if the latest loads of
all extracts have the same generation. After an external write to an extract or an interrupted
rebuild, it starts a new generation, whose first batch reads all landed files and overwrites the
extracts.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from fleetpulse.plans.extracts import (
    extract_names,
    extract_table,
    laid_out,
    split_into_extracts,
)
from fleetpulse.plans.pull import feed_table, restore_source_rows
from fleetpulse.session import run_concurrently
from fleetpulse.sources.registry import filter_active_partner_rows
from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.tables import empty_df
from fleetpulse.sources.tenants import FolderStores, store_addresses
from fleetpulse.sources.warehouse import MAX_LOADS, Warehouse
from fleetpulse.streaming.runner import start_with_batch_id

_BATCH_LABEL = re.compile(r"(gen-\w+)\.\w+")


def pick_up(
    warehouse: Warehouse,
    stores: FolderStores,
    tables: Iterable[str],
    rebuild: bool = False,
) -> dict[str, DataFrame]:
    """Ingest new files for `tables` into their extracts and return the extracts as report inputs.

    With `rebuild`, the extracts are overwritten from all landed files, and subsequent runs read
    only the files that land afterwards.

    Only active partners' stores are read. A newly active partner is backfilled from its first
    file. An inactive partner's rows remain stored until a rebuild but are excluded from the result.
    """
    spark = warehouse.spark
    addresses = store_addresses(warehouse.read("partners"))

    def ingest_table(table: str) -> None:
        names = extract_names(table)
        current_generation = (
            None if rebuild else _get_common_generation(warehouse, names)
        )
        generation = current_generation or f"gen-{uuid.uuid4().hex[:12]}"

        def write_batch(df: DataFrame, batch_id: int) -> None:
            _store(
                warehouse,
                table,
                names,
                df,
                f"{generation}.{batch_id}",
                replaces=batch_id == 0,
            )

        stream_df = stores.stream(spark, table, addresses)
        if stream_df is not None:
            checkpoint = f"pick_up_{table}/{generation}"
            start_with_batch_id(
                stream_df, warehouse, checkpoint, write_batch
            ).awaitTermination()
        if (
            not current_generation
            and _get_common_generation(warehouse, names) != generation
        ):
            empty_batch_df = empty_df(spark, SCHEMAS[table])
            _store(
                warehouse,
                table,
                names,
                empty_batch_df,
                f"{generation}.empty",
                replaces=True,
            )

    return _update_all_extracts(warehouse, tables, ingest_table)


def ingest_feeds(warehouse: Warehouse, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Like `pick_up`, but ingest the rows pulled from the partners' databases."""

    def ingest_table(table: str) -> None:
        feeds = feed_table(warehouse, table)
        names_by_label = defaultdict(list)
        source_label = feeds.last_label() or "pull-none"
        for name in extract_names(table):
            names_by_label[extract_table(warehouse, name).last_label()].append(name)
        names_by_label.pop(source_label, None)
        for target_label, names in names_by_label.items():
            new_df = feeds.read_since(target_label)
            source_df = restore_source_rows(feeds.read() if new_df is None else new_df)
            _store(
                warehouse,
                table,
                names,
                source_df,
                source_label,
                replaces=new_df is None,
            )
        feeds.compact(beyond_loads=MAX_LOADS)

    return _update_all_extracts(warehouse, tables, ingest_table)


def compact_extracts(
    warehouse: Warehouse, tables: Iterable[str], max_loads: int = 1
) -> None:
    """Compact small loads in the extracts of `tables` without reading documents or changing rows."""

    def compact(name: str) -> None:
        extract_table(warehouse, name).compact(partial(laid_out, name), max_loads)

    names = [name for table in tables for name in extract_names(table)]
    run_concurrently(warehouse.spark, [partial(compact, name) for name in names])


def _update_all_extracts(
    warehouse: Warehouse, tables: Iterable[str], ingest_table: Callable[[str], None]
) -> dict[str, DataFrame]:
    partners_df = warehouse.read("partners")

    def update(table: str) -> dict[str, DataFrame]:
        # Compact first so new rows stay in a separate load that summaries can read incrementally.
        compact_extracts(warehouse, [table], MAX_LOADS)
        ingest_table(table)
        return {
            name: extract_table(warehouse, name).read() for name in extract_names(table)
        }

    results = run_concurrently(
        warehouse.spark, [partial(update, table) for table in tables]
    )
    return {
        name: filter_active_partner_rows(df, partners_df)
        for extracts in results
        for name, df in extracts.items()
    }


def _get_common_generation(warehouse: Warehouse, names: Sequence[str]) -> str | None:
    """Return the generation shared by the latest loads of all the named extracts, or None."""
    labels = [extract_table(warehouse, name).last_label() or "" for name in names]
    generations = {match and match[1] for match in map(_BATCH_LABEL.fullmatch, labels)}
    return generations.pop() if len(generations) == 1 else None


def _store(
    warehouse: Warehouse,
    table: str,
    names: Sequence[str],
    df: DataFrame,
    label: str,
    replaces: bool,
) -> None:
    """Parse `df` once and write the named extracts. Replaying a batch is idempotent."""

    def write_extract(name: str, extract_df: DataFrame) -> None:
        target = extract_table(warehouse, name)
        if replaces:
            target.replace(laid_out(name, extract_df), label)
            target.remove_own_obsolete()
        elif target.last_label() != label:
            target.append(laid_out(name, extract_df), label)

    with Scratch(warehouse.spark) as scratch:
        extracts = split_into_extracts(
            df.withColumnRenamed("partner", "partner_name"), table, scratch
        )
        run_concurrently(
            warehouse.spark,
            [partial(write_extract, name, extracts[name]) for name in names],
        )
