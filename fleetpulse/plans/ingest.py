"""Ingest job: transforms landed responses into validated, analysed and redacted snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.ordering import with_row_number
from fleetpulse.operators.responses import SCRAPE_KEY
from fleetpulse.operators.scrapes import assess_scrapes
from fleetpulse.operators.snapshots import DOCTYPES, scrape_snapshots
from fleetpulse.sources.identifiers import reserve_ids
from fleetpulse.sources.registry import enabled_instances, require_instances
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.warehouse import StoredTable, Warehouse


def ingest_scrape_runs(warehouse: Warehouse, label: str | None = None) -> DataFrame:
    """Append and return snapshots for all landed scrapes that have not been ingested yet.

    The job fails before writing if an input is missing or the registry is empty. A failed instance
    does not fail the job: its scrape is stored as an error snapshot.
    """
    responses_df = warehouse.sources.read("responses")
    urls_df = require_instances(warehouse.sources.read("urls"))
    return append_snapshots(
        warehouse.history("snapshots"), responses_df, urls_df, label
    )


def append_snapshots(
    table: StoredTable,
    responses_df: DataFrame,
    urls_df: DataFrame,
    label: str | None = None,
) -> DataFrame:
    """Append and return snapshots for the scrapes in `responses_df` that are not yet in `table`.

    All snapshots of a scrape are written in one load, so each scrape is stored atomically.
    """
    join_keys = list(SCRAPE_KEY)
    with Scratch(table.spark) as scratch:
        pending_df = with_row_number(
            _find_pending_scrapes(responses_df, urls_df, table, scratch), scratch
        )
        n_pending, min_run_id = pending_df.agg(F.count("*"), F.min("run_id")).first()
        new_df = responses_df.filter(F.col("run_id") >= min_run_id).join(
            pending_df, join_keys, "left_semi"
        )
        snapshots_df = scrape_snapshots(assess_scrapes(new_df, urls_df)).join(
            pending_df, join_keys
        )
        # Reserve one ID per doctype for each scrape to avoid a global sort.
        doctype_index = F.array_position(F.lit(list(DOCTYPES)), F.col("doctype")) - 1
        offset = F.col("number") * len(DOCTYPES) + doctype_index
        first_id = reserve_ids(table, n_pending * len(DOCTYPES))
        return table.append(snapshots_df.withColumn("id", offset + first_id), label)


def _find_pending_scrapes(
    responses_df: DataFrame, urls_df: DataFrame, table: StoredTable, scratch: Scratch
) -> DataFrame:
    """Return the keys of scrapes not yet in `table`, reading only the landed `run_id` range."""
    join_keys = list(SCRAPE_KEY)
    landed_df = (
        responses_df.join(enabled_instances(urls_df), "url_id", "left_semi")
        .select(join_keys)
        .distinct()
    )
    landed_df = scratch.store(landed_df)
    min_run_id, max_run_id = landed_df.agg(F.min("run_id"), F.max("run_id")).first()
    ingested_df = table.read().filter(F.col("run_id").between(min_run_id, max_run_id))
    return landed_df.join(ingested_df, join_keys, "left_anti")
