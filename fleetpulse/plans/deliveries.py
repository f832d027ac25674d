"""Ingest responses from numbered delivery manifests, tracking progress with a single offset.

A file stream has to list and track every file that has ever landed. A scraper can avoid that cost
by publishing a manifest once a delivery's files are complete. It atomically writes
`responses.manifests/<n>.txt`, with n starting at 1, listing one file per line relative to the
source folder. File age is ignored, so late-arriving files are never dropped.
"""

from pyspark.sql import functions as F

from fleetpulse.plans.ingest import append_snapshots
from fleetpulse.sources.registry import require_instances
from fleetpulse.sources.tables import single_row_df
from fleetpulse.sources.warehouse import Warehouse

DELIVERIES_PER_BATCH = 100


def ingest_deliveries(
    warehouse: Warehouse, per_batch: int = DELIVERIES_PER_BATCH
) -> int:
    """Append snapshots from new deliveries and return the last ingested delivery number.

    A delivery must contain all responses for its scrapes, and is ingested only after all earlier
    deliveries have arrived. Retrying a batch is idempotent because stored scrapes are skipped.
    """
    urls = require_instances(warehouse.sources.read("urls"))
    snapshots = warehouse.history("snapshots")
    progress = warehouse.table("ingested_deliveries")
    offset = progress.read().first().number if progress.exists() else 0
    while True:
        end_offset, responses = warehouse.sources.delivered(
            "responses", offset, per_batch
        )
        if end_offset == offset:
            return offset
        append_snapshots(snapshots, responses, urls)
        progress.replace(
            single_row_df(warehouse.spark).select(F.lit(end_offset).alias("number"))
        )
        progress.remove_own_obsolete()
        offset = end_offset
