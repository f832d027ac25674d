"""Checkpoint job: record the first sync position per partner, database and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import get_rows_to_insert
from fleetpulse.operators.checkpoints import (
    CHECKPOINT_KEY,
    READING_ORDER,
    parse_checkpoints,
)
from fleetpulse.sources.registry import filter_active_partner_rows
from fleetpulse.sources.warehouse import Warehouse


def capture_sync_checkpoints(
    warehouse: Warehouse, label: str | None = None, readings: DataFrame | None = None
) -> DataFrame:
    """Insert missing checkpoints and return the full table.

    `inserted` flags rows that were captured from readings, as opposed to the imported history.
    `readings` defaults to the active partners' rows in `progress`.
    """
    if readings is None:
        readings = filter_active_partner_rows(
            warehouse.read("progress"), warehouse.read("partners")
        )
    table = warehouse.history("checkpoints")
    new_rows = get_rows_to_insert(
        table.read(), parse_checkpoints(readings), CHECKPOINT_KEY, READING_ORDER
    )
    table.append(new_rows, label)
    is_captured = F.col("observed_at").isNotNull()
    return table.read().select(*CHECKPOINT_KEY, "seq", is_captured.alias("inserted"))
