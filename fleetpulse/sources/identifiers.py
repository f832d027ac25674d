"""Allocation of unique 64-bit ids for a stored table, avoiding collisions with imported ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.ordering import quantile_segment, with_previous
from fleetpulse.sources.tables import single_row_df
from fleetpulse.sources.warehouse import StoredTable

_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1


def reserve_ids(table: StoredTable, count: int) -> int:
    """Reserve `count` consecutive unused `id` values for `table` and return the first.

    An auxiliary table tracks the remaining free range to avoid rescanning the ids, so every
    writer must reserve its ids here. A write that fails after reserving leaves a gap.
    """
    free_ids_table = StoredTable(
        table.spark, f"{table.path}_free_ids", "start bigint, end bigint"
    )
    start, end = free_ids_table.read().first() if free_ids_table.exists() else (0, 0)
    if end - start < count:
        start, end = _find_free_id_range(table.read().select("id"), count)
    if count:
        remaining_range = F.lit(start + count).alias("start"), F.lit(end).alias("end")
        free_ids_table.replace(single_row_df(table.spark).select(*remaining_range))
    return start


def _find_free_id_range(ids: DataFrame, count: int) -> tuple[int, int]:
    """Return the range above the max id, keeping ids increasing, or the widest gap on overflow."""
    start = (ids.agg(F.max("id")).first()[0] or 0) + 1
    if _GREATEST_ID - start >= count:
        return start, _GREATEST_ID
    used_ids = ids.union(single_row_df(ids.sparkSession).select(F.lit(_LEAST_ID)))
    adjacent_ids = with_previous(
        used_ids, [], ["id"], [quantile_segment(used_ids, ["id"])], ["id"]
    )
    gap_size = F.col("id").cast("decimal(20, 0)") - F.col("previous.id")
    lower_id, upper_id = (
        adjacent_ids.orderBy(gap_size.desc()).select("previous.id", "id").first()
    )
    return lower_id + 1, upper_id
