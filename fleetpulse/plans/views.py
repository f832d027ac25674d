"""Dashboard-facing views of the warehouse: stored tables and live views computed on read."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetpulse.operators.checkpoints import sync_backlog
from fleetpulse.operators.refresh_log import refresh_staleness
from fleetpulse.operators.releases import core_version
from fleetpulse.sources.schemas import SCHEMAS, TENANT_SCHEMAS
from fleetpulse.sources.warehouse import Warehouse


def live_views(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Return the non-materialized reports, which are computed from warehouse tables on read."""
    snapshots, checkpoints, refresh_log = (
        warehouse.table(name).read()
        for name in ("snapshots", "checkpoints", "refresh_log")
    )
    urls = warehouse.read("urls")
    return {
        "core_version": core_version(snapshots, urls),
        "sync_backlog": sync_backlog(checkpoints, snapshots, urls),
        "refresh_staleness": refresh_staleness(refresh_log, as_of),
    }


def register_views(warehouse: Warehouse, as_of: datetime) -> list[str]:
    """Register every source table, stored table and live view as a temp view for `spark.sql`."""
    source_names = set(filter(warehouse.sources.has, SCHEMAS))
    stored_names = set(warehouse.table_names())
    base_names = stored_names if warehouse.consolidated else source_names
    names = base_names | (source_names | stored_names).difference(TENANT_SCHEMAS)
    views = {
        **{name: warehouse.read(name) for name in names},
        **live_views(warehouse, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
