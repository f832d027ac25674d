"""Publish job: exports all metrics from the stored reports to a single samples table."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from fleetpulse.operators.exports import EXPORTS, GATEWAY_HEALTH
from fleetpulse.operators.gauges import Export, exposition_lines
from fleetpulse.plans.refresh import read_stored_reports
from fleetpulse.plans.reports import REPORTS
from fleetpulse.sources.warehouse import Warehouse

SAMPLES_TABLE = "gauge_samples"
SERIES_TABLE = "gauge_series"

# The stored reports read by the publish job.
EXPORTED_REPORTS = tuple(
    export.report for export in EXPORTS if export.report in REPORTS
)

# Callback that fetches the externally supplied SMS gateway report at publish time.
GatewayReport = Callable[[Warehouse], DataFrame | None]

_logger = logging.getLogger(__name__)


def supplied_gateway(warehouse: Warehouse) -> DataFrame | None:
    """Read the `gateway` source table, or return None if it does not exist."""
    return (
        warehouse.sources.read("gateway") if warehouse.sources.has("gateway") else None
    )


def publish_gauges(
    warehouse: Warehouse,
    as_of: datetime,
    label: str | None = None,
    gateway: GatewayReport = supplied_gateway,
) -> DataFrame:
    """Overwrite and return the samples table. Omit the gateway gauge if its report is missing."""
    samples_df = _union_exports(warehouse, as_of, gateway, Export.samples)
    return warehouse.table(SAMPLES_TABLE).replace(samples_df, label)


def publish_series(
    warehouse: Warehouse, as_of: datetime, gateway: GatewayReport = supplied_gateway
) -> DataFrame:
    """Overwrite the table of unique series and return it as exposition lines for a collector."""
    series_df = _union_exports(warehouse, as_of, gateway, Export.series)
    return exposition_lines(warehouse.table(SERIES_TABLE).replace(series_df))


def _union_exports(
    warehouse: Warehouse,
    as_of: datetime,
    gateway: GatewayReport,
    export_fn: Callable[[Export, DataFrame, DataFrame, datetime], DataFrame],
) -> DataFrame:
    reports = read_stored_reports(warehouse, EXPORTED_REPORTS)
    if (gateway_df := gateway(warehouse)) is None:
        _logger.warning(
            "no gateway report was supplied, so %s is left out", GATEWAY_HEALTH.prefix
        )
    else:
        reports[GATEWAY_HEALTH.report] = gateway_df
    urls_df = warehouse.read("urls")
    available_exports = [export for export in EXPORTS if export.report in reports]
    dfs = [
        export_fn(export, reports[export.report], urls_df, as_of)
        for export in available_exports
    ]
    return reduce(DataFrame.union, dfs)
