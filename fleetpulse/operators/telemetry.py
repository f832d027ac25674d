"""Shared helpers for reports on telemetry metrics that phones aggregate and upload."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import first_full_day
from fleetpulse.functions.scalars import null_to_zero


def recent_telemetry(telemetry: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return rows whose period starts no more than `days` days before `as_of`."""
    return telemetry.filter(F.col("period_start") >= first_full_day(as_of, days))


def count_events_where(condition: Column) -> Column:
    """Return an aggregate that sums `count` over rows matching `condition` (0 if none match)."""
    return null_to_zero(F.sum(F.when(condition, F.col("count"))))
