"""Report staleness, derived from the refresh log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import days_since

# The log is shared with other applications. This prefix identifies our materialized reports.
REPORT_PREFIX = "fleet_report"


def refresh_staleness(
    log: DataFrame, as_of: datetime, prefix: str = REPORT_PREFIX
) -> DataFrame:
    """Return each report's last refresh time and age, or nulls if any `start_date` is null."""
    view_name = F.col("view_name")
    has_all_dates = F.count("start_date") == F.count("*")
    refreshes = (
        log.filter(view_name.startswith(prefix) & (view_name != prefix))
        .groupBy("view_name")
        .agg(F.when(has_all_dates, F.max("start_date")).alias("last_refresh"))
    )
    return refreshes.withColumn(
        "days_since_refresh", days_since(F.to_date("last_refresh"), as_of)
    )
