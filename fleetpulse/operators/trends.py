"""Time series and forecasts of monitoring metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import scalars
from fleetpulse.functions.dates import MICROS_PER_DAY, to_utc
from fleetpulse.functions.json import with_paths
from fleetpulse.operators.snapshots import (
    DOC_COUNT_PATH,
    TIME_ORDER,
    drop_undated,
    filter_by_doctype,
)

WATCHED_PATHS = (
    "sentinel.backlog",
    DOC_COUNT_PATH,
    "replication_limit.count",
    "messaging.outgoing.state.failed",
)


def metric_history(
    snapshots: DataFrame, paths: Sequence[str] = WATCHED_PATHS
) -> DataFrame:
    """Return the last reading per instance, path and day.

    `change` is the difference from the previous day that has a reading.
    """
    columns = {
        f"reading_{index}": path for index, path in enumerate(dict.fromkeys(paths))
    }
    readings = with_paths(
        drop_undated(filter_by_doctype(snapshots, "monitoring")), columns
    ).withColumns({name: scalars.integer(F.col(name)) for name in columns})

    def get_last_reading(name: str) -> Column:
        reading = F.when(F.col(name).isNotNull(), F.struct(*TIME_ORDER, name))
        return F.struct(
            F.lit(columns[name]).alias("path"), F.max(reading)[name].alias("value")
        )

    daily_readings = (
        readings.groupBy("url_id", F.to_date("created").alias("day"))
        .agg(F.array(*map(get_last_reading, columns)).alias("closings"))
        .select("url_id", "day", F.inline("closings"))
        .dropna(subset="value")
    )
    previous_value = F.lag("value").over(
        Window.partitionBy("url_id", "path").orderBy("day")
    )
    return daily_readings.select(
        "url_id",
        "path",
        "day",
        "value",
        F.try_subtract("value", previous_value).alias("change"),
    )


def doc_growth_forecast(
    snapshots: DataFrame, as_of: datetime, days_ahead: int = 30
) -> DataFrame:
    """Estimate each instance's daily document growth and its count `days_ahead` after `as_of`.

    Uses least-squares regression. Both estimates are null if the readings span less than a day,
    which is too short to measure daily growth.
    """
    counts = with_paths(
        drop_undated(filter_by_doctype(snapshots, "monitoring")),
        {"docs": DOC_COUNT_PATH},
    )
    points = counts.select(
        "url_id",
        (F.unix_micros("created") - F.unix_micros(F.lit(to_utc(as_of)))).alias(
            "micros"
        ),
        scalars.integer(F.col("docs")).alias("docs"),
    ).dropna(subset="docs")
    offset_days = F.col("micros") / MICROS_PER_DAY
    slope = F.regr_slope("docs", offset_days)
    intercept = F.regr_intercept("docs", offset_days)
    spans_a_day = F.max("micros") - F.min("micros") >= MICROS_PER_DAY
    return points.groupBy("url_id").agg(
        F.count("*").alias("n_points"),
        F.when(spans_a_day, slope).alias("docs_per_day"),
        F.when(spans_a_day, intercept + slope * days_ahead).alias("forecast_docs"),
    )
