"""Outgoing SMS counters per instance and SMS gateway health per partner."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.algorithms.ordering import get_first_per_key, get_last_per_key
from fleetpulse.functions import scalars
from fleetpulse.operators.snapshots import (
    MESSAGE_STATES,
    TIME_ORDER,
    drop_undated,
    filter_by_doctype,
)
from fleetpulse.sources.registry import instances


def messaging_daily(readings: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each day's first counters per partner, or per URL for instances without a partner.

    `delta_of_doc` is the change in document count since the same instance's previous snapshot. A
    day's first snapshot follows the last one of an earlier day, so only daily aggregates need
    to be sorted.
    """
    counters = [*MESSAGE_STATES, "users_past_replication_limit"]
    parsed_cols = {
        name: scalars.parse_counter(F.col(name)) for name in (*counters, "doc_count")
    }
    reading = F.struct(*TIME_ORDER, *parsed_cols)
    daily_df = (
        filter_by_doctype(readings, "monitoring")
        .withColumns(parsed_cols)
        .groupBy("url_id", F.to_date("created").alias("reported"))
        .agg(
            F.min(reading).alias("opening"),
            F.max(reading)["doc_count"].alias("closing_count"),
        )
        .select("url_id", "reported", "opening.*", "closing_count")
    )
    instance_window = Window.partitionBy("url_id").orderBy(F.asc_nulls_last("reported"))
    doc_delta = F.try_subtract(
        "doc_count", F.lag("closing_count", 1, 0).over(instance_window)
    )
    delta_df = (
        daily_df.withColumn("delta_of_doc", doc_delta)
        .join(instances(urls), "url_id")
        .withColumn("unowned_url", F.when(F.col("partner_name").isNull(), F.col("url")))
    )
    first_df = get_first_per_key(
        delta_df, ["partner_name", "unowned_url", "reported"], TIME_ORDER
    )
    return first_df.select(
        "url_id", "partner_name", "reported", *counters, "delta_of_doc"
    )


def gateway_health(readings: DataFrame, urls: DataFrame) -> DataFrame:
    """Classify each partner's SMS gateway state for each day with valid counters.

    `delivered` and `failed` are cumulative counters, so daily traffic is their increase since the
    instance's last observed day. A decrease is treated as a reset and counts as 0. The state is

    - `unknown` when no instance has an earlier day to compare with,
    - `failing` when more messages failed than were delivered,
    - `healthy` when messages were delivered,
    - `stalled` when messages are due but none were delivered,
    - `idle` when there was nothing to send.

    `last_delivered` is the partner's latest delivery date as of each row. The result can be
    published in place of an external gateway report.
    """
    totals = (
        drop_undated(filter_by_doctype(readings, "monitoring"))
        .select("url_id", *TIME_ORDER, *MESSAGE_STATES)
        .withColumns({state: scalars.integer(F.col(state)) for state in MESSAGE_STATES})
        .dropna(subset=["delivered", "failed"])
        .withColumn("reported", F.to_date("created"))
    )

    def compute_increase(counter: str) -> Column:
        previous = F.lag(counter).over(Window.partitionBy("url_id").orderBy("reported"))
        return F.when(
            previous.isNotNull(),
            F.greatest(F.try_subtract(counter, previous), F.lit(0)),
        )

    last_per_day = get_last_per_key(
        totals, ["url_id", "reported"], TIME_ORDER
    ).withColumns(
        {
            "newly_delivered": compute_increase("delivered"),
            "newly_failed": compute_increase("failed"),
        }
    )
    metric_cols = ["due", "delivered", "scheduled", "newly_delivered", "newly_failed"]
    daily_df = (
        last_per_day.join(instances(urls).dropna(subset="partner_name"), "url_id")
        .groupBy("partner_name", "reported")
        .agg(*[F.try_sum(name).alias(name) for name in metric_cols])
    )
    newly_delivered = F.col("newly_delivered")
    state = (
        F.when(newly_delivered.isNull(), "unknown")
        .when(F.col("newly_failed") > newly_delivered, "failing")
        .when(newly_delivered > 0, "healthy")
        .when(F.col("due") > 0, "stalled")
        .otherwise("idle")
    )
    cumulative_window = Window.partitionBy("partner_name").orderBy("reported")
    last_delivered = F.max(F.when(newly_delivered > 0, F.col("reported"))).over(
        cumulative_window
    )
    return daily_df.withColumns(
        {"gateway_state": state, "last_delivered": last_delivered}
    )
