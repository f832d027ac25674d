"""Historical daily counts of active, lapsed and lost field workers."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.workers import GONE_AFTER_DAYS, LAPSED_AFTER_DAYS, WORKER_KEY
from fleetpulse.sources.registry import active_partners

# State counts are running totals that carry over between days; event counts cover a single day.
STATES = ("n_active", "n_lapsed", "n_lost")
EVENTS = ("n_new", "n_returned")


def worker_engagement(
    sync_days: DataFrame,
    logins: DataFrame,
    partners: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count workers with a login by sync recency, per active partner and day in the range.

    `n_new` counts first-time syncs, and `n_returned` counts syncs by lapsed or lost workers. To
    avoid cross joining workers with days, each sync emits state deltas that are summed over time.
    """
    if first_day > last_day:
        raise ValueError("the range of days ends before it begins")
    day, count_cols = F.col("day"), (*STATES, *EVENTS)
    transitions = (
        _build_state_transitions(sync_days.join(logins, list(WORKER_KEY), "left_semi"))
        .filter(day <= last_day)
        .withColumns({name: F.when(day >= first_day, F.col(name)) for name in EVENTS})
        .withColumn("day", F.greatest(day, F.lit(first_day)))
    )
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    date_spine = active_partners(partners).select("partner_name", days)
    daily_deltas = (
        date_spine.unionByName(transitions, allowMissingColumns=True)
        .groupBy("partner_name", "day")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols])
    )
    running_window = Window.partitionBy("partner_name").orderBy("day")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in STATES}
    )


def _build_state_transitions(sync_days: DataFrame) -> DataFrame:
    """Emit state deltas per sync: active, then lapsed and lost unless another sync comes first."""
    sync_date = F.col("synced_on")
    worker_window = Window.partitionBy(*WORKER_KEY).orderBy("synced_on")
    sync_gaps = sync_days.withColumns(
        {
            "since": F.datediff(sync_date, F.lag(sync_date).over(worker_window)),
            "until": F.datediff(F.lead(sync_date).over(worker_window), sync_date),
        }
    )

    def build_transition(after_days: int, **deltas: Column | int) -> Column:
        is_before_next_sync = F.col("until").isNull() | (F.col("until") > after_days)
        day = F.when(is_before_next_sync, F.date_add(sync_date, after_days)).alias(
            "day"
        )
        fields = [
            F.lit(deltas.get(name, 0)).cast("int").alias(name)
            for name in (*STATES, *EVENTS)
        ]
        return F.struct(day, *fields)

    def previous_gap_exceeds(days: int) -> Column:
        return F.zeroifnull((F.col("since") > days).cast("int"))

    is_new = F.col("since").isNull().cast("int")
    is_returning = previous_gap_exceeds(LAPSED_AFTER_DAYS)
    was_lost = previous_gap_exceeds(GONE_AFTER_DAYS)
    state_deltas = {
        "n_active": is_new + is_returning,
        "n_lapsed": was_lost - is_returning,
        "n_lost": -was_lost,
    }
    transitions = F.array(
        build_transition(0, **state_deltas, n_new=is_new, n_returned=is_returning),
        build_transition(LAPSED_AFTER_DAYS, n_active=-1, n_lapsed=1),
        build_transition(GONE_AFTER_DAYS, n_lapsed=-1, n_lost=1),
    )
    return sync_gaps.select("partner_name", F.inline(transitions))
