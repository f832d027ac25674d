"""Aggregate the outcomes of tasks assigned to field workers, using the task extract as input."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import REPORT_DAYS, to_utc_date

TASK_STATES = ("Ready", "Draft", "Cancelled", "Completed", "Failed")


def tasks_by_state(
    tasks: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Count recent tasks in each state per partner, day and title. Supports streaming input."""
    return state_counts(recent(tasks, as_of, days))


def tasks_by_user(
    tasks: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Count recent tasks per worker and title, with cancelled and completed percentages."""
    return with_percentages(worker_counts(recent(tasks, as_of, days)))


def recent(df: DataFrame, as_of: datetime, days: int = REPORT_DAYS) -> DataFrame:
    """Filter tasks or task counts to the lookback window, including all of its first day."""
    return df.filter(F.col("day") >= to_utc_date(as_of, days))


def state_counts(tasks: DataFrame) -> DataFrame:
    """Count tasks in each state per partner, day and title."""
    return tasks.groupBy("partner_name", "day", "task").agg(
        *map(_count_in_state, TASK_STATES)
    )


def worker_counts(tasks: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count total, cancelled and completed tasks by worker, title and the columns in `per`."""
    return tasks.groupBy("partner_name", "chw", "task", *per).agg(
        F.count("state").alias("docs"),
        _count_in_state("Cancelled"),
        _count_in_state("Completed"),
    )


def with_percentages(counts: DataFrame) -> DataFrame:
    """Add cancelled and completed percentages to `worker_counts` output, rounded half to even."""
    return counts.withColumns(
        {
            f"{name}_perc": F.rint(F.try_divide(name, "docs") * 100).cast("int")
            for name in ("cancelled", "completed")
        }
    )


def _count_in_state(state: str) -> Column:
    return F.count_if(F.col("state") == state).alias(state.lower())
