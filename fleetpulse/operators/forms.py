"""Form usage metrics from telemetry named `enketo:<place>:<form>:<add|edit>:<event>`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.percentiles import approximate_percentiles, exact_percentiles
from fleetpulse.functions.dates import REPORT_DAYS
from fleetpulse.functions.scalars import null_to_zero
from fleetpulse.operators.telemetry import count_events_where, recent_telemetry

EDIT_TIME_PERCENTILES = {"p10_ms": 10, "p50_ms": 50, "p90_ms": 90}


def form_completions(
    telemetry: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Count recent loads and saves of new entries per partner and form."""
    metric = F.col("metric")
    return (
        _filter_new_entries(recent_telemetry(telemetry, as_of, days))
        .groupBy("partner_name", "form_name")
        .agg(
            count_events_where(metric.endswith(":render")).alias("load_count"),
            count_events_where(metric.endswith(":save")).alias("complete_count"),
        )
    )


def form_completion_times(
    telemetry: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Compute exact percentiles of recent edit times per partner and form; null if untimed."""
    group_keys = ["partner_name", "form_name"]
    edit_times = _filter_new_entries(recent_telemetry(telemetry, as_of, days)).select(
        *group_keys, _edit_time()
    )
    return exact_percentiles(edit_times, group_keys, "edit_ms", EDIT_TIME_PERCENTILES)


def approx_form_completion_times(telemetry: DataFrame) -> DataFrame:
    """Compute approximate edit time percentiles per form, across all partners and dates."""
    edit_times = _filter_new_entries(telemetry).select("form_name", _edit_time())
    non_null_times = edit_times.filter(F.col("edit_ms").isNotNull())
    return approximate_percentiles(
        non_null_times, ["form_name"], "edit_ms", EDIT_TIME_PERCENTILES
    )


def is_new_entry() -> Column:
    """Return whether `metric` refers to a new form entry rather than an edit."""
    return F.col("metric").startswith("enketo:") & F.col("metric").contains(":add:")


def _filter_new_entries(telemetry: DataFrame) -> DataFrame:
    form_name = F.split_part("metric", F.lit(":"), F.lit(3))
    return telemetry.filter(is_new_entry()).withColumn("form_name", form_name)


def _edit_time() -> Column:
    """Return the mean milliseconds per entry for `user_edit_time` rows, and null otherwise."""
    mean_ms = F.try_divide(null_to_zero(F.col("sum")), "count")
    return F.when(F.col("metric").endswith(":user_edit_time"), mean_ms).alias("edit_ms")
