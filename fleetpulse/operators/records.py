"""Maintenance reports for tenant records: validation errors and purge runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import REPORT_DAYS, to_utc_date, subtract_days


def invalid_docs(
    faulty_docs: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Count recently submitted records with validation errors per partner and day."""
    return invalid_counts(recent(faulty_docs, as_of, days))


def invalid_doc_errors(
    faulty_docs: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Count recent validation errors per partner, day and code. Null codes get a count of 0."""
    return error_counts(recent(faulty_docs, as_of, days))


def recent(df: DataFrame, as_of: datetime, days: int = REPORT_DAYS) -> DataFrame:
    """Filter records or daily counts to the lookback window, excluding its start date."""
    return df.filter(F.col("day") > to_utc_date(as_of, days))


def invalid_counts(faulty_docs: DataFrame) -> DataFrame:
    """Compute `invalid_docs` without the date filter."""
    grouped = _filter_data_records(faulty_docs).groupBy("partner_name", "day")
    return grouped.agg(F.count("doc_id").alias("invalid_doc_count"))


def error_counts(faulty_docs: DataFrame) -> DataFrame:
    """Compute `invalid_doc_errors` without the date filter."""
    return (
        _filter_data_records(faulty_docs)
        .select("partner_name", "day", F.explode("error_codes").alias("code"))
        .groupBy("partner_name", "day", "code")
        .agg(F.count("code").alias("count"))
    )


def purge_logs(
    purges: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Return recent purge runs, with durations in whole minutes (rounded half to even)."""
    minutes = F.rint(F.col("duration_ms") / 1000 / 60).try_cast("bigint")
    return purges.filter(F.col("completion_date") > subtract_days(as_of, days)).select(
        "partner_name",
        "completion_date",
        minutes.alias("duration_minutes"),
        "skipped_contacts",
        "error",
    )


def _filter_data_records(faulty_docs: DataFrame) -> DataFrame:
    return faulty_docs.filter(F.col("doc_type") == "data_record")
