"""Lookback bounds and ages. Reports take an `as_of` timestamp and never read the system clock."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DAYS = 60
EXPORT_DAYS = 90

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Factors for converting the whole months and years of a calendar age to days.
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365.25

_LABEL_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


def to_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def format_timestamp_label(as_of: datetime) -> str:
    """Format `as_of` as a UTC timestamp label for a write."""
    return to_utc(as_of).strftime(_LABEL_TIMESTAMP_FORMAT)


def parse_timestamp_label(label: str | None) -> datetime | None:
    """Parse a `format_timestamp_label` label, ignoring any `_` suffix. Return None if invalid."""
    try:
        return to_utc(
            datetime.strptime((label or "").partition("_")[0], _LABEL_TIMESTAMP_FORMAT)
        )
    except ValueError:
        return None


def subtract_days(as_of: datetime, days: int) -> datetime:
    """Return the UTC timestamp exactly `days` days before `as_of`."""
    return to_utc(as_of) - timedelta(days=days)


def to_utc_date(as_of: datetime, days_back: int = 0) -> date:
    """Return the UTC date `days_back` days before `as_of`."""
    return subtract_days(as_of, days_back).date()


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, timezone.utc)


def lookback_start(as_of: datetime, days: int = REPORT_DAYS) -> datetime:
    """Return the earliest timestamp covered by any report with a lookback of `days` days."""
    return start_of_day(to_utc_date(as_of, days))


def first_full_day(as_of: datetime, days: int) -> date:
    """Return the first date that starts no more than `days` days before `as_of`.

    Comparing a date column with this date, rather than a timestamp, enables predicate pushdown.
    """
    start = subtract_days(as_of, days)
    return (
        start.date() if start.time() == time.min else start.date() + timedelta(days=1)
    )


def days_since(day: Column, as_of: datetime) -> Column:
    """Count calendar days from `day` to the date of `as_of`; negative if `day` is later."""
    return F.datediff(F.lit(to_utc_date(as_of)), day)


def calendar_age_days(timestamp: Column, reference_time: datetime) -> Column:
    """Return the calendar age of `timestamp` at `reference_time`, in days.

    Whole years, whole months and the remainder are converted to days and summed. The result is
    rounded half away from zero, and is negative if `timestamp` is after `reference_time`.
    """
    end = F.lit(to_utc(reference_time))
    earlier = F.least(timestamp, end)
    later = F.greatest(timestamp, end)
    remainder_micros = _micros_into_month(later) - _micros_into_month(earlier)
    month_borrow = (remainder_micros < 0).cast("int")
    months = _month_number(later) - _month_number(earlier) - month_borrow
    days = (
        F.floor(months / 12) * DAYS_PER_YEAR
        + (months % 12) * DAYS_PER_MONTH
        + month_borrow * F.dayofmonth(F.last_day(earlier))
        + remainder_micros / MICROS_PER_DAY
    )
    sign = F.when(timestamp <= end, 1).when(timestamp > end, -1)
    return (sign * F.round(days)).cast("int")


def _month_number(timestamp: Column) -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp)


def _micros_into_month(timestamp: Column) -> Column:
    return F.unix_micros(timestamp) - F.unix_micros(F.date_trunc("month", timestamp))
