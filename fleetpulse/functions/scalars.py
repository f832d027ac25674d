"""Strict parsers for numbers, dates and timestamps. Invalid text gives null and never fails a job.

Spark's casts trim whitespace and accept shorthand such as a bare year, so each parser validates
the format first. The patterns end in \\z because $ would allow a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?\d+\z"
_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_INSTANT = _DATE + r"([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"

# The first and last epoch millisecond of the years 1 to 9999.
_MIN_MILLIS = -62_135_596_800_000
_MAX_MILLIS = 253_402_300_799_999


def integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_counter(text: Column) -> Column:
    """Parse an integer, defaulting to 0 when it is missing or invalid."""
    return null_to_zero(integer(text))


def number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def revision(text: Column) -> Column:
    """Extract the numeric prefix of a document revision such as `12-ab`, defaulting to 0."""
    return null_to_zero(F.regexp_extract(text, r"^\d+", 0).try_cast("bigint"))


def null_to_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def epoch_instant(text: Column) -> Column:
    """Parse integer epoch milliseconds as a timestamp."""
    in_range = text.try_cast("bigint").between(_MIN_MILLIS, _MAX_MILLIS)
    return F.when(in_range, F.timestamp_millis(integer(text)))


def iso_instant(text: Column) -> Column:
    """Parse ISO-8601 text as a timestamp, using its offset or defaulting to UTC."""
    # Spark only parses an offset after seconds, so add them to minute-precision times.
    timestamp = F.regexp_replace(text, r"^(.{16})(?=[Z+-])", "$1:00").try_cast(
        "timestamp"
    )
    in_range = F.unix_millis(timestamp).between(_MIN_MILLIS, _MAX_MILLIS)
    return F.when(text.rlike(_INSTANT) & in_range, timestamp)


def written_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of `text` as the source's local date, ignoring any offset."""
    return F.when(text.rlike(_DATE), F.substring(text, 1, 10).try_cast("date"))
