"""Feed definitions that filter partner tables for monitoring, by type and lookback window."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import scalars
from fleetpulse.functions.dates import (
    REPORT_DAYS,
    to_utc_date,
    first_full_day,
    subtract_days,
    lookback_start,
)
from fleetpulse.functions.json import may_contain, with_json
from fleetpulse.operators.checkpoints import NOT_STARTED
from fleetpulse.operators.forms import is_new_entry

_DOCUMENT_SCHEMA = (
    "struct<_id: string, type: string, date: string, authoredOn: string, reported_date: string, "
    "errors: array<struct<code: string>>>"
)


@dataclass(frozen=True)
class Feed:
    """A subset of `table`, selected by the `takes` predicate as of a given timestamp.

    The predicate reads documents from the `parsed` column. `remote` is a PostgreSQL predicate that
    every matching row satisfies, and `marker` is a substring of every matching document. Both are
    only prefilters that reduce the data read from the source.
    """

    name: str
    table: str
    takes: Callable[[datetime], Column]
    remote: str
    marker: str | None = None


def _is_recent_task(as_of: datetime) -> Column:
    return _has_type("task") & (
        _parse_epoch_date("authoredOn") >= to_utc_date(as_of, REPORT_DAYS)
    )


def _is_recent_invalid_record(as_of: datetime) -> Column:
    is_recent = _parse_epoch_date("reported_date") > to_utc_date(as_of, REPORT_DAYS)
    return _has_type("data_record") & (F.array_size("parsed.errors") > 0) & is_recent


def _is_recent_purge(as_of: datetime) -> Column:
    is_recent = scalars.iso_instant(F.col("parsed.date")) > subtract_days(
        as_of, REPORT_DAYS
    )
    return F.col("parsed._id").startswith("purgelog:") & is_recent


def _is_recent_metric(as_of: datetime) -> Column:
    is_monitored = is_new_entry() | F.col("metric").startswith("replication:")
    return (F.col("period_start") >= first_full_day(as_of, REPORT_DAYS)) & is_monitored


def _has_type(doc_type: str) -> Column:
    return F.col("parsed.type") == doc_type


def _parse_epoch_date(field: str) -> Column:
    return F.to_date(scalars.epoch_instant(F.col("parsed")[field]))


def _recent_millis_sql(field: str) -> str:
    """Build a SQL recency filter with a regex guard, as an invalid cast would fail the query."""
    value = f"(doc ->> '{field}')"
    return f"CASE WHEN {value} ~ '^0*[0-9]{{{{1,18}}}}$' THEN CAST({value} AS bigint) >= {{millis}} END"


def _build_type_feed(name: str, table: str) -> Feed:
    return Feed(
        name,
        table,
        lambda _: _has_type(name),
        f"(doc ->> 'type') = '{name}'",
        f'"{name}"',
    )


FEEDS = (
    Feed(
        "tasks",
        "docs",
        _is_recent_task,
        f"(doc ->> 'type') = 'task' AND {_recent_millis_sql('authoredOn')}",
        '"task"',
    ),
    Feed(
        "invalid_records",
        "docs",
        _is_recent_invalid_record,
        "(doc ->> 'type') = 'data_record' AND (doc ->> 'errors') LIKE '[_%]' "
        f"AND {_recent_millis_sql('reported_date')}",
        '"errors"',
    ),
    Feed(
        "purges",
        "docs",
        _is_recent_purge,
        "(doc ->> '_id') LIKE 'purgelog:%' AND left(doc ->> 'date', 10) >= '{eve}'",
        '"purgelog:',
    ),
    _build_type_feed("info", "docs"),
    _build_type_feed("user-settings", "docs"),
    _build_type_feed("feedback", "users_meta"),
    _build_type_feed("telemetry", "users_meta"),
    Feed(
        "metrics",
        "telemetry",
        _is_recent_metric,
        "period_start >= DATE '{first_day}' "
        "AND (metric LIKE 'replication:%' OR (metric LIKE 'enketo:%' AND metric LIKE '%:add:%'))",
    ),
    Feed("devices", "devices", lambda _: F.lit(True), "TRUE"),
    Feed("submissions", "submissions", lambda _: F.lit(True), "TRUE"),
    Feed(
        "progress",
        "progress",
        lambda _: F.col("seq") != NOT_STARTED,
        f"seq <> '{NOT_STARTED}'",
    ),
)


def get_table_feeds(table: str) -> list[Feed]:
    """Return the feeds that read from the given tenant table."""
    return [feed for feed in FEEDS if feed.table == table]


def build_pushdown_predicate(table: str, as_of: datetime) -> str:
    """Build a PostgreSQL predicate that matches every row needed by any feed of `table`."""
    bounds = {
        "millis": round(lookback_start(as_of).timestamp()) * 1000,
        "first_day": first_full_day(as_of, REPORT_DAYS),
        # Timestamps are written in their own time zone, where the date may be a day behind UTC.
        "eve": to_utc_date(as_of, REPORT_DAYS + 1),
    }
    return " OR ".join(
        f"({feed.remote.format(**bounds)})" for feed in get_table_feeds(table)
    )


def with_feeds(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Emit each row once per matching `feed`. `overlap` flags every copy after the first."""
    feeds = get_table_feeds(table)
    markers = [feed.marker for feed in feeds if feed.marker]
    if markers:
        prefiltered = df.filter(may_contain(F.col("doc"), *markers))
        candidates = with_json(prefiltered, "parsed", "doc", _DOCUMENT_SCHEMA)
    else:
        candidates = df.filter(reduce(or_, [feed.takes(as_of) for feed in feeds]))
    feed_names = F.array_compact(
        F.array(*[F.when(feed.takes(as_of), feed.name) for feed in feeds])
    )
    exploded = candidates.select(
        *df.columns, F.posexplode(feed_names).alias("overlap", "feed")
    )
    return exploded.withColumn("overlap", F.col("overlap") > 0)
