"""Pull job: incrementally fetches the rows needed for monitoring from the partners' databases.

Each tenant table has one feed table, partitioned by feed. High-water marks are stored in the same
table as an extra feed, so they are committed in the same load as the rows they cover. An
interrupted run therefore cannot lose or duplicate rows.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.feeds import (
    get_table_feeds,
    build_pushdown_predicate,
    with_feeds,
)
from fleetpulse.plans.consolidate import count_distinct_rows
from fleetpulse.session import run_concurrently
from fleetpulse.sources.databases import Databases, RowRange
from fleetpulse.sources.registry import active_partners
from fleetpulse.sources.schemas import TENANT_SCHEMAS
from fleetpulse.sources.tables import single_row_df
from fleetpulse.sources.tenants import store_addresses
from fleetpulse.sources.warehouse import StoredTable, Warehouse

MARKS = "marks"

_logger = logging.getLogger(__name__)


class UnreadableSourcesError(RuntimeError):
    """Raised when partner tables cannot be read. `reasons` maps (partner, table) to the error."""

    def __init__(self, reasons: Mapping[tuple[str, str], str]):
        names = ", ".join(f"{table} of {partner}" for partner, table in sorted(reasons))
        super().__init__(f"could not read {names}")
        self.reasons = reasons


def pull_databases(warehouse: Warehouse, databases: Databases, as_of: datetime) -> None:
    """Append active partners' new rows to the feeds and advance their high-water marks.

    An unreadable source keeps its high-water mark and does not block the others; it is reported in
    an `UnreadableSourcesError` at the end. Nothing is written if there are no new rows. Rows older
    than the lookback window are skipped permanently, so `as_of` must not decrease between pulls.
    """
    partners = store_addresses(warehouse.read("partners"))

    def pull_table(table: str) -> dict[tuple[str, str], str]:
        high_water_marks = dict(get_high_water_marks(warehouse, table).collect())
        spans = [
            RowRange(row, high_water_marks.get(row.partner_name, 0) + 1)
            for row in partners
        ]
        return _pull_ranges(
            feed_table(warehouse, table), databases, table, spans, as_of
        )

    failures = run_concurrently(
        warehouse.spark, [partial(pull_table, name) for name in TENANT_SCHEMAS]
    )
    if any(failures):
        raise UnreadableSourcesError(
            {key: reason for reasons in failures for key, reason in reasons.items()}
        )


def feed_table(warehouse: Warehouse, table: str) -> StoredTable:
    """Return the feed table for a tenant table."""
    return warehouse.table(f"{table}_feeds")


def get_high_water_marks(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the highest row number seen, as `high_water`, for each `partner` that has had rows."""
    marks_df = feed_table(warehouse, table).read().filter(F.col("feed") == MARKS)
    return marks_df.groupBy("partner").agg(F.max("number").alias("high_water"))


def restore_source_rows(feeds: DataFrame) -> DataFrame:
    """Convert stored feeds back to tenant table rows, deduplicating across overlapping feeds."""
    deduplicated_df = feeds.filter((F.col("feed") != MARKS) & ~F.col("overlap"))
    return deduplicated_df.drop("number", "overlap", "feed")


def feed_census(warehouse: Warehouse) -> DataFrame:
    """Return total and distinct row counts and the high-water mark per feed and active partner.

    The high-water mark is that of the feed's source table. Missing values default to 0.
    """
    partners_df = active_partners(warehouse.read("partners"))

    def get_table_stats(table: str) -> DataFrame:
        feed_name = F.explode(
            F.lit([feed.name for feed in get_table_feeds(table)])
        ).alias("feed")
        feeds_df = feed_table(warehouse, table).read().drop("number", "overlap")
        return (
            partners_df.select(feed_name, F.col("partner_name").alias("partner"))
            .join(
                count_distinct_rows(feeds_df, ["feed", "partner"]),
                ["feed", "partner"],
                "left",
            )
            .join(get_high_water_marks(warehouse, table), "partner", "left")
        )

    stats_df = reduce(DataFrame.union, map(get_table_stats, TENANT_SCHEMAS)).fillna(0)
    partner_name = F.col("partner").alias("partner_name")
    return stats_df.select(
        "feed", partner_name, "n_rows", "n_distinct_rows", "high_water"
    )


def _pull_ranges(
    feeds: StoredTable,
    databases: Databases,
    table: str,
    spans: Sequence[RowRange],
    as_of: datetime,
) -> dict[tuple[str, str], str]:
    """Copy all row ranges in one job. On failure, bisect them to isolate the unreadable ones."""
    try:
        non_empty_spans = databases.occupied(feeds.spark, table, spans) if spans else []
        if non_empty_spans:
            _copy_ranges(feeds, databases, table, non_empty_spans, as_of)
        return {}
    except (PySparkException, Py4JJavaError) as error:
        if len(spans) == 1:
            partner = spans[0].partner.partner_name
            reason = " ".join(str(error).splitlines()[:2])
            _logger.error("could not read %s of %s: %s", table, partner, reason)
            return {(partner, table): reason}
    retry = partial(_pull_ranges, feeds, databases, table, as_of=as_of)
    return retry(spans[: len(spans) // 2]) | retry(spans[len(spans) // 2 :])


def _copy_ranges(
    feeds: StoredTable,
    databases: Databases,
    table: str,
    spans: Sequence[RowRange],
    as_of: datetime,
) -> None:
    source_df = databases.fetch(
        feeds.spark, table, spans, build_pushdown_predicate(table, as_of)
    )
    high_water_marks = F.arrays_zip(
        F.lit([span.partner.partner_name for span in spans]),
        F.lit([span.last for span in spans]),
    )
    marks_df = single_row_df(feeds.spark).select(
        F.inline(high_water_marks).alias("partner", "number"),
        F.lit(MARKS).alias("feed"),
    )
    feeds_df = with_feeds(source_df, table, as_of).unionByName(
        marks_df, allowMissingColumns=True
    )
    feeds.append(feeds_df.hint("rebalance", "feed"), f"pull-{uuid.uuid4().hex[:12]}")
