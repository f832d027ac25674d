"""Validated refresh: a report with duplicate keys is rejected and keeps its previous version."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import format_timestamp_label, parse_timestamp_label
from fleetpulse.operators.integrity import duplicate_keys
from fleetpulse.plans.refresh import ReportRejectedError, refresh_reports
from fleetpulse.plans.reports import REPORTS, Fleet
from fleetpulse.session import run_concurrently
from fleetpulse.sources.tables import single_row_df
from fleetpulse.sources.warehouse import Warehouse

# The columns that, with `partner_name`, must be unique for a report to be published.
UNIQUE_KEYS = {
    "last_sync": ["chw_id"],
    "lapsed_workers": ["chw_id"],
    "feedback_docs": ["uuid"],
    "replication_limit": ["created"],
    "messaging_daily": ["reported"],
    "initial_replications": ["date"],
    "datasource_freshness": ["snapshot_id", "created"],
    "form_completions": ["form_name", "load_count", "complete_count"],
    "replication_failure_reasons": ["metric", "count"],
    "replication_by_status": [
        "period_start",
        "replication_success_count",
        "replication_failure_count",
        "replication_denied_count",
    ],
}

_OUTCOME_SCHEMA = (
    "report_name string, outcome string, n_candidate_rows bigint, n_clashing_keys bigint, "
    "n_clashing_rows bigint, n_rows bigint, stored_as_of timestamp"
)

_logger = logging.getLogger(__name__)


class _Rejection(NamedTuple):
    n_candidate_rows: int
    n_clashing_keys: int
    n_clashing_rows: int


def refresh_with_validation(
    warehouse: Warehouse,
    as_of: datetime,
    names: Iterable[str] = tuple(REPORTS),
    label: str | None = None,
    ready: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Like `refresh_reports`, but stage and fully validate each report before publishing it.

    A key is a duplicate if it contains no nulls and appears in multiple rows. A report with
    duplicate keys is neither published nor recorded in the refresh log. Rejecting a report does
    not block any other report, including those that depend on it.

    Returns each report's `outcome`, the counts for its staged candidate, and the `n_rows` and
    `stored_as_of` of the currently stored version (0 and null if it has never been published).
    """
    names, rejections = list(dict.fromkeys(names)), {}
    with ExitStack() as cleanup_stack:

        def validate_and_publish(
            warehouse: Warehouse, fleet: Fleet, name: str
        ) -> DataFrame:
            report = REPORTS[name]
            report_df = report.laid_out(fleet.report(name))
            candidate = warehouse.table(report.table).stage(
                report_df, format_timestamp_label(as_of)
            )
            cleanup_stack.callback(candidate.discard_unless_published)
            n_keys, n_rows = _count_duplicate_keys(
                candidate.rows, UNIQUE_KEYS.get(name)
            )
            if n_keys:
                _logger.warning(
                    "refused %s: %d keys stand on %d rows", name, n_keys, n_rows
                )
                rejections[name] = _Rejection(candidate.count(), n_keys, n_rows)
                raise ReportRejectedError(candidate.rows)
            return candidate.publish()

        refresh_reports(warehouse, as_of, names, label, ready, validate_and_publish)
    jobs = [
        partial(_build_outcome, warehouse, name, rejections.get(name)) for name in names
    ]
    outcomes = F.array(*run_concurrently(warehouse.spark, jobs))
    return single_row_df(warehouse.spark).select(
        F.inline(outcomes.cast(f"array<struct<{_OUTCOME_SCHEMA}>>"))
    )


def _count_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str] | None
) -> tuple[int, int]:
    """Return the number of duplicate keys and the number of rows that have them.

    Only the key columns are read, and counts are partially aggregated before the shuffle.
    """
    if key_cols is None:
        return 0, 0
    duplicates_df = duplicate_keys("unique", df, key_cols)
    return tuple(duplicates_df.agg(F.count("*"), F.zeroifnull(F.sum("n_rows"))).first())


def _build_outcome(
    warehouse: Warehouse, name: str, refusal: _Rejection | None
) -> Column:
    table = warehouse.table(REPORTS[name].table)
    n_rows = table.count()
    stored_as_of = parse_timestamp_label(table.last_label())
    outcome = ("refused", *refusal) if refusal else ("published", n_rows, 0, 0)
    return F.struct(*map(F.lit, (name, *outcome, n_rows, stored_as_of)))
