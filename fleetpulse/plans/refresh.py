"""Refresh job: rebuilds the stored dashboard reports and logs each rebuild."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from queue import SimpleQueue
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import format_timestamp_label, to_utc
from fleetpulse.plans.reports import PARSED_FROM, REPORTS, Fleet, Report
from fleetpulse.session import run_concurrently
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.tables import single_row_df
from fleetpulse.sources.warehouse import Warehouse

REFRESHED = "R"

# Builds and stores the named report, and returns its rows.
ReportWriter = Callable[[Warehouse, Fleet, str], DataFrame]

_logger = logging.getLogger(__name__)


class ReportRejectedError(Exception):
    """Raised by a `ReportWriter` that rejects a report and keeps its previous version.

    Downstream reports can still be built from the rejected `candidate`.
    """

    def __init__(self, candidate: DataFrame):
        super().__init__()
        self.candidate = candidate


def refresh_reports(
    warehouse: Warehouse,
    as_of: datetime,
    names: Iterable[str] = tuple(REPORTS),
    label: str | None = None,
    ready: Mapping[str, DataFrame] | None = None,
    store: ReportWriter | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the named reports (all by default) and return the stored rows of those rebuilt.

    A failed report keeps its previous contents and does not block independent reports; its error
    is raised after they finish. Rerunning with the same `label` rebuilds only the reports that
    have not yet been logged under it.

    `ready` provides precomputed inputs, such as extracts, to read instead of the raw tables.
    `store` overrides the default writer, `store_report`.
    """
    reports = [REPORTS[name] for name in dict.fromkeys(names)]
    log = warehouse.history("refresh_log")
    if log.has(label):
        logged_tables = {
            row.view_name for row in log.read(label).select("view_name").collect()
        }
        reports = [report for report in reports if report.table not in logged_tables]
    refresh = _RefreshRun(warehouse, reports, label, store or store_report)
    refresh.run(Fleet(warehouse.read, as_of, ready or {}))
    return refresh.stored


def store_report(warehouse: Warehouse, fleet: Fleet, name: str) -> DataFrame:
    """Fully overwrite one stored report and return its rows."""
    report, df = REPORTS[name], fleet.report(name)
    return warehouse.table(report.table).replace(
        report.laid_out(df), format_timestamp_label(fleet.as_of)
    )


def read_stored_reports(
    warehouse: Warehouse, names: Iterable[str] = tuple(REPORTS)
) -> dict[str, DataFrame]:
    """Read the latest stored version of the named reports (all by default)."""
    readers = {name: warehouse.table(REPORTS[name].table).read for name in names}
    return dict(zip(readers, run_concurrently(warehouse.spark, readers.values())))


class _RefreshRun:
    """A single refresh of several reports, each logged as soon as it completes."""

    def __init__(
        self,
        warehouse: Warehouse,
        reports: Sequence[Report],
        label: str | None,
        store: ReportWriter,
    ):
        self._store = store
        self._warehouse = warehouse
        self._reports = reports
        self._label = label
        self._unlogged: SimpleQueue[Column] = SimpleQueue()
        self._log_lock = Lock()
        self.stored: dict[str, DataFrame] = {}

    def run(self, fleet: Fleet) -> None:
        """Build the reports concurrently. Reports that parse the same table share one scan."""
        names = {report.name for report in self._reports}
        independent_reports = [
            report for report in self._reports if names.isdisjoint(report.inputs)
        ]
        shared_scan_jobs = []
        for table in dict.fromkeys(PARSED_FROM.values()):
            if len(fleet.parses(independent_reports, table)) > 1:
                consumers = [
                    report
                    for report in independent_reports
                    if fleet.parses([report], table)
                ]
                independent_reports = [
                    report for report in independent_reports if report not in consumers
                ]
                shared_scan_jobs.append(
                    partial(self._build_together, fleet, consumers, table)
                )
        run_concurrently(
            self._warehouse.spark,
            [*shared_scan_jobs, *self._jobs(fleet, independent_reports)],
        )

    def _jobs(
        self, fleet: Fleet, reports: Sequence[Report], shared_scan_ns: int = 0
    ) -> list[Callable[[], None]]:
        return [
            partial(self._build, fleet, report, shared_scan_ns) for report in reports
        ]

    def _build_together(
        self, fleet: Fleet, reports: Sequence[Report], table: str
    ) -> None:
        start_ns = time.monotonic_ns()
        with Scratch(self._warehouse.spark) as scratch:
            parsed_fleet = fleet.with_one_pass(reports, table, scratch)
            jobs = self._jobs(parsed_fleet, reports, time.monotonic_ns() - start_ns)
            run_concurrently(self._warehouse.spark, jobs)

    def _build(self, fleet: Fleet, report: Report, shared_scan_ns: int = 0) -> None:
        """Write a report, then its dependents. The logged duration includes any shared scan."""
        start_ns = time.monotonic_ns() - shared_scan_ns
        try:
            report_df = self._store(self._warehouse, fleet, report.name)
        except ReportRejectedError as error:
            report_df = error.candidate
        else:
            self.stored[report.name] = report_df
            self._log(report, fleet.as_of, (time.monotonic_ns() - start_ns) // 1000)
        for dependent in self._reports:
            if report.name in dependent.inputs:
                self._build(fleet.using({report.name: report_df}), dependent)

    def _log(self, report: Report, as_of: datetime, duration_us: int) -> None:
        """Log a rebuild. The log is single-writer, so the lock holder flushes all queued entries."""
        _logger.info("rebuilt %s in %.1f s", report.table, duration_us / 1e6)
        log = self._warehouse.table("refresh_log")
        entry = F.struct(
            *map(F.lit, (report.table, REFRESHED, to_utc(as_of), duration_us))
        )
        self._unlogged.put(entry.cast(f"struct<{log.schema}>"))
        with self._log_lock:
            entries = [self._unlogged.get() for _ in range(self._unlogged.qsize())]
            if entries:
                log.append(
                    single_row_df(log.spark).select(F.inline(F.array(*entries))),
                    self._label,
                )
