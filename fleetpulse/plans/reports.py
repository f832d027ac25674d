"""The catalogue of stored dashboard reports, and the inputs they are built from."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from fleetpulse.functions.dates import lookback_start
from fleetpulse.operators import (
    devices,
    feedback,
    forms,
    instance_health,
    messaging,
    records,
    replication,
    snapshots,
    tasks,
    workers,
)
from fleetpulse.operators.refresh_log import REPORT_PREFIX
from fleetpulse.sources import documents, registry
from fleetpulse.sources.schemas import TENANT_SCHEMAS
from fleetpulse.sources.scratch import Scratch


@dataclass(frozen=True)
class Report:
    """A report definition: an operator and its named inputs, which `Fleet.get` resolves.

    - `key`: the columns that, with `partner_name`, dashboards expect to be unique
    - `timed`: whether the operator also takes the as-of timestamp
    - `short_named`: whether to add the partner's short name
    - `listing`: whether rows come directly from a scan and are rebalanced into fewer files on write
    """

    operator: Callable[..., DataFrame]
    inputs: Sequence[str]
    key: Sequence[str] = ()
    timed: bool = False
    short_named: bool = False
    listing: bool = False

    @property
    def name(self) -> str:
        """The name used to look up the report."""
        return self.operator.__name__

    @property
    def table(self) -> str:
        """The table name under which the report is stored and logged."""
        return f"{REPORT_PREFIX}_{self.name}"

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Prepare the report for writing, rebalancing it if it is a listing."""
        return df.hint("rebalance") if self.listing else df


def _summary(operator: Callable[..., DataFrame], source: str, *key_cols: str) -> Report:
    """Define the most common report type: one tenant input aggregated over the lookback window."""
    return Report(operator, [source], key_cols, timed=True, short_named=True)


# Maps each input that is parsed from JSON documents to its source table.
PARSED_FROM = {
    **{name: kind.table for name, kind in documents.KINDS.items()},
    **dict.fromkeys(snapshots.READINGS, "snapshots"),
}

_HISTORY_INPUTS = ("snapshots", "urls")
_BACKLOG_INPUTS = ("backlog_readings", "urls")
_LIMIT_INPUTS = ("limit_readings", "urls")
_SYNC_INPUTS = ("submissions", "replications", "logins")

REPORTS = {
    report.name: report
    for report in (
        Report(
            instance_health.sentinel_backlog, _BACKLOG_INPUTS, ["url_id", "reported"]
        ),
        Report(messaging.messaging_daily, ["message_readings", "urls"], ["reported"]),
        Report(
            instance_health.replication_limit, _LIMIT_INPUTS, ["created"], listing=True
        ),
        Report(
            instance_health.datasource_freshness,
            _HISTORY_INPUTS,
            ["snapshot_id"],
            listing=True,
        ),
        Report(workers.last_sync, _SYNC_INPUTS, ["chw_id"], timed=True),
        Report(workers.lapsed_workers, ["last_sync"], ["chw_id"], timed=True),
        Report(feedback.feedback_docs, ["feedback"], ["uuid"], listing=True),
        _summary(records.invalid_docs, "faulty_docs", "day"),
        _summary(records.invalid_doc_errors, "faulty_docs", "day", "code"),
        Report(records.purge_logs, ["purges"], timed=True, listing=True),
        _summary(tasks.tasks_by_state, "tasks", "day", "task"),
        _summary(tasks.tasks_by_user, "tasks", "chw", "task"),
        _summary(forms.form_completions, "telemetry", "form_name"),
        Report(
            devices.initial_replications, ["devices", "partners"], ["date"], timed=True
        ),
        _summary(replication.replication_by_status, "telemetry", "period_start"),
        _summary(replication.replication_failure_reasons, "telemetry", "metric"),
        Report(
            devices.outdated_browsers, ["devices", "unversioned_uploads"], ["user_name"]
        ),
        Report(devices.low_disk_users, ["devices"], ["user_name"]),
    )
}

TENANT_REPORTS = tuple(
    name for name, report in REPORTS.items() if "urls" not in report.inputs
)


@dataclass(frozen=True)
class Fleet:
    """Resolves the fleet's datasets by name for a given `as_of` timestamp.

    `read` loads an input table. `ready` holds materialized results, which are used instead of
    recomputing them.
    """

    read: Callable[[str], DataFrame]
    as_of: datetime
    ready: Mapping[str, DataFrame] = field(default_factory=dict)

    @cached_property
    def partners(self) -> DataFrame:
        """The partner registry."""
        return self.read("partners")

    @property
    def since(self) -> datetime:
        """The start of the lookback window."""
        return lookback_start(self.as_of)

    def get(self, name: str) -> DataFrame:
        """Return the DataFrame for the named report, document kind, reading type or table.

        Tenant data covers active partners only. Tasks and faulty documents are complete only from
        `since` onwards; use `documents.extract` for the full history.
        """
        if name in self.ready:
            return self.ready[name]
        if name in REPORTS:
            report = REPORTS[name]
            as_of_args = [self.as_of] if report.timed else []
            return report.operator(*map(self.get, report.inputs), *as_of_args)
        if name in documents.KINDS:
            kind = documents.KINDS[name]
            return documents.extract(self.get(kind.table), kind, self.since)
        if name in snapshots.READINGS:
            return snapshots.extract_readings(self.get("snapshots"), [name])
        if name in TENANT_SCHEMAS:
            return registry.filter_active_partner_rows(self.read(name), self.partners)
        return self.read(name)

    def report(self, name: str) -> DataFrame:
        """Return the named report with all the columns exposed to dashboards."""
        df = self.get(name)
        return (
            registry.with_short_name(df, self.partners)
            if REPORTS[name].short_named
            else df
        )

    def using(self, precomputed: Mapping[str, DataFrame]) -> "Fleet":
        """Return a copy that reads the `precomputed` results instead of recomputing them."""
        return replace(self, ready={**self.ready, **precomputed})

    def parses(self, reports: Iterable[Report], table: str) -> list[str]:
        """Return the inputs of `reports` still to be parsed from `table`, including duplicates."""
        pending = [
            name
            for report in reports
            for name in report.inputs
            if name not in self.ready
        ]
        return [name for name in pending if PARSED_FROM.get(name) == table]

    def with_one_pass(
        self, reports: Iterable[Report], table: str, scratch: Scratch
    ) -> "Fleet":
        """Return a copy with the JSON in `table` parsed in a single pass for all `reports`."""
        names = list(dict.fromkeys(self.parses(reports, table)))
        if table == "snapshots":
            readings_df = scratch.store(
                snapshots.extract_readings(self.get(table), names)
            )
            return self.using(dict.fromkeys(names, readings_df))
        kinds = [documents.KINDS[name] for name in names]
        return self.using(
            documents.extract_single_pass(self.get(table), kinds, scratch, self.since)
        )
