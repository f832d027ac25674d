"""The command line: one subcommand per job, meant to be called by a scheduler."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from fleetpulse.plans import (
    audit,
    capture,
    consolidate,
    cycle,
    declared,
    deliveries,
    extracts,
    guard,
    incremental,
    ingest,
    pickup,
    publish,
    pull,
    refresh,
    upkeep,
    views,
)
from fleetpulse.plans.reports import REPORTS
from fleetpulse.queries.catalog import QUERIES
from fleetpulse.queries.context import AS_OF_SETTING
from fleetpulse.session import build_session
from fleetpulse.sources.databases import Databases
from fleetpulse.sources.registry import EmptyRegistryError
from fleetpulse.sources.schemas import TENANT_SCHEMAS
from fleetpulse.sources.tenants import ConnectorStores, FolderStores
from fleetpulse.sources.warehouse import Warehouse
from fleetpulse.streaming import streams
from fleetpulse.streaming.runner import Pace

_STREAMS = {
    "snapshots": streams.start_snapshots,
    "checkpoints": streams.start_checkpoints,
    "task_counts": streams.start_task_counts,
    "instance_status": streams.start_instance_status,
    "worker_syncs": streams.start_worker_syncs,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options = _build_parser().parse_args(arguments)
        options.run(options)
    except (
        FileNotFoundError,
        EmptyRegistryError,
        pull.UnreadableSourcesError,
    ) as error:
        print(f"fleetpulse: {error}", file=sys.stderr)
        return 1
    return 0


def _cycle(options: argparse.Namespace) -> None:
    """Ingest, capture, refresh and publish. Repeat it with the same --as-of to resume."""
    warehouse = _warehouse(options)
    stores = options.stores
    sizes = cycle.run_cycle(
        warehouse, options.as_of, stores=stores, guarded=options.guarded
    )
    sizes.orderBy("output_name").show(100, truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    """Append the snapshots of newly landed responses."""
    run = (
        deliveries.ingest_deliveries if options.manifests else ingest.ingest_scrape_runs
    )
    run(_warehouse(options))


def _capture(options: argparse.Namespace) -> None:
    """Insert each day's first sync position into the checkpoints."""
    capture.capture_sync_checkpoints(_warehouse(options))


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the stored reports."""
    warehouse = _warehouse(options)
    names = options.only or REPORTS
    ready = extracts.read_stored_extracts(warehouse) if options.from_extracts else None
    if options.guarded:
        guard.refresh_with_validation(
            warehouse, options.as_of, names, ready=ready
        ).show(truncate=False)
    else:
        refresh.refresh_reports(warehouse, options.as_of, names, ready=ready)


def _pull(options: argparse.Namespace) -> None:
    """Fetch the new rows that monitoring needs from the partners' numbered databases."""
    if not isinstance(options.stores, Databases):
        sys.exit("fleetpulse: the connector file names no number_column")
    pull.pull_databases(_warehouse(options), options.stores, options.as_of)


def _pickup(options: argparse.Namespace) -> None:
    """Add the new files in the partners' stores to the extracts, or rebuild those from all files."""
    pickup.pick_up(_warehouse(options), options.stores, options.tables, options.rebuild)


def _update(options: argparse.Namespace) -> None:
    """Pick up the new files in the partners' stores and update the tenant reports."""
    incremental.refresh_incrementally(
        _warehouse(options), options.stores, options.as_of
    )


def _publish(options: argparse.Namespace) -> None:
    """Replace the gauge samples from the stored reports."""
    warehouse = _warehouse(options)
    publish.publish_gauges(warehouse, options.as_of)
    if options.text:
        publish.publish_series(warehouse, options.as_of).select("line").write.text(
            options.text
        )
    if options.exports:
        failures = declared.publish_declared(
            warehouse, options.exports, options.as_of
        ).failures
        if failures:
            sys.exit(
                f"fleetpulse: published all exports but {', '.join(sorted(failures))}"
            )


def _extract(options: argparse.Namespace) -> None:
    """Rebuild the typed extracts of tasks and of documents with errors."""
    extracts.build_extracts(_warehouse(options))


def _consolidate(options: argparse.Namespace) -> None:
    """Copy the active partners' own stores into fleet-wide tables."""
    consolidate.consolidate_tenant_tables(_warehouse(options), options.stores)


def _quarantine(options: argparse.Namespace) -> None:
    """Rebuild the table of documents that cannot be read, identified or dated."""
    upkeep.quarantine_documents(_warehouse(options))


def _reconcile(options: argparse.Namespace) -> None:
    """Rebuild the ledger that traces each submitted form and shows what is missing of it."""
    upkeep.reconcile_records(_warehouse(options))


def _profile(options: argparse.Namespace) -> None:
    """Rebuild the profile of the fields and JSON types that documents hold."""
    upkeep.profile_fields(_warehouse(options))


def _versions(options: argparse.Namespace) -> None:
    """Rebuild the table of snapshot versions, which holds a repeated document once."""
    upkeep.compact_history(_warehouse(options))


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild a range of days in the history of worker engagement."""
    upkeep.backfill_engagement(_warehouse(options), options.first_day, options.last_day)


def _stream(options: argparse.Namespace) -> None:
    """Bring one table up to date with the landed files, or keep it so with --interval."""
    timed = [options.as_of] if options.table == "task_counts" else []
    pace = Pace(options.interval, options.files_per_batch)
    _STREAMS[options.table](_warehouse(options), *timed, pace).awaitTermination()


def _check(options: argparse.Namespace) -> None:
    """List the keys that stand on several rows of a stored report."""
    _write_or_show(
        audit.report_key_violations(refresh.read_stored_reports(_warehouse(options))),
        options,
    )


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the source tables, stored tables and live views."""
    warehouse = _warehouse(options)
    views.register_views(warehouse, options.as_of)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _compact(options: argparse.Namespace) -> None:
    """Merge the small loads of a table that has had many appends, or of all extracts."""
    warehouse = _warehouse(options)
    if options.table is None:
        pickup.compact_extracts(warehouse, TENANT_SCHEMAS)
    elif warehouse.table(options.table).exists():
        warehouse.table(options.table).compact()
    else:
        raise FileNotFoundError(f"no table {options.table} in {warehouse.root}")


def _obsolete(options: argparse.Namespace) -> None:
    """Print the folders that are no longer part of any table and may be removed."""
    warehouse = _warehouse(options)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).obsolete_folders():
            print(folder)


def _query(options: argparse.Namespace) -> None:
    """Run one named query straight on the source tables."""
    spark = build_session()
    spark.conf.set(AS_OF_SETTING, options.as_of.isoformat())
    _write_or_show(QUERIES[options.name](spark, options.source), options)


def _list(options: argparse.Namespace) -> None:
    """Print the named queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:30}{query.__doc__}")


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(), options.source, options.warehouse, options.consolidated
    )


def _connector(path: str) -> ConnectorStores:
    return ConnectorStores(**json.loads(Path(path).read_text(encoding="utf-8")))


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetpulse")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "--source": {"required": True, "help": "folder of input tables"},
        "--warehouse": {"required": True, "help": "existing folder of stored tables"},
        "--consolidated": {
            "action": "store_true",
            "help": "read the copied tenant tables",
        },
        "--stores": {
            "type": FolderStores,
            "help": "folder of the partners' Parquet exports",
        },
        "--connector": {
            "type": _connector,
            "dest": "stores",
            "help": "JSON file that describes the partners' databases",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc),
            "help": "ISO-8601 instant that counts as now (default: the clock)",
        },
        "--guarded": {
            "action": "store_true",
            "help": "refuse reports that have a repeated key",
        },
        "--output": {
            "help": "new Parquet folder for all rows (default: print the first ones)"
        },
    }

    def command(
        run: Callable[[argparse.Namespace], None], *flags: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for flag in flags:
            sub.add_argument(flag, **shared[flag])
        return sub

    def job(
        run: Callable[[argparse.Namespace], None], *flags: str
    ) -> argparse.ArgumentParser:
        return command(run, "--source", "--warehouse", "--consolidated", *flags)

    def add_stores(sub: argparse.ArgumentParser, required: bool) -> None:
        choice = sub.add_mutually_exclusive_group(required=required)
        for flag in ("--stores", "--connector"):
            choice.add_argument(flag, **shared[flag])

    add_stores(job(_cycle, "--as-of", "--guarded"), required=False)
    job(_ingest).add_argument(
        "--manifests", action="store_true", help="read announced files only"
    )
    job(_capture)
    rebuild = job(_refresh, "--as-of", "--guarded")
    rebuild.add_argument("--only", nargs="+", choices=REPORTS, metavar="REPORT")
    rebuild.add_argument(
        "--from-extracts", action="store_true", help="read the typed extracts"
    )
    job(_update, "--as-of").add_argument(
        "--stores", required=True, **shared["--stores"]
    )
    job(_pull, "--as-of").add_argument(
        "--connector", required=True, **shared["--connector"]
    )
    live = job(_pickup)
    live.add_argument("--stores", required=True, **shared["--stores"])
    live.add_argument(
        "--tables", nargs="+", choices=TENANT_SCHEMAS, default=list(TENANT_SCHEMAS)
    )
    live.add_argument(
        "--rebuild", action="store_true", help="start again from all landed files"
    )
    gauges = job(_publish, "--as-of")
    gauges.add_argument("--text", help="new folder for the built-in series as text")
    gauges.add_argument(
        "--exports", type=Path, help="TOML file of further exports to publish"
    )
    job(_extract)
    add_stores(job(_consolidate), required=True)
    job(_quarantine)
    job(_reconcile)
    job(_profile)
    job(_versions)
    backfill = job(_backfill)
    for day in ("first_day", "last_day"):
        backfill.add_argument(day, type=date.fromisoformat)
    stream = job(_stream, "--as-of")
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="keep running, with batches this far apart: '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    job(_check, "--output")
    job(_sql, "--as-of", "--output").add_argument("statement")
    job(_compact).add_argument("table", nargs="?")
    job(_obsolete)
    query = command(_query, "--source", "--as-of", "--output")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    command(_list)
    return parser
