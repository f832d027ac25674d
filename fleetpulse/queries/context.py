"""Shared query helpers for the as-of timestamp, input loading and output storage."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.refresh import store_report
from fleetpulse.plans.reports import REPORTS, Fleet
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.tables import Sources
from fleetpulse.sources.warehouse import Warehouse

AS_OF_SETTING = "spark.fleetpulse.asOf"

# A fixed as-of timestamp keeps query results deterministic. The session config can override it.
DEFAULT_AS_OF = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)

# Default start date for backfills.
DEFAULT_FIRST_DAY = date(2023, 9, 15)


def as_of(spark: SparkSession) -> datetime:
    """Return the as-of timestamp: `spark.fleetpulse.asOf` (ISO-8601) if set, else the default."""
    configured = spark.conf.get(AS_OF_SETTING, None)
    return datetime.fromisoformat(configured) if configured else DEFAULT_AS_OF


def load_fleet(spark: SparkSession, data_dir: str) -> Fleet:
    """Return a `Fleet` backed by the tables in `data_dir`."""
    return Fleet(Sources(spark, data_dir).read, as_of(spark))


def inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load tables, document types or reports by name, filtered to active partners."""
    return list(map(load_fleet(spark, data_dir).get, names))


def create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create an empty warehouse under the shared directory, with `data_dir` as its source."""
    return Warehouse(spark, data_dir, Scratch(spark).location)


def build_stored_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build and store one report, with a single pass over `docs`, and return its rows."""
    warehouse = create_warehouse(spark, data_dir)
    fleet = load_fleet(spark, data_dir)
    required_reports = [
        REPORTS[key] for key in (name, *REPORTS[name].inputs) if key in REPORTS
    ]
    with Scratch(spark) as scratch:
        if len(fleet.parses(required_reports, "docs")) > 1:
            fleet = fleet.with_one_pass(required_reports, "docs", scratch)
        return store_report(warehouse, fleet, name)
