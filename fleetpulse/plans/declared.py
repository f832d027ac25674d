"""Publish user-defined gauges declared in a TOML file, without changing the library.

    [exports.fleet_tasks]
    query = "SELECT day, sum(failed) AS failed FROM tasks_by_state GROUP BY day"
    labels = ["day"]
    gauges = ["failed"]

Queries are Spark SQL and can reference the stored reports by name, as well as `urls`, which has an
extra `instance` column. The `:as_of` parameter is the publish timestamp. Each gauge is published as
the metric `<name>_<gauge>`.
"""

import logging
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.dates import to_utc
from fleetpulse.operators.gauges import INSTANCE_LABELS, gauge_samples, instance_label
from fleetpulse.plans.refresh import read_stored_reports
from fleetpulse.plans.reports import REPORTS
from fleetpulse.session import run_concurrently
from fleetpulse.sources.scratch import Scratch
from fleetpulse.sources.tables import empty_df
from fleetpulse.sources.warehouse import Warehouse

DECLARED_SAMPLES_TABLE = "declared_samples"

_SAMPLES_SCHEMA = (
    "metric string, partner_name string, instance string, labels string, value double"
)
_NAME_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The stored `samples`, and `failures` mapping each skipped export to its error message."""

    samples: DataFrame
    failures: Mapping[str, str]


def publish_declared(
    warehouse: Warehouse, config_path: Path, as_of: datetime
) -> PublishResult:
    """Overwrite the declared samples table. Built-in samples are stored in a separate table.

    Each export runs in isolation, so a failure, even mid-execution, does not block the others.
    """
    exports = tomllib.loads(config_path.read_text(encoding="utf-8")).get("exports", {})
    tables = set(warehouse.table_names())
    inputs = read_stored_reports(
        warehouse, [name for name in REPORTS if REPORTS[name].table in tables]
    )
    inputs["urls"] = warehouse.read("urls").withColumn("instance", instance_label())
    spark, failures = warehouse.spark, {}

    def run_export(scratch: Scratch, name: str) -> DataFrame:
        try:
            query, labels, gauges = _validate_declaration(name, exports[name])
            return scratch.store(
                _build_samples(
                    _run_query(spark, query, inputs, as_of), name, labels, gauges
                )
            )
        except (ValueError, PySparkException, Py4JJavaError) as error:
            failures[name] = str(error).strip().partition("\n")[0]
            _logger.error("the export %s is left out: %s", name, failures[name])
            return empty_df(spark, _SAMPLES_SCHEMA)

    with Scratch(spark) as scratch:
        results = run_concurrently(
            spark, [partial(run_export, scratch, name) for name in exports]
        )
        samples = reduce(DataFrame.union, results, empty_df(spark, _SAMPLES_SCHEMA))
        return PublishResult(
            warehouse.table(DECLARED_SAMPLES_TABLE).replace(samples), failures
        )


def _validate_declaration(
    name: str, declaration: object
) -> tuple[str, list[str], list[str]]:
    match declaration:
        case {"query": str(query), "gauges": [_, *_] as gauges, **rest} if set(
            rest
        ) <= {"labels"}:
            labels = rest.get("labels", [])
        case _:
            raise ValueError(
                "an export has a query, a list of gauges and perhaps a list of labels"
            )
    columns = [*labels, *gauges] if isinstance(labels, list) else [None]
    if not all(
        isinstance(ident, str) and _NAME_PATTERN.fullmatch(ident)
        for ident in (name, *columns)
    ):
        raise ValueError(
            "exports, labels and gauges are named by letters, digits and underscores"
        )
    if len(set(columns)) < len(columns):
        raise ValueError("a column is declared twice")
    return query, labels, gauges


def _run_query(
    spark: SparkSession, query: str, inputs: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Run `query` as a subquery so it is read-only, with inputs as CTEs to avoid session views."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in inputs)
    escaped = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped}\n)", {"as_of": to_utc(as_of)}, **inputs
    )


def _build_samples(
    df: DataFrame, name: str, labels: list[str], gauges: list[str]
) -> DataFrame:
    if missing := [column for column in (*labels, *gauges) if column not in df.columns]:
        raise ValueError(f"its query gives no column {', '.join(missing)}")
    instance_columns = {
        label: (F.col(label) if label in labels else F.lit(None)).cast("string")
        for label in INSTANCE_LABELS
    }
    extra_labels = [label for label in labels if label not in INSTANCE_LABELS]
    return gauge_samples(df.withColumns(instance_columns), name, extra_labels, gauges)
