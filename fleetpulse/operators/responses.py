"""Filter landed HTTP responses by instance access rules, then parse and validate them."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import variants
from fleetpulse.functions.evaluation import evaluate_once
from fleetpulse.functions.json import is_json_object, parse_json, parse_variant
from fleetpulse.sources.registry import enabled_instances

# A scrape is one poll of one instance, with at most one response per resource, plus duplicates.
SCRAPE_KEY = ("run_id", "url_id")

SETTINGS_RESOURCES = ("settings", "design_doc")
RESOURCES = ("ping", "monitoring", "datasources", "users", "forms", *SETTINGS_RESOURCES)

_ACCOUNT_SCHEMA = "struct<_id: string, roles: variant, tombstone: variant>"

# Fields to parse from each list response. All others are skipped, regardless of size or depth.
_LISTING_SCHEMAS = {
    "datasources": (
        "struct<meta: struct<success: variant>, data: struct<datasources: array<struct<id: string>>>>"
    ),
    "users": f"struct<rows: array<struct<doc: {_ACCOUNT_SCHEMA}>>>",
    "forms": "struct<rows: array<struct<id: variant, value: struct<rev: string>>>>",
}


def access_rules() -> dict[str, Column]:
    """Map each resource to a predicate on registry columns that determines if it is fetched."""
    level = F.col("access_level")
    return {
        "ping": F.lit(True),
        "monitoring": F.lit(True),
        "datasources": F.coalesce("dashboard_client_id", F.lit("")) != "",
        "settings": level > 1,
        "design_doc": level > 1,
        "forms": level > 1,
        "users": level > 2,
    }


def is_allowed() -> Column:
    """Check whether the access rules allow a response. The row must include registry columns."""
    rules = [
        F.when(F.col("resource") == name, rule) for name, rule in access_rules().items()
    ]
    return F.coalesce(*rules, F.lit(False))


def filter_allowed_responses(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the responses from enabled instances that pass the access rules."""
    joined_df = responses.join(enabled_instances(urls), "url_id")
    return joined_df.filter(is_allowed()).select(*responses.columns)


def parse_responses(
    responses: DataFrame, resources: Sequence[str] = RESOURCES
) -> DataFrame:
    """Parse the response bodies of `resources` into a `doc` struct and add a `verdict` column.

    Each list resource has a typed field of the same name in `doc`. Both settings resources are
    stored in full and share the `settings` field, which holds the output of `parse_variant`.

    HTTP status is checked only for the public monitoring endpoint. Authenticated endpoints explain
    rejected requests in a JSON body, which is interpreted downstream.
    """
    fields = [name for name in _LISTING_SCHEMAS if name in resources]
    parse_checks = [F.col("doc")[name].isNotNull() for name in fields]
    if not set(SETTINGS_RESOURCES).isdisjoint(resources):
        fields.append("settings")
        parse_checks.append(F.col("doc.settings.value").isNotNull())
    parsed = responses.withColumn(
        "doc", evaluate_once(F.struct(*map(_parse_body, fields)))
    )

    resource = F.col("resource")
    is_monitoring = resource == "monitoring"
    is_http_success = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    is_object = reduce(or_, [*parse_checks, is_json_object(F.col("body"))])
    verdict = (
        F.when(F.col("error").isNotNull(), "no_answer")
        .when(resource == "ping", "ok")
        .when(is_monitoring & ~is_http_success, "http_error")
        .when(
            is_monitoring & F.col("content_type").startswith("text/html"), "no_document"
        )
        .when(~is_object, "bad_json")
    )
    if "datasources" in fields:
        succeeded = variants.truthy(F.col("doc.datasources.meta.success"))
        verdict = verdict.when((resource == "datasources") & ~succeeded, "unsuccessful")
    return parsed.withColumn("verdict", verdict.otherwise("ok"))


def validate_responses(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Return one verdict per allowed response, with an item count for valid list responses."""
    list_paths = [
        "doc.datasources.data.datasources",
        "doc.users.rows",
        "doc.forms.rows",
    ]
    n_items = F.coalesce(*map(F.array_size, list_paths))
    verdicts = parse_responses(filter_allowed_responses(responses, urls)).select(
        *SCRAPE_KEY,
        "resource",
        "verdict",
        F.when(F.col("verdict") == "ok", n_items).cast("bigint").alias("n_items"),
    )
    return verdicts.distinct()


@cache
def _parse_body(field: str) -> Column:
    """Build the parse expression for `field`, cached across jobs and batches as it is large."""
    body, resource = F.col("body"), F.col("resource")
    if field in _LISTING_SCHEMAS:
        matches = resource == field
        parsed = parse_json(body, _LISTING_SCHEMAS[field])
    else:
        matches = resource.isin(*SETTINGS_RESOURCES) & body.rlike(r"^\s*\{")
        parsed = parse_variant(body)
    return F.when(matches & F.col("error").isNull(), parsed).alias(field)
