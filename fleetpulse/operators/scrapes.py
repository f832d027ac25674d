"""Aggregate the responses of each scrape into one row and determine the scrape's status."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import scalars, variants
from fleetpulse.functions.evaluation import evaluate_once
from fleetpulse.functions.json import parse_json
from fleetpulse.functions.spelling import escape_numbers
from fleetpulse.operators.responses import (
    RESOURCES,
    SCRAPE_KEY,
    SETTINGS_RESOURCES,
    access_rules,
    is_allowed,
    parse_responses,
)
from fleetpulse.operators.users import account_rows, summarise_users
from fleetpulse.sources.registry import enabled_instances

# Keys that may hold the configuration in a settings document, in order of precedence.
CONFIG_WRAPPERS = ("app_settings", "settings")

DELETED_FORM_SUFFIX = "____tombstone"
CONTACT_FORM_PREFIX = "form:contact:"


def assemble_scrapes(
    responses: DataFrame, resources: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate responses into one row per scrape, optionally limited to `resources`.

    Each body is parsed once and pruned to the fields needed downstream before the shuffle.
    Responses are deduplicated. Besides the key and `created`, each row has the following columns
    for the selected resources, which are null if there is no usable response:

    - `<resource>_answer`: the `verdict`, `http_status` and `error` of any response except `users`
    - `monitoring`, `datasources`: the JSON text to be stored
    - `users`: live user counts by role set (see `summarise_users`)
    - `forms`: the form counts and the sum of their revisions
    - `settings_doc`, `settings_resource`: the settings document and its source resource
    - `settings_parts`: any parts that had to be split out of the document
    - `settings_shielded`: its text with numbers escaped, if variant parsing would reformat any
    - `config`: the configuration inside that document
    """
    if resources is not None:
        responses = responses.filter(F.col("resource").isin(*resources))
    selected = RESOURCES if resources is None else resources
    others = [resource for resource in selected if resource != "users"]
    columns = {
        name: value
        for resource in others
        for name, value in _resource_columns(resource).items()
    }
    parsed = parse_responses(responses, selected).withColumns(columns)
    aggregates = [F.first(name, ignorenulls=True).alias(name) for name in columns]
    aggregates.append(F.max("fetched_at").alias("fetched_at"))
    if "users" in selected:
        scrapes = summarise_users(account_rows(parsed, list(columns)), aggregates)
    else:
        scrapes = parsed.groupBy(*SCRAPE_KEY).agg(*aggregates)
    scrapes = scrapes.withColumnRenamed("fetched_at", "created")
    return (
        resolve_settings(scrapes)
        if set(SETTINGS_RESOURCES) <= set(selected)
        else scrapes
    )


def resolve_settings(scrapes: DataFrame) -> DataFrame:
    """Resolve settings from `settings`, falling back to `design_doc` for older instances."""
    sources = [F.when(F.col(name).isNotNull(), name) for name in SETTINGS_RESOURCES]
    settings = F.coalesce(*SETTINGS_RESOURCES)
    resolved = scrapes.withColumns(
        {
            "settings_doc": settings["value"],
            "settings_parts": settings["parts"],
            "settings_shielded": settings["shielded"],
            "settings_resource": F.coalesce(*sources),
        }
    ).drop(*SETTINGS_RESOURCES)
    doc = F.col("settings_doc")
    config_candidates = [
        F.when(variants.is_object(doc, key), variants.get(doc, key))
        for key in CONFIG_WRAPPERS
    ]
    return resolved.withColumn("config", evaluate_once(F.coalesce(*config_candidates)))


def assess_scrapes(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Assemble the scrapes of enabled instances and add registry columns and `failure`.

    `failure` is null on success. Otherwise it holds the first failed `step` and a `status` message.
    """
    registry = enabled_instances(urls)
    # Skip parsing responses outside the instance's access level, but keep their rows because they
    # still contribute to the scrape timestamp.
    masked_responses = responses.join(registry, "url_id").withColumn(
        "body", F.when(is_allowed(), F.col("body"))
    )
    scrapes = assemble_scrapes(masked_responses).join(registry, "url_id")
    return scrapes.withColumn("failure", _first_failure())


def scrape_status(scrapes: DataFrame) -> DataFrame:
    """Classify each assessed scrape as `ok`, `error` (unreachable) or `crash` (other failures)."""
    step = F.col("failure.step")
    outcome = (
        F.when(step.isNull(), "ok").when(step == "ping", "error").otherwise("crash")
    )
    return scrapes.select(
        *SCRAPE_KEY,
        outcome.alias("outcome"),
        step.alias("failed_step"),
        F.coalesce("failure.status", F.lit("ok")).alias("status"),
    )


def _extract_datasources(doc: Column) -> Column:
    has_datasources = doc["datasources"]["data"]["datasources"].isNotNull()
    raw_payload = parse_json(F.col("body"), "struct<data: struct<datasources: string>>")
    return F.when(has_datasources, raw_payload["data"]["datasources"])


def _extract_design_doc(doc: Column) -> Column:
    escaped_body = F.nullif(escape_numbers(F.col("body")), F.col("body"))
    return doc["settings"].withField("shielded", escaped_body)


def _extract_settings(doc: Column) -> Column:
    return F.when(
        ~variants.truthy(doc["settings"]["value"], "error"), _extract_design_doc(doc)
    )


def _compute_form_totals(doc: Column) -> Column:
    rows = doc["forms"]["rows"]
    typed_rows = F.transform(
        rows, lambda row: row.withField("id", variants.string(row["id"]))
    )
    forms = F.filter(typed_rows, lambda row: ~row["id"].endswith(DELETED_FORM_SUFFIX))

    def build_totals(
        n_contact_forms: Column, n_app_forms: Column, revisions: Column
    ) -> Column:
        return F.struct(
            n_contact_forms.cast("bigint").alias("n_contact_forms"),
            n_app_forms.cast("bigint").alias("n_app_forms"),
            revisions.cast("bigint").alias("form_revs"),
        )

    def add_form(acc: Column, form: Column) -> Column:
        is_contact = form["id"].startswith(CONTACT_FORM_PREFIX).cast("int")
        return build_totals(
            acc["n_contact_forms"] + is_contact,
            acc["n_app_forms"] + 1 - is_contact,
            F.try_add(acc["form_revs"], scalars.revision(form["value"]["rev"])),
        )

    zero_totals = build_totals(*[F.lit(0)] * 3)
    null_totals = build_totals(*[F.lit(None)] * 3)
    return F.coalesce(F.aggregate(forms, zero_totals, add_form), null_totals)


# Maps each resource to a function that extracts its value from a usable response's parsed body.
_RESOURCE_EXTRACTORS: dict[str, Callable[[Column], Column]] = {
    "monitoring": lambda _: F.col("body"),
    "datasources": _extract_datasources,
    "forms": _compute_form_totals,
    "settings": _extract_settings,
    "design_doc": _extract_design_doc,
}


@cache
def _resource_columns(resource: str) -> dict[str, Column]:
    """Return the columns that a response for `resource` contributes to its scrape."""
    is_resource = F.col("resource") == resource
    columns = {
        f"{resource}_answer": F.when(
            is_resource, F.struct("verdict", "http_status", "error")
        )
    }
    if resource in _RESOURCE_EXTRACTORS:
        columns[resource] = F.when(
            is_resource & (F.col("verdict") == "ok"),
            _RESOURCE_EXTRACTORS[resource](F.col("doc")),
        )
    return columns


@cache
def _first_failure() -> Column:
    required = access_rules()

    def get_verdict(resource: str) -> Column:
        return F.coalesce(f"{resource}_answer.verdict", F.lit("no_answer"))

    def is_unusable(resource: str) -> Column:
        return required[resource] & (get_verdict(resource) != "ok")

    def is_missing(column: str) -> Column:
        return required["settings"] & F.col(column).isNull()

    ping_error = F.col("ping_answer.error")
    monitoring_verdict = get_verdict("monitoring")
    datasources_verdict = get_verdict("datasources")
    checks = [
        ("ping", ping_error.isNotNull(), F.format_string("error: %s", ping_error)),
        (
            "monitoring",
            monitoring_verdict == "http_error",
            F.format_string(
                "crash: Error response: %s", "monitoring_answer.http_status"
            ),
        ),
        (
            "monitoring",
            ~monitoring_verdict.isin("ok", "no_document"),
            F.format_string(
                "crash: monitoring response unusable (%s)", monitoring_verdict
            ),
        ),
        (
            "datasources",
            is_unusable("datasources"),
            F.format_string(
                "crash: data source listing unusable (%s)", datasources_verdict
            ),
        ),
        (
            "users",
            required["users"] & F.col("users").isNull(),
            F.lit("crash: user listing unusable"),
        ),
        (
            "settings",
            is_missing("settings_doc") & F.col("settings_resource").isNotNull(),
            F.lit("crash: settings document over 128 MiB"),
        ),
        ("settings", is_missing("settings_doc"), F.lit("crash: no settings document")),
        ("forms", is_unusable("forms"), F.lit("crash: form listing unusable")),
        (
            "analysis",
            is_missing("config"),
            F.lit("crash: settings hold no configuration"),
        ),
    ]
    return F.coalesce(
        *[
            F.when(failed, F.struct(F.lit(step).alias("step"), status.alias("status")))
            for step, failed, status in checks
        ]
    )
