"""Configuration and permission metrics for each instance, derived from assembled scrapes.

Each scrape row holds its configuration and user counts for a small number of distinct role sets.
Matching them with array functions avoids joining every user to every permission.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import scalars, variants
from fleetpulse.functions.arrays import sort_and_group
from fleetpulse.functions.evaluation import bind_once
from fleetpulse.functions.folding import unfold_json, unfold_key
from fleetpulse.operators.responses import SCRAPE_KEY

# Task rules compiled from declarative configuration contain this module marker.
DECLARATIVE_MARKER = "__esModule"

# Analysis document fields as (output key, metric name, default if the metric is null).
# Dashboards depend on these exact keys and defaults.
ANALYSIS_FIELDS = (
    ("numberOfUsers", "n_users", 0),
    ("numberOfRoles", "n_roles", 0),
    ("numberOfOfflineUser", "n_offline_users", 0),
    ("isDeclarativeConfig", "is_declarative", False),
    ("numberOfConfigurableHierarchyContactTypes", "n_contact_types", "n/a"),
    ("enabledPurging", "purging_enabled", False),
    ("dhisDataSourceCount", "n_dhis_data_sets", False),
    ("uhcEnabled", "uhc_enabled", "disabled"),
    ("numberOfContactForms", "n_contact_forms", "unknown"),
    ("numberOfAppForms", "n_app_forms", "unknown"),
    ("numberOfTargets", "n_targets", "n/a"),
    ("numberOfTaskSchedulesNonDeclarative", "n_task_schedules", "n/a"),
    ("countOfJsonReplications", "n_replications", "n/a"),
    ("countOfJsonRegistrations", "n_registrations", "n/a"),
    ("countOfJsonPatient_reports", "n_patient_reports", "n/a"),
    ("countOfJsonSchedules", "n_schedules", "n/a"),
    ("countOfJsonForms", "n_json_forms", False),
    ("countOfOutboundPushes", "n_outbound", "n/a"),
    ("appSettingRevs", "settings_revs", 0),
    ("formRevs", "form_revs", 0),
)
PERMISSION_PREFIX = "permission."
TRANSITION_PREFIX = "transitions."


def user_counts(scrapes: DataFrame) -> DataFrame:
    """Count live users, their distinct roles and offline users for each configured scrape."""
    return _select_configured_scrapes(scrapes, _user_metrics())


def permission_users(scrapes: DataFrame) -> DataFrame:
    """Count the distinct users granted each configured permission, per scrape."""
    return scrapes.select(*SCRAPE_KEY, F.inline(_permission_counts()))


def form_inventory(scrapes: DataFrame) -> DataFrame:
    """Return contact form, app form and revision totals for each scrape with a form listing."""
    return scrapes.filter(F.col("forms").isNotNull()).select(*SCRAPE_KEY, "forms.*")


def feature_flags(scrapes: DataFrame) -> DataFrame:
    """Return whether each configured scrape uses declarative rules, purging and visit counting."""
    return _select_configured_scrapes(scrapes, _feature_flag_columns())


def config_counts(scrapes: DataFrame) -> DataFrame:
    """Return the sizes of ten config sections and the settings revision per configured scrape."""
    return _select_configured_scrapes(scrapes, _config_size_metrics())


def transition_flags(scrapes: DataFrame) -> DataFrame:
    """Return whether each server-side transition is enabled, per scrape."""
    return scrapes.select(*SCRAPE_KEY, F.inline(_transition_states()))


@cache
def analysis_document() -> Column:
    """Serialise all metrics of an assessed scrape as a flat JSON object.

    The expression is large, so it is cached to avoid rebuilding it for every micro-batch.
    """
    metrics = {
        **_user_metrics(),
        **_feature_flag_columns(),
        **_config_size_metrics(),
        **{
            name: F.col("forms")[name]
            for name in ("n_contact_forms", "n_app_forms", "form_revs")
        },
    }
    # Map false to null so that disabled visit counting is reported with its default value.
    metrics["uhc_enabled"] = F.when(metrics["uhc_enabled"], True)

    def build_entry(key: Column, *candidates: Column) -> Column:
        value = F.coalesce(*[candidate.cast("variant") for candidate in candidates])
        return F.struct(key.alias("key"), value.alias("value"))

    def build_permission_entry(row: Column) -> Column:
        return build_entry(
            F.concat(F.lit(PERMISSION_PREFIX), row["permission"]), row["n_users"]
        )

    def build_transition_entry(row: Column) -> Column:
        state = F.when(row["enabled"], "true").otherwise("")
        return build_entry(F.concat(F.lit(TRANSITION_PREFIX), row["transition"]), state)

    fixed_entries = F.array(
        build_entry(F.lit("url"), F.col("url")),
        build_entry(F.lit("status"), F.lit("ok")),
        *[
            build_entry(F.lit(key), metrics[name], F.lit(default))
            for key, name, default in ANALYSIS_FIELDS
        ],
    )
    entries = F.concat(
        fixed_entries,
        F.transform(_permission_counts(), build_permission_entry),
        F.transform(_transition_states(), build_transition_entry),
    )
    return F.to_json(F.map_from_entries(entries))


def analysis_fields(assessed_scrapes: DataFrame) -> DataFrame:
    """Explode each successful, configured scrape's analysis document into one row per field."""
    valid_scrapes = assessed_scrapes.filter(
        F.col("failure").isNull() & F.col("config").isNotNull()
    )
    documents = valid_scrapes.select(*SCRAPE_KEY, analysis_document().alias("doc"))
    fields = F.explode(F.from_json("doc", "map<string, string>")).alias(
        "field", "value"
    )
    return documents.select(*SCRAPE_KEY, fields)


def _select_configured_scrapes(
    scrapes: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    configured = scrapes.filter(F.col("config").isNotNull())
    return configured.select(
        *SCRAPE_KEY, *[value.alias(name) for name, value in metrics.items()]
    )


def _config_entries(section: str) -> Column:
    """Return the entries of a config object as an array of `(key, value)` structs."""

    def restore_key(entry: Column) -> Column:
        return entry.withField("key", unfold_key(entry["key"], F.col("settings_parts")))

    return F.transform(
        F.map_entries(variants.get_object_map(F.col("config"), section)), restore_key
    )


def _count_role_members(roles: Column, count_field: str) -> Column:
    """Sum `count_field` over the role sets that contain any of `roles`."""
    matching_sets = F.filter(
        "users.role_sets", lambda role_set: F.arrays_overlap(role_set["roles"], roles)
    )
    return F.zeroifnull(
        F.aggregate(
            matching_sets[count_field], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
    )


def _user_metrics() -> dict[str, Column]:
    offline_roles = F.filter(
        _config_entries("roles"), lambda role: variants.truthy(role["value"], "offline")
    )
    assigned_roles = F.array_distinct(F.flatten("users.role_sets.roles"))
    return {
        "n_users": F.zeroifnull("users.n_accounts"),
        "n_roles": F.zeroifnull(F.array_size(assigned_roles)).cast("bigint"),
        "n_offline_users": bind_once(
            offline_roles["key"], lambda roles: _count_role_members(roles, "n_ids")
        ),
    }


def _feature_flag_columns() -> dict[str, Column]:
    config = F.col("config")
    is_declarative = variants.string(config, "tasks.rules").contains(DECLARATIVE_MARKER)
    return {
        "is_declarative": F.coalesce(is_declarative, F.lit(False)),
        "purging_enabled": variants.truthy(config, "purge.fn"),
        "uhc_enabled": variants.truthy(config, "uhc.visit_count"),
    }


def _config_size_metrics() -> dict[str, Column]:
    def count_elements(path: str) -> Column:
        return variants.array_length(F.col("config"), path).cast("bigint")

    def count_keys(path: str) -> Column:
        return variants.count_keys(F.col("config"), path).cast("bigint")

    def null_if_zero(size: Column) -> Column:
        return F.when(size > 0, size)

    return {
        "n_contact_types": count_elements("contact_types"),
        "n_dhis_data_sets": count_elements("dhis_data_sets"),
        "n_json_forms": count_keys("forms"),
        "n_targets": null_if_zero(count_elements("tasks.targets.items")),
        "n_task_schedules": null_if_zero(count_elements("tasks.schedules")),
        "n_replications": null_if_zero(count_elements("replications")),
        "n_registrations": null_if_zero(count_elements("registrations")),
        "n_patient_reports": null_if_zero(count_elements("patient_reports")),
        "n_schedules": null_if_zero(count_elements("schedules")),
        "n_outbound": null_if_zero(count_keys("outbound")),
        "settings_revs": scalars.revision(variants.text(F.col("settings_doc"), "_rev")),
    }


def _permission_counts() -> Column:
    """Build a `(permission, n_users)` array from `{name: roles}` or legacy `[{name, roles}]`."""

    def build_grant(name: Column, position: Column, roles: Column) -> Column:
        granted_roles = variants.strings(roles)
        return F.struct(
            name.alias("name"), position.alias("place"), granted_roles.alias("roles")
        )

    def parse_legacy_grant(row: Column, position: Column) -> Column:
        name = unfold_json(variants.text(row["name"]), F.col("settings_parts"))
        return build_grant(name, position, row["roles"])

    def count_granted_users(grant_group: Column) -> Column:
        last_grant = F.element_at(grant_group, -1)
        n_users = _count_role_members(last_grant["roles"], "n_named")
        return F.struct(
            last_grant["name"].alias("permission"), n_users.alias("n_users")
        )

    legacy_schema = "array<struct<name: variant, roles: variant>>"
    grants = F.coalesce(
        F.transform(
            _config_entries("permissions"),
            lambda row, i: build_grant(row["key"], i, row["value"]),
        ),
        F.transform(
            variants.get(F.col("config"), "permissions", legacy_schema),
            parse_legacy_grant,
        ),
        F.array(),
    )
    named_grants = F.filter(grants, lambda row: row["name"].isNotNull())
    return F.transform(
        sort_and_group(named_grants, lambda row: row["name"]), count_granted_users
    )


def _transition_states() -> Column:
    """Build an array of `(transition, enabled)` structs."""

    def parse_state(entry: Column) -> Column:
        is_enabled = variants.truthy(entry["value"]) & ~variants.truthy(
            entry["value"], "disable"
        )
        return F.struct(entry["key"].alias("transition"), is_enabled.alias("enabled"))

    return F.coalesce(
        F.transform(_config_entries("transitions"), parse_state), F.array()
    )
