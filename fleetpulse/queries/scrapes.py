"""Queries on landed responses: validation and each step of the configuration analysis."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import configuration, redaction, responses, scrapes, users
from fleetpulse.operators.responses import SETTINGS_RESOURCES
from fleetpulse.queries.context import inputs
from fleetpulse.sources.registry import require_instances


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each response permitted by its instance's access level."""
    responses_df, urls = inputs(spark, data_dir, "responses", "urls")
    return responses.validate_responses(responses_df, require_instances(urls))


def scrape_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape's status and, for failures, the step that failed."""
    return scrapes.scrape_status(_load_assessed_scrapes(spark, data_dir))


def redact_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scrape's settings document with embedded code redacted."""
    return redaction.redact_settings(
        _load_assembled_scrapes(spark, data_dir, *SETTINGS_RESOURCES)
    )


def role_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role assignments of live users in each scrape."""
    return users.role_members(
        users.listed_accounts(*inputs(spark, data_dir, "responses"))
    )


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live users, assigned roles and offline users per scrape."""
    return configuration.user_counts(
        _load_assembled_scrapes(spark, data_dir, "users", *SETTINGS_RESOURCES)
    )


def permission_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per scrape and permission."""
    return configuration.permission_users(
        _load_assembled_scrapes(spark, data_dir, "users", *SETTINGS_RESOURCES)
    )


def form_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contact and app forms and sum their revisions per scrape."""
    return configuration.form_inventory(
        _load_assembled_scrapes(spark, data_dir, "forms")
    )


def feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags for declarative configuration, purging and visit counting per scrape."""
    return configuration.feature_flags(
        _load_assembled_scrapes(spark, data_dir, *SETTINGS_RESOURCES)
    )


def config_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of ten configuration sections and the settings revision per scrape."""
    return configuration.config_counts(
        _load_assembled_scrapes(spark, data_dir, *SETTINGS_RESOURCES)
    )


def transition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which server-side transitions are enabled in each scrape."""
    return configuration.transition_flags(
        _load_assembled_scrapes(spark, data_dir, *SETTINGS_RESOURCES)
    )


def analysis_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis document fields for each successful scrape."""
    return configuration.analysis_fields(_load_assessed_scrapes(spark, data_dir))


def _load_assembled_scrapes(
    spark: SparkSession, data_dir: str, *resources: str
) -> DataFrame:
    return scrapes.assemble_scrapes(*inputs(spark, data_dir, "responses"), resources)


def _load_assessed_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrapes.assess_scrapes(*inputs(spark, data_dir, "responses", "urls"))
