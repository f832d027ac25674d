"""Fleet-wide configuration metrics computed from the stored analysis documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import scalars
from fleetpulse.functions.json import parse_json, text_members, with_paths
from fleetpulse.operators.configuration import PERMISSION_PREFIX, TRANSITION_PREFIX
from fleetpulse.operators.snapshots import (
    Timeline,
    drop_undated,
    get_latest_snapshots,
    filter_by_doctype,
)
from fleetpulse.sources.registry import instances


def declarative_instances(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the instances whose latest analysis reports declarative configuration."""
    latest = with_paths(
        get_latest_snapshots(snapshots, "analysis"),
        {"declarative": "isDeclarativeConfig"},
    )
    return (
        latest.filter(F.col("declarative") == "true")
        .join(instances(urls), "url_id")
        .select("url_id", "url", "partner_name", F.col("created").alias("analysed_at"))
    )


def feature_adoption(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """Count and list the instances currently using outbound push and each transition.

    The instance list collected per feature is bounded by the size of the registry.
    """
    field, value = F.col("field"), F.col("value")
    push_enabled = (field == "countOfOutboundPushes") & (scalars.integer(value) > 0)
    transition_enabled = field.startswith(TRANSITION_PREFIX) & (value == "true")
    features = _get_latest_analysis_fields(snapshots).withColumn(
        "feature", F.when(push_enabled, "outbound_push").when(transition_enabled, field)
    )
    return (
        features.dropna(subset="feature")
        .join(instances(urls), "url_id")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_instances"),
            F.array_join(F.sort_array(F.collect_list("url")), ",").alias("instances"),
        )
    )


def permission_totals(snapshots: DataFrame) -> DataFrame:
    """Count the users across the fleet who currently have each permission."""
    grants = (
        _get_latest_analysis_fields(snapshots)
        .filter(F.col("field").startswith(PERMISSION_PREFIX))
        .select(
            F.substr("field", F.lit(len(PERMISSION_PREFIX) + 1)).alias("permission"),
            scalars.integer(F.col("value")).alias("n_users"),
        )
    )
    return (
        grants.dropna(subset="n_users")
        .groupBy("permission")
        .agg(F.try_sum("n_users").alias("n_users"), F.count("*").alias("n_instances"))
    )


def monthly_deployments(snapshots: DataFrame) -> DataFrame:
    """Count monthly settings deployments and form changes from increases in revision numbers."""
    counters = {"settings_deploys": "appSettingRevs", "form_changes": "formRevs"}
    analyses = drop_undated(filter_by_doctype(snapshots, "analysis"))
    revisions = with_paths(analyses, counters).withColumns(
        {name: scalars.integer(F.col(name)) for name in counters}
    )

    def sum_increases(name: str) -> Column:
        delta = F.col(name).cast("decimal(19, 0)") - F.col(f"previous.{name}")
        return F.sum(F.greatest(delta, F.lit(0))).try_cast("bigint").alias(name)

    return (
        Timeline(analyses)
        .with_previous(revisions, list(counters))
        .groupBy(F.trunc("created", "month").alias("month"))
        .agg(*map(sum_increases, counters))
    )


def config_change_log(snapshots: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive analyses of an instance."""
    doc = F.col("doc")
    previous_doc = F.col("previous.doc")
    is_object = parse_json(doc, "struct<url: string>").isNotNull()
    analyses = drop_undated(filter_by_doctype(snapshots, "analysis"))
    with_previous = Timeline(analyses).with_previous(
        analyses.filter(is_object), ["doc"]
    )
    # Most analyses are identical to the previous one, so filter them out before extracting fields.
    changed = with_previous.filter(doc != previous_doc)

    def pair_values(_: Column, old: Column, new: Column) -> Column:
        return F.struct(old.alias("old"), new.alias("new"))

    paired = F.map_zip_with(text_members(previous_doc), text_members(doc), pair_values)
    fields = changed.select(
        "id", "url_id", "created", F.explode(paired).alias("field", "values")
    )
    return fields.filter(~F.col("values.old").eqNullSafe(F.col("values.new"))).select(
        F.col("id").alias("snapshot_id"),
        "url_id",
        F.col("created").alias("changed_at"),
        "field",
        F.col("values.old").alias("old_value"),
        F.col("values.new").alias("new_value"),
    )


def _get_latest_analysis_fields(snapshots: DataFrame) -> DataFrame:
    """Explode each instance's latest analysis into `url_id, field, value` rows."""
    fields = F.explode(text_members(F.col("doc"))).alias("field", "value")
    return get_latest_snapshots(snapshots, "analysis").select("url_id", fields)
