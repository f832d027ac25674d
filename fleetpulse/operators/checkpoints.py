"""Daily sync checkpoints that track replication from each live database to the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import scalars, variants
from fleetpulse.functions.json import may_contain, parse_json
from fleetpulse.sources.registry import instances

CHECKPOINT_KEY = ("partner_name", "created", "source")

# The daily checkpoint is the first record of the day in this sort order.
READING_ORDER = ("observed_at", "seq")

NOT_STARTED = "0"


def parse_checkpoints(progress: DataFrame) -> DataFrame:
    """Parse `seq` (`<number>-<token>`) and `source` (`<host>/<database>`) into candidate checkpoints.

    Malformed records and records for syncs that have not started are dropped.
    """
    parsed = progress.filter(F.col("seq") != NOT_STARTED).select(
        "partner_name",
        F.to_date("observed_at").alias("created"),
        scalars.integer(F.substring_index("seq", "-", 1)).alias("seq"),
        F.split_part("source", F.lit("/"), F.lit(2)).alias("source"),
        "observed_at",
    )
    return parsed.dropna(subset=["seq", "source"])


def sync_backlog(
    checkpoints: DataFrame, snapshots: DataFrame, urls: DataFrame
) -> DataFrame:
    """Count unreplicated changes for each checkpoint and snapshot with the same partner and date."""
    doc = F.col("doc")
    databases = variants.get_object_map(
        parse_json(doc, "struct<couchdb: variant>")["couchdb"]
    )
    join_keys = ["partner_name", "created"]
    live_states = (
        snapshots.filter(may_contain(doc, '"update_sequence"'))
        .join(instances(urls), "url_id")
        .withColumn("created", F.to_date("created"))
        .join(checkpoints, join_keys, "left_semi")
        .select(*join_keys, "id", F.explode(databases).alias("database", "state"))
    )
    # Database names in snapshots omit the common prefix and hyphens: main-users-meta -> usersmeta.
    database = F.replace(F.replace(F.col("source"), F.lit("main-")), F.lit("-"))
    joined = live_states.join(
        checkpoints.withColumn("database", database), [*join_keys, "database"]
    )
    live_seq = variants.integer(F.col("state"), "update_sequence")
    return joined.filter(live_seq.isNotNull()).select(
        F.col("id").alias("snapshot_id"),
        *CHECKPOINT_KEY,
        F.try_subtract(live_seq, "seq").alias("backlog"),
    )
