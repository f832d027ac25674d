"""Redact embedded source code from settings documents before they are stored."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import variants
from fleetpulse.functions.evaluation import bind_once
from fleetpulse.functions.folding import unfold_json
from fleetpulse.functions.json import parse_variant
from fleetpulse.functions.spelling import with_numbers_unshielded
from fleetpulse.operators.responses import SCRAPE_KEY
from fleetpulse.operators.scrapes import CONFIG_WRAPPERS

# Configuration keys that contain code, which is large and proprietary to the partner.
CODE_KEYS = ("purge.fn", "tasks.rules", "contact_summary")

_CODE_PATHS = sorted(
    f"{wrapper}.{key}" for wrapper in CONFIG_WRAPPERS for key in CODE_KEYS
)


@cache
def redacted_settings() -> Column:
    """Return an assembled scrape's settings JSON without code, preserving number formatting."""

    def redact(doc: Column) -> Column:
        return unfold_json(
            F.to_json(variants.drop_paths(doc["value"], _CODE_PATHS)), doc["parts"]
        )

    original = F.struct(
        F.col("settings_doc").alias("value"), F.col("settings_parts").alias("parts")
    )
    redacted = bind_once(
        F.coalesce(parse_variant(F.col("settings_shielded")), original), redact
    )
    return bind_once(redacted, with_numbers_unshielded)


def redact_settings(scrapes: DataFrame) -> DataFrame:
    """Return the redacted document and removed paths for each scrape with a settings document."""
    doc = F.col("settings_doc")
    removed_paths = [
        F.when(variants.get(doc, path).isNotNull(), path) for path in _CODE_PATHS
    ]
    n_remaining_keys = variants.count_keys(
        variants.drop_paths(F.col("config"), CODE_KEYS)
    )
    return scrapes.filter(doc.isNotNull()).select(
        *SCRAPE_KEY,
        F.col("settings_resource").alias("resource"),
        F.concat_ws(",", *removed_paths).alias("removed"),
        n_remaining_keys.cast("bigint").alias("n_keys"),
        redacted_settings().alias("doc"),
    )
