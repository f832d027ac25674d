"""Device counts, health and user metrics derived from telemetry uploads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.components import find_connected_components
from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.algorithms.ordering import get_last_per_key, order_nulls_last
from fleetpulse.functions import scalars
from fleetpulse.functions.dates import REPORT_DAYS, to_utc_date
from fleetpulse.sources.registry import active_partners
from fleetpulse.sources.scratch import Scratch, materialize

USER_KEY = ("partner_name", "user_name")
DEVICE_KEY = ("partner_name", "device_id")

# Pattern for the Chrome major version in a user agent, and the minimum supported versions. App
# builds that report their version as `unknown` require a newer browser.
CHROME_VERSION_PATTERN = r"Chrome/(\d{2,3})"
REQUIRED_CHROME = 52
REQUIRED_CHROME_UNVERSIONED = 71

LOW_DISK_MB = 250
BYTES_PER_MB = 1_000_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def initial_replications(
    devices: DataFrame, partners: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Count device reports per active partner and day of the lookback window (inclusive)."""
    return sum_daily_counts(report_counts(devices), partners, as_of, days)


def report_counts(devices: DataFrame) -> DataFrame:
    """Count reports with a non-null device ID per partner and date."""
    grouped = devices.groupBy("partner_name", F.col("period_start").alias("date"))
    return grouped.agg(F.count("device_id").alias("reports"))


def sum_daily_counts(
    counts: DataFrame, partners: DataFrame, as_of: datetime, days: int = REPORT_DAYS
) -> DataFrame:
    """Sum `report_counts` per active partner and day of the lookback window, zero-filling gaps."""
    start_date = to_utc_date(as_of, days)
    end_date = to_utc_date(as_of)
    date_spine = active_partners(partners).select(
        "partner_name",
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("date"),
        F.lit(0).alias("reports"),
    )
    return (
        date_spine.unionByName(
            counts.filter(F.col("date").between(start_date, end_date))
        )
        .groupBy("partner_name", "date")
        .agg(F.sum("reports").alias("count_initial_replications"))
    )


def latest_devices(devices: DataFrame) -> DataFrame:
    """Return each user's latest report, with the columns required by `outdated_browsers`."""
    order_cols = ["period_start", "telemetry_doc_id", "user_agent"]
    return get_last_per_key(
        devices.select(*USER_KEY, *order_cols), USER_KEY, order_nulls_last(*order_cols)
    )


def outdated_browsers(devices: DataFrame, unversioned_uploads: DataFrame) -> DataFrame:
    """Return users whose latest device runs an older browser than their app requires."""
    chrome_version = F.regexp_extract("user_agent", CHROME_VERSION_PATTERN, 1).try_cast(
        "int"
    )
    candidates = (
        latest_devices(devices)
        .withColumn("chrome_version", chrome_version)
        .filter(
            F.col("chrome_version") < max(REQUIRED_CHROME, REQUIRED_CHROME_UNVERSIONED)
        )
    )
    unversioned_lookup = (
        unversioned_uploads.dropna().distinct().withColumn("unversioned", F.lit(True))
    )
    required_version = F.when(
        F.col("unversioned"), REQUIRED_CHROME_UNVERSIONED
    ).otherwise(REQUIRED_CHROME)
    return (
        join_lookup(
            candidates, unversioned_lookup, ["partner_name", "telemetry_doc_id"], "left"
        )
        .select(
            *USER_KEY,
            "chrome_version",
            required_version.alias("required_chrome_version"),
        )
        .filter(F.col("chrome_version") < F.col("required_chrome_version"))
    )


def low_disk_users(devices: DataFrame, max_mb: int = LOW_DISK_MB) -> DataFrame:
    """Return each user's latest reading of at most `max_mb` free, even if space was later freed."""
    return latest_low_readings(devices, max_mb).select(
        *USER_KEY, _free_mb().alias("free_storage_mb")
    )


def latest_low_readings(devices: DataFrame, max_mb: int = LOW_DISK_MB) -> DataFrame:
    """Return each user's latest low-disk report, with the columns required by `low_disk_users`."""
    order_cols = ["period_start", "telemetry_doc_id"]
    low_readings = devices.select(*USER_KEY, *order_cols, "storage_free").filter(
        _free_mb() <= max_mb
    )
    return get_last_per_key(
        low_readings, USER_KEY, [*order_nulls_last(*order_cols), -_free_mb()]
    )


def approx_active_devices(devices: DataFrame) -> DataFrame:
    """Estimate monthly active users and devices per partner and fleet-wide (null partner).

    Identifiers are scoped to a partner, so fleet totals are the sums of the per-partner counts.
    """

    def estimate_distinct(col_name: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    metrics = {
        "n_reports": F.count("*"),
        "n_users": estimate_distinct("user_name"),
        "n_devices": estimate_distinct("device_id"),
    }
    monthly_counts = (
        devices.filter(F.col("period_start").isNotNull())
        .groupBy("partner_name", F.trunc("period_start", "month").alias("month"))
        .agg(*[value.alias(name) for name, value in metrics.items()])
    )
    grouped = monthly_counts.groupingSets(
        [["partner_name", "month"], ["month"]], "partner_name", "month"
    )
    return grouped.agg(*[F.sum(name).alias(name) for name in metrics])


def shared_device_groups(devices: DataFrame) -> DataFrame:
    """Group each partner's users into connected components linked by shared devices.

    Each user is linked only to the minimum user name on each of their devices, so a device ID
    cloned onto n phones adds O(n) edges instead of O(n^2).
    """
    user_devices = (
        devices.select(*USER_KEY, "device_id").dropna(subset="user_name").distinct()
    )
    with Scratch(devices.sparkSession) as scratch:
        return materialize(_build_user_groups(scratch.store(user_devices), scratch))


def _free_mb() -> Column:
    return F.call_function(
        "div", scalars.integer(F.col("storage_free")), F.lit(BYTES_PER_MB)
    )


def _build_user_groups(user_devices: DataFrame, scratch: Scratch) -> DataFrame:
    known_devices = user_devices.dropna(subset="device_id")
    min_user_per_device = known_devices.groupBy(*DEVICE_KEY).agg(
        F.min("user_name").alias("neighbour")
    )
    edges = join_lookup(
        known_devices, min_user_per_device, DEVICE_KEY
    ).withColumnRenamed("user_name", "node")
    components = find_connected_components(
        edges, ["partner_name"], scratch
    ).withColumnRenamed("node", "user_name")

    # Attribute each device to its minimum user name so that it is counted in exactly one group.
    attributed_devices = min_user_per_device.select(
        "partner_name", F.col("neighbour").alias("user_name"), "device_id"
    )
    users = (
        attributed_devices.unionByName(
            user_devices.select(*USER_KEY), allowMissingColumns=True
        )
        .groupBy(*USER_KEY)
        .agg(F.count("device_id").alias("n_anchored"))
    )
    members = join_lookup(users, components, USER_KEY, "left").withColumn(
        "group_id", F.coalesce("root", "user_name")
    )
    group_key = ["partner_name", "group_id"]
    group_sizes = members.groupBy(*group_key).agg(
        F.count("*").alias("n_users"), F.sum("n_anchored").alias("n_devices")
    )
    return join_lookup(members, group_sizes, group_key).select(
        *USER_KEY, "group_id", "n_users", "n_devices"
    )
