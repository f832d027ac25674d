"""Explode user listings into one row per account so large listings can be processed in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import variants
from fleetpulse.operators.responses import SCRAPE_KEY, parse_responses


def listed_accounts(responses: DataFrame) -> DataFrame:
    """Parse the `users` responses and explode them with `account_rows`."""
    return account_rows(
        parse_responses(responses.filter(F.col("resource") == "users"), ["users"])
    )


def account_rows(
    parsed: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode user listings into one row per element, keeping one row for responses with none.

    `user_id` and `roles` are set only for `live` accounts. `opens` flags the first row of a usable
    listing. The `passthrough_columns`, populated by other response types, are preserved.
    """
    is_usable = (F.col("resource") == "users") & (F.col("verdict") == "ok")
    exploded = parsed.select(
        *SCRAPE_KEY,
        "fetched_at",
        *passthrough_columns,
        is_usable.alias("usable"),
        F.posexplode_outer("doc.users.rows.doc").alias("position", "account"),
    )
    account = F.col("account")
    is_live = account.isNotNull() & ~variants.truthy(account["tombstone"])
    return exploded.withColumn("live", is_live).select(
        *SCRAPE_KEY,
        "fetched_at",
        *passthrough_columns,
        (F.col("usable") & (F.zeroifnull("position") == 0)).alias("opens"),
        "live",
        F.when(F.col("live"), account["_id"]).alias("user_id"),
        F.when(F.col("live"), variants.strings(account["roles"])).alias("roles"),
    )


def role_members(accounts: DataFrame) -> DataFrame:
    """Return the distinct (role, live user) pairs in each scrape."""
    users = accounts.dropna(subset="user_id")
    return users.select(
        *SCRAPE_KEY, F.explode("roles").alias("role"), "user_id"
    ).distinct()


def summarise_users(
    accounts: DataFrame, extra_aggregates: Sequence[Column]
) -> DataFrame:
    """Compute `extra_aggregates` and a `users` summary (null without a usable listing) per scrape.

    Role sets have low cardinality regardless of user count, so `users` holds only `n_accounts` and
    `role_sets`. Each set has its `roles`, the number of ids with exactly those roles (`n_ids`), and
    how many of those ids are non-empty (`n_named`). An id's roles are the union of the roles of
    its live accounts.
    """
    per_user = accounts.groupBy(*SCRAPE_KEY, "user_id").agg(
        *extra_aggregates,
        F.count_if("opens").alias("n_copies"),
        F.count_if("live").alias("n_live"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("roles")))).alias(
            "roles"
        ),
    )
    per_role_set = per_user.groupBy(*SCRAPE_KEY, "roles").agg(
        *extra_aggregates,
        F.sum("n_copies").alias("n_copies"),
        F.sum("n_live").alias("n_live"),
        F.count("user_id").alias("n_ids"),
        F.count_if(F.col("user_id") != "").alias("n_named"),
    )
    # Duplicate responses repeat every account, so divide by the number of copies.
    n_accounts = F.try_divide(F.sum("n_live"), F.sum("n_copies")).cast("bigint")
    role_sets = F.collect_list(
        F.when(F.size("roles") > 0, F.struct("roles", "n_ids", "n_named"))
    )
    summary = F.struct(n_accounts.alias("n_accounts"), role_sets.alias("role_sets"))
    return per_role_set.groupBy(*SCRAPE_KEY).agg(
        *extra_aggregates, F.when(n_accounts.isNotNull(), summary).alias("users")
    )
