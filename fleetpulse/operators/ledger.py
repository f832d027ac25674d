"""Reconcile submitted forms across records, replication info documents and submission rows."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.operators.workers import WORKER_KEY


def record_ledger(
    records: DataFrame, infos: DataFrame, submissions: DataFrame, logins: DataFrame
) -> DataFrame:
    """Return row counts from the three sources and the sync delay per partner and `record_id`.

    A count of 0 means the record is missing from that source in the partner's replica. `has_login`
    is true if any submitter has a login. `delay_seconds` is the time from the earliest
    `reported_at` to the earliest `synced_at`. The sources are unioned and aggregated rather than
    joined, so duplicate IDs cannot cause fan-out.
    """
    login_keys = (
        logins.select(*WORKER_KEY)
        .dropna()
        .distinct()
        .withColumn("has_login", F.lit(True))
    )
    submission_keys = submissions.select(
        "partner_name", F.col("uuid").alias("record_id"), F.col("chw").alias("chw_id")
    )
    sources = {
        "n_records": records,
        "n_infos": infos,
        "n_submissions": join_lookup(submission_keys, login_keys, WORKER_KEY, "left"),
    }
    tagged_dfs = [df.withColumn(name, F.lit(True)) for name, df in sources.items()]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    ledger = (
        union_df.dropna(subset="record_id")
        .groupBy("partner_name", "record_id")
        .agg(
            *[F.count(name).alias(name) for name in sources],
            (F.count("has_login") > 0).alias("has_login"),
            _earliest_second("reported_at"),
            _earliest_second("synced_at"),
        )
    )
    delay = F.unix_seconds("synced_at") - F.unix_seconds("reported_at")
    return ledger.withColumn("delay_seconds", delay)


def _earliest_second(timestamp_col: str) -> Column:
    return F.date_trunc("second", F.min(timestamp_col)).alias(timestamp_col)
