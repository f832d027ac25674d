"""Predict which field workers will stop syncing, based on sync recency and frequency.

The model is a logistic regression trained on point-in-time features: these are computed as of an
earlier reference date, and labelled by whether the worker synced in the following month.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.workers import WORKER_KEY
from fleetpulse.sources.scratch import Scratch, materialize

# Workers are scored if they synced within this many days before the reference date.
ACTIVE_DAYS = 60
OUTCOME_DAYS = 31
# Training dates, in days before the cutoff, chosen so that their labels are known by the cutoff.
TRAINING_OFFSETS = (OUTCOME_DAYS, OUTCOME_DAYS + 15)
ACTIVITY_WINDOWS = (14, 30, ACTIVE_DAYS)
RIDGE_PENALTY = 0.01


def worker_lapse_risk(sync_days: DataFrame, cutoff: date) -> DataFrame:
    """Return the lapse `risk` and actual `lapsed` outcome for each worker active before `cutoff`.

    `risk` depends only on syncs before `cutoff`; `lapsed` is included for model evaluation.
    """
    reference_dates = [
        cutoff,
        *[cutoff - timedelta(days=offset) for offset in TRAINING_OFFSETS],
    ]
    is_cutoff = F.col("day") == cutoff
    is_retained = F.col("next_sync") < F.date_add("day", OUTCOME_DAYS)
    with Scratch(sync_days.sparkSession) as scratch:
        features = scratch.store(_build_worker_features(sync_days, reference_dates))
        examples = features.filter(~is_cutoff).select(
            "features", F.when(is_retained, 0.0).otherwise(1.0).alias("label")
        )
        lapsed = F.col("next_sync").isNull()
        risk = _fit_risk_model(examples)
        return materialize(
            features.filter(is_cutoff).select(
                *WORKER_KEY, lapsed.alias("lapsed"), risk.alias("risk")
            )
        )


def _build_worker_features(
    sync_days: DataFrame, reference_dates: list[date]
) -> DataFrame:
    """Compute `features` and `next_sync` for each reference date and worker active before it."""
    days_ago = F.datediff("day", "synced_on")
    past_sync_age = F.when(days_ago > 0, days_ago)
    recency = F.min(past_sync_age)
    tenure = F.max(past_sync_age)
    n_syncs = F.count(past_sync_age)
    # Expected number of syncs since the last one, assuming a constant sync rate.
    missed_syncs = recency * n_syncs / (tenure - recency + OUTCOME_DAYS)
    window_counts = [F.count_if(past_sync_age <= window) for window in ACTIVITY_WINDOWS]
    features = [F.log1p(value) for value in (recency, missed_syncs, *window_counts)]
    return (
        sync_days.withColumn("day", F.explode(F.lit(reference_dates)))
        .groupBy(*WORKER_KEY, "day")
        .agg(
            recency.alias("silence"),
            F.array(*features).alias("features"),
            F.min(F.when(days_ago <= 0, F.col("synced_on"))).alias("next_sync"),
        )
        .filter(F.col("silence") <= ACTIVE_DAYS)
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression over `features`."""
    n_examples, n_lapsed = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_lapsed in (0, n_examples):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return F.lit((n_lapsed + 1) / (n_examples + 2))
    training_df = examples.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(training_df)
    # Round for reproducible scores: the last digits vary with task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    terms = [F.col("features")[index] * weight for index, weight in enumerate(weights)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
