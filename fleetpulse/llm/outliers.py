"""Robust Mahalanobis distances per group, from minimum-covariance-determinant (MCD) estimates.

The MCD estimate is the mean and covariance of the most concentrated subset of a group, which makes
it robust to outliers. It is computed with the concentration steps (C-steps) of Rousseeuw and Van
Driessen (1999): keep the points nearest to the estimate, refit on them, and repeat while the
determinant decreases. As in Boudt et al. (2020), a ridge term keeps each covariance invertible.
The ridge is 0.1% of the group's robust variances, so distances are invariant to feature scale.

Groups are hierarchical, with separate estimates at every level. Each estimate is shrunk towards its
parent's, more strongly for smaller samples, so the same method works for groups of any size.

All groups are fitted together, without sampling or UDFs. Each step is one partial aggregation into
narrow distance buckets (shells), so a group's points are never sorted or collected.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.algorithms.ordering import get_first_per_key
from fleetpulse.functions.evaluation import evaluate_once
from fleetpulse.sources.scratch import Scratch

log = logging.getLogger(__name__)

SUPPORT_FRACTION = 0.75
RIDGE = 0.001
MAX_STEPS = 30

# Sample sizes at which a group's estimate and its parent's get equal weight. A covariance has more
# parameters than a mean, so it needs more points.
MEAN_POINTS = 8
COVARIANCE_POINTS = 30

# Minimum standard deviation as a fraction of a feature's value, applied even if it is constant.
_MIN_SPREAD = 1e-4

# A fit has converged when a step reduces its determinant by less than this fraction.
_TOLERANCE = 0.01

# Each bucket spans 1% of squared distance, so a group has at most a few thousand buckets.
_SHELLS_PER_LOG_UNIT = 100

_FIT_KEY = ["scope", "start"]


def with_robust_distance(
    df: DataFrame,
    group_cols: Sequence[str],
    dimensions: int,
    scratch: Scratch,
    fallback_stddevs: Sequence[float] | None = None,
    noise_variances: Sequence[Column] | None = None,
) -> DataFrame:
    """Add `distance`: the squared Mahalanobis distance of `vector` from its group's MCD estimate.

    Null group keys form their own group. Vectors are deduplicated before fitting so that duplicates
    cannot dominate the estimate. A null vector has a null distance. The result reads from `scratch`.

    A feature that is zero throughout a group's support has no variance to scale by. Its entry in
    `fallback_stddevs` (default 1) is used instead, weighted by the fraction of zeros.
    `noise_variances` gives each row's sampling variance per feature, which is added to the
    covariance diagonal for that row only.
    """
    # One group key per hierarchy level, from the whole table down to the row's leaf group.
    scopes = [
        F.to_json(F.struct(F.lit(depth).alias("_depth"), *group_cols[:depth]))
        for depth in range(len(group_cols) + 1)
    ]
    vectors_df = (
        df.select(F.array(*scopes).alias("scopes"), "vector").dropna().distinct()
    )
    members_df = scratch.store(
        vectors_df.select("*", F.posexplode("scopes").alias("depth", "scope")).select(
            F.element_at("scopes", -1).alias("own"),
            F.get("scopes", F.col("depth") - 1).alias("wider"),
            "depth",
            "scope",
            "vector",
        )
    )
    estimates_df = _fit_mcd(
        members_df.select("scope", "vector"),
        fallback_stddevs or [1.0] * dimensions,
        scratch,
    )
    levels_df = scratch.store(
        join_lookup(members_df.drop("vector").distinct(), estimates_df, ["scope"])
    )
    shrunk_df = scratch.store(_shrink_estimates(levels_df, dimensions))
    joined_df = join_lookup(
        df.withColumn("own", scopes[-1]), shrunk_df, ["own"], "left"
    )

    def covariance_with_noise(i: int, j: int) -> Column:
        return F.col("covariance")[i][j] + (
            noise_variances[i] if noise_variances and i == j else 0.0
        )

    precision = evaluate_once(
        _invert_matrix(_build_matrix(covariance_with_noise, dimensions), dimensions)[
            "cells"
        ]
    )
    distance = _squared_mahalanobis(dimensions).alias("distance")
    return joined_df.withColumn("precision", precision).select(*df.columns, distance)


def chi_squared_quantile(probability: float, dimensions: int) -> float:
    """Return the chi-squared quantile, using the Wilson-Hilferty (1931) approximation."""
    return (
        dimensions * _wilson_hilferty_distribution(dimensions).inv_cdf(probability) ** 3
    )


def _shrink_estimates(levels_df: DataFrame, dimensions: int) -> DataFrame:
    """Return `mean` and `covariance` per leaf group (`own`), applying shrinkage from the root down.

    A parent's covariance includes the variance between its children, so it is weighted by the
    uncertainty of the child's mean. A child with enough points for a mean but not for a covariance
    uses the pooled within-group covariance of all the parent's children.
    """

    def credibility(n_points: Column, midpoint: int) -> Column:
        return 1 / (1 + (midpoint / n_points) ** 4)

    def shrink_to_parent(parent: Column, child: Column) -> Column:
        mean_weight = credibility(child["n"], MEAN_POINTS)
        cov_weight = credibility(child["n"], COVARIANCE_POINTS)

        def shrunk_entry(i: int, j: int) -> Column:
            child_cov = child["covariance"][i][j]
            parent_cov = parent["covariance"][i][j]
            within_cov = (child["pooled"][i][j] + parent_cov) / (child["weight"] + 1)
            return (
                cov_weight * child_cov
                + (mean_weight - cov_weight) * within_cov
                + (1 - mean_weight) * parent_cov
            )

        mean = F.zip_with(
            parent["mean"],
            child["mean"],
            lambda old, new: old + mean_weight * (new - old),
        )
        return child.withField("mean", mean).withField(
            "covariance", _build_matrix(shrunk_entry, dimensions)
        )

    weight = F.col("n") * credibility(F.col("n"), COVARIANCE_POINTS)
    pooled = _build_matrix(
        lambda i, j: F.sum(weight * F.col("covariance")[i][j]), dimensions
    )
    by_parent = levels_df.dropDuplicates(["scope"]).groupBy("wider")
    pooled_df = by_parent.agg(F.sum(weight).alias("weight"), pooled.alias("pooled"))
    level = F.struct("depth", "n", "mean", "covariance", "weight", "pooled")
    sorted_levels = F.sort_array(F.collect_list(level))
    hierarchy_df = (
        join_lookup(levels_df, pooled_df, ["wider"])
        .groupBy("own")
        .agg(sorted_levels.alias("levels"))
    )
    shrunk = evaluate_once(
        F.aggregate("levels", F.get("levels", 0), shrink_to_parent)
    ).alias("blended")
    return hierarchy_df.select("own", shrunk).select(
        "own", "blended.mean", "blended.covariance"
    )


def _fit_mcd(
    points_df: DataFrame, fallback_stddevs: Sequence[float], scratch: Scratch
) -> DataFrame:
    """Return `n`, `mean` and `covariance` per scope, from the better of two locally optimal fits.

    One fit is initialised with the full covariance of all points, the other with its diagonal.
    """
    dimensions = len(fallback_stddevs)
    moments = _moments(dimensions)
    sum_exprs = [F.sum(moment).alias(name) for name, moment in moments.items()]
    starts_df = (
        points_df.groupBy("scope")
        .agg(*sum_exprs)
        .withColumn("start", F.explode(F.lit([0.0, 1.0])))
    )
    initial_df = starts_df.withColumn("determinant", F.lit(float("inf")))
    initial_cov = _covariance(fallback_stddevs, correlated=F.col("start"))
    fits_df = scratch.store(_update_estimates(initial_df, initial_cov, dimensions))

    # Consistency correction: a truncated normal sample underestimates the full covariance.
    radius = (
        chi_squared_quantile(SUPPORT_FRACTION, dimensions) / (dimensions + 2)
    ) ** (1 / 3)
    covariance = _covariance(
        fallback_stddevs,
        SUPPORT_FRACTION / _wilson_hilferty_distribution(dimensions + 2).cdf(radius),
    )
    bucket = F.floor(
        F.log1p(_squared_mahalanobis(dimensions)) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")
    for _ in range(MAX_STEPS):
        buckets_df = (
            join_lookup(points_df, fits_df, ["scope"])
            .groupBy(*_FIT_KEY, "determinant", bucket)
            .agg(*sum_exprs)
        )
        fits_df = scratch.store(
            _update_estimates(
                _sum_support_moments(buckets_df, moments), covariance, dimensions
            )
        )
        if fits_df.filter("improved").isEmpty():
            break
    else:
        n_unconverged = fits_df.filter("improved").count()
        log.warning(
            "%d covariance fits were still improving after %d steps",
            n_unconverged,
            MAX_STEPS,
        )
    best_df = get_first_per_key(fits_df, ["scope"], ["determinant", "start"])
    return best_df.select("scope", "n", "mean", "covariance")


def _moments(dimensions: int) -> dict[str, Column]:
    """Return the per-row terms that sum to the sufficient statistics for mean and covariance."""
    vector = F.col("vector")
    pairs = combinations_with_replacement(range(dimensions), 2)
    return {
        "n": F.lit(1.0),
        **{f"sum_{i}": vector[i] for i in range(dimensions)},
        **{f"zeros_{i}": (vector[i] == 0).cast("double") for i in range(dimensions)},
        **{f"product_{i}_{j}": vector[i] * vector[j] for i, j in pairs},
    }


def _sum_support_moments(
    buckets_df: DataFrame, moment_cols: Sequence[str]
) -> DataFrame:
    """Sum moments over each fit's nearest `SUPPORT_FRACTION` of points, prorating the last bucket."""
    window = Window.partitionBy(*_FIT_KEY)
    excess = F.sum("n").over(window.orderBy("shell")) - F.ceil(
        SUPPORT_FRACTION * F.sum("n").over(window)
    )
    weighted_df = buckets_df.withColumn(
        "share", F.least(1 - excess / F.col("n"), F.lit(1.0))
    )
    sum_exprs = [
        F.sum(F.col("share") * F.col(name)).alias(name) for name in moment_cols
    ]
    return (
        weighted_df.filter(F.col("share") > 0)
        .groupBy(*_FIT_KEY, "determinant")
        .agg(*sum_exprs)
    )


def _covariance(
    fallback_stddevs: Sequence[float],
    correction: float = 1.0,
    correlated: Column | float = 1.0,
) -> Column:
    """Build the regularised covariance from summed moments. `correlated` scales the off-diagonal."""

    def average(moment: str) -> Column:
        return F.col(moment) / F.col("n")

    def covariance_entry(i: int, j: int) -> Column:
        product = average(f"product_{min(i, j)}_{max(i, j)}")
        sample_cov = correction * (product - average(f"sum_{i}") * average(f"sum_{j}"))
        if i != j:
            return correlated * sample_cov
        variance_floor = (
            average(f"zeros_{i}") * fallback_stddevs[i] ** 2 + product * _MIN_SPREAD**2
        )
        return (1 + RIDGE) * sample_cov + variance_floor

    return _build_matrix(covariance_entry, len(fallback_stddevs))


def _build_matrix(entry_fn: Callable[[int, int], Column], dimensions: int) -> Column:
    indices = range(dimensions)
    return F.array(*[F.array(*[entry_fn(i, j) for j in indices]) for i in indices])


def _update_estimates(
    sums_df: DataFrame, covariance: Column, dimensions: int
) -> DataFrame:
    """Recompute each fit's estimate, with its `precision`, `determinant` and an `improved` flag."""
    mean = [F.col(f"sum_{i}") / F.col("n") for i in range(dimensions)]
    inverse = evaluate_once(_invert_matrix(F.col("covariance"), dimensions))
    inverted_df = sums_df.withColumn("covariance", covariance).withColumn(
        "new", inverse
    )
    return inverted_df.select(
        *_FIT_KEY,
        "n",
        F.array(*mean).alias("mean"),
        "covariance",
        F.col("new.cells").alias("precision"),
        F.col("new.determinant"),
        (F.col("new.determinant") < (1 - _TOLERANCE) * F.col("determinant")).alias(
            "improved"
        ),
    )


def _invert_matrix(matrix: Column, dimensions: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Return a struct of the inverse (`cells`) and the original matrix's `determinant`.
    """

    def eliminate(state: Column, k: Column) -> Column:
        pivot_row = state["cells"][k]

        def update_row(row: Column, i: Column) -> Column:
            def update_entry(value: Column, j: Column) -> Column:
                scaled = F.when(j == k, 1.0).otherwise(pivot_row[j]) / pivot_row[k]
                reduced = F.when(j == k, 0.0).otherwise(value) - row[k] * scaled
                return F.when(i == k, scaled).otherwise(reduced)

            return F.transform(row, update_entry)

        return build_state(
            F.transform(state["cells"], update_row), state["determinant"] * pivot_row[k]
        )

    def build_state(cells: Column, determinant: Column) -> Column:
        return F.struct(cells.alias("cells"), determinant.alias("determinant"))

    return F.aggregate(
        F.lit(list(range(dimensions))), build_state(matrix, F.lit(1.0)), eliminate
    )


def _squared_mahalanobis(dimensions: int) -> Column:
    deviation = [F.col("vector")[i] - F.col("mean")[i] for i in range(dimensions)]
    terms = [
        deviation[i] * deviation[j] * F.col("precision")[i][j] * (1 if i == j else 2)
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return reduce(add, terms)


def _wilson_hilferty_distribution(dimensions: int) -> NormalDist:
    """Return the normal approximation to the cube root of a reduced chi-squared variable."""
    variance = 2 / (9 * dimensions)
    return NormalDist(1 - variance, variance**0.5)
