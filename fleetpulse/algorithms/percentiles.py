"""Discrete percentiles per group. NaN sorts above every number, and nulls are ignored.

Spark's built-in exact percentile collects all of a group's values in one task's memory. This module
first bounds each percentile with a quantile sketch, then sorts only the values within the bounds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup

# Each task shuffles a sketch of about this many values per group, so higher is not always better.
SKETCH_ACCURACY = 1000

_INFINITY = float("inf")


def approximate_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `n_values` and one column per entry of `percentiles` for each key, in a single pass.

    Each estimate is one of the group's values, with a rank error of about 1 / SKETCH_ACCURACY.
    """
    fractions = [percent / 100 for percent in percentiles.values()]
    sketch_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("n_values"),
        F.count(F.when(~F.isnan(value_col), F.col(value_col))).alias("_n_numbers"),
        F.max(F.when(~F.isnan(value_col), F.col(value_col))).alias("_greatest"),
        F.percentile_approx(
            _nan_to_infinity(value_col), fractions, SKETCH_ACCURACY
        ).alias("_estimates"),
    )
    estimates = [
        F.when(
            _percentile_rank(F.lit(percent), F.col("n_values")) > F.col("_n_numbers"),
            float("nan"),
        )
        .otherwise(F.least(F.col("_estimates")[index], "_greatest"))
        .alias(name)
        for index, (name, percent) in enumerate(percentiles.items())
    ]
    return sketch_df.select(*keys, "n_values", *estimates)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact percentiles for each key, with one column per entry of `percentiles`.

    Each result is the value at rank ceil(percent * n / 100), or null for a group with no values.
    `accuracy` affects only performance: about 6n / accuracy distinct values per percentile are
    sorted in one task.
    """
    bounded_df = join_lookup(
        df, _compute_percentile_bounds(df, keys, value_col, percentiles, accuracy), keys
    ).select(*keys, value_col, F.inline("_brackets"))
    # Values below the lower bound collapse into a null row that sorts first and only adds a count.
    value_counts_df = (
        bounded_df.filter(
            F.col("_low").isNull() | (_nan_to_infinity(value_col) <= F.col("_high"))
        )
        .withColumn(
            value_col,
            F.when(_nan_to_infinity(value_col) >= F.col("_low"), F.col(value_col)),
        )
        .groupBy(*keys, "_percent", "_position", value_col)
        .agg(F.count("*").alias("_n"))
    )
    asc_window = Window.partitionBy(*keys, "_percent").orderBy(value_col)
    cumulative_df = value_counts_df.withColumn(
        "_reached", F.sum("_n").over(asc_window) >= F.col("_position")
    )
    return cumulative_df.groupBy(*keys).agg(
        *[
            _value_at_percentile(value_col, percent).alias(name)
            for name, percent in percentiles.items()
        ]
    )


def _value_at_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value that reaches the target rank. Fail the job if out of bounds."""
    reaches_rank = F.col("_reached") & (F.col("_percent") == percent)
    result = F.min(F.when(reaches_rank, F.struct(value_col)))[value_col]
    is_out_of_bounds = result.isNull() & (F.max("_position") > 0)
    return F.when(
        is_out_of_bounds, F.raise_error("a percentile lay outside its bracket")
    ).otherwise(result)


def _compute_percentile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    accuracy: int,
) -> DataFrame:
    """Compute the target rank and the lower and upper value bounds for each key and percentile."""
    # The sketch's rank error is at most n / accuracy. The rest of the margin covers rounding.
    margin = 3 / accuracy
    unique_percents = sorted(set(percentiles.values()))
    bound_fractions = [
        min(1.0, max(0.0, p / 100 + offset))
        for p in unique_percents
        for offset in (-margin, margin)
    ]
    sketch_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("_n"),
        F.percentile_approx(
            _nan_to_infinity(value_col), bound_fractions, accuracy
        ).alias("_edges"),
    )
    bounds = [
        F.struct(
            F.lit(percent).alias("_percent"),
            _percentile_rank(F.lit(percent), F.col("_n")).alias("_position"),
            F.col("_edges")[2 * index].alias("_low"),
            F.col("_edges")[2 * index + 1].alias("_high"),
        )
        for index, percent in enumerate(unique_percents)
    ]
    return sketch_df.select(*keys, F.array(*bounds).alias("_brackets"))


def _nan_to_infinity(value_col: str) -> Column:
    """Replace NaN with infinity, because the sketch cannot sort NaN."""
    return F.nanvl(F.col(value_col), F.lit(_INFINITY))


def _percentile_rank(percent: Column, n: Column) -> Column:
    return F.ceil(percent * n / 100)
