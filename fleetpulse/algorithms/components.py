"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations scales with the logarithm of a component's size rather
than with its diameter.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.sources.scratch import Scratch


def find_connected_components(
    edges_df: DataFrame, scope_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component.

    `edges_df` contains `scope_cols`, `node` and `neighbour`. Nodes in different scopes are
    distinct, and scope columns must not be null. Root nodes have no row of their own. The result
    is backed by `scratch`.
    """
    directed_edges_df = edges_df.filter(F.col("node") != F.col("neighbour")).select(
        *scope_cols,
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("parent"),
    )
    join_keys = [*scope_cols, "parent"]
    converged_dfs = []
    remaining_df = scratch.store(directed_edges_df)
    while True:
        forest_df = scratch.store(
            _small_star(_large_star(remaining_df, scope_cols), scope_cols)
        )
        unconverged_df = scratch.store(_find_unconverged_parents(forest_df, scope_cols))
        if unconverged_df.isEmpty():
            break
        # Most components converge in one or two iterations, so exclude them from later ones.
        converged_dfs.append(forest_df.join(unconverged_df, join_keys, "left_anti"))
        remaining_df = forest_df.join(unconverged_df, join_keys, "left_semi")
    return reduce(DataFrame.unionByName, converged_dfs, forest_df).withColumnRenamed(
        "parent", "root"
    )


def _get_min_parents(edges_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    return edges_df.groupBy(*scope_cols, "node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, halving long paths."""
    grandparents_df = _get_min_parents(edges_df, scope_cols).withColumnRenamed(
        "node", "parent"
    )
    joined_df = join_lookup(edges_df, grandparents_df, [*scope_cols, "parent"], "left")
    return joined_df.select(
        *scope_cols, "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = join_lookup(
        edges_df, _get_min_parents(edges_df, scope_cols), [*scope_cols, "node"]
    )
    return joined_df.select(
        *scope_cols, child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _find_unconverged_parents(
    edges_df: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Return the parents that are not yet the centre of a star spanning a whole component.

    In a converged star, every child has degree 1. A child with a higher degree marks both its
    parents and itself as unconverged.
    """
    endpoints_df = edges_df.unpivot(
        list(scope_cols), ["node", "parent"], "role", "member"
    )
    non_leaf_children_df = (
        endpoints_df.groupBy(*scope_cols, F.col("member").alias("node"))
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("role") == "node").alias("is_child"),
        )
        .filter(F.col("is_child") & (F.col("degree") > 1))
    )
    affected_df = join_lookup(edges_df, non_leaf_children_df, [*scope_cols, "node"])
    return affected_df.select(
        *scope_cols, F.explode(F.array("node", "parent")).alias("parent")
    ).distinct()
