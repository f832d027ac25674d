"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

Each source's target is met in two steps. First, every document is replicated a whole number of
times: once, if the target is 1.4 times the source size. The remainder is sampled to a fixed word
budget. Each document has an inclusion probability, is ranked by random odds divided by its
inclusion odds, and is selected in rank order until the budget is reached.

A source's sampling plan is three numbers, computed from partial aggregates and segmented running
sums. No source is sorted in a single task, and texts are not shuffled if the plan is small enough
to broadcast. Only built-in expressions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.algorithms.joins import join_lookup
from fleetpulse.algorithms.ordering import (
    order_nulls_last,
    quantile_segment,
    with_exclusive_running_sum,
)
from fleetpulse.llm.corpus import pack_row, unpack_rows, words, workspace
from fleetpulse.sources.scratch import materialize

WEIGHT_CYCLE = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2

# Inclusion probability scales with size to this power: 0 is uniform, 1 is proportional to size.
# Above 0 the longest documents, which would add the most variance to the total, are always sampled.
SIZE_EXPONENT = 0.5

_MAX_PROBABILITY = 1 - 1e-15

# At most a quarter of a source's documents fall into one unit of the logarithmic rank.
_SEGMENTS_PER_RANK_UNIT = (64, 65_536)


def with_size(documents: DataFrame) -> DataFrame:
    """Add `size`, the number of words in `text`, which is 0 for null."""
    return documents.withColumn("size", F.size(words("text")).cast("long"))


def allocate_copies(
    df: DataFrame,
    weights: DataFrame | Sequence[float] = WEIGHT_CYCLE,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
    size_exponent: float = SIZE_EXPONENT,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and `copies` to rows with `doc_id`, `source` and `size`.

    `weights` is either a table of `source` and `weight`, where missing sources get weight 0, or a
    sequence assigned round-robin to the sources in code-point order, nulls last. A budget of
    `total_share` times the total size is divided by weight. Each target is capped at `max_copies`
    times the source size, and the excess is redistributed to the other sources. Every source ends
    up within half a document of its target.

    Sampling hashes `seed` and `doc_id`, so it is deterministic. Rows with the same id, source and
    size are sampled together, even if the id is null. Rows with size 0 or null get only the whole
    copies. Existing columns with the output names are replaced, and empty input returns no rows.
    """
    size = F.zeroifnull("size").alias("size")
    rank = _sampling_rank(size_exponent, seed)
    with workspace(df.sparkSession) as scratch:
        sizes = scratch.store(df.select("doc_id", "source", size))
        buckets = scratch.store(
            sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        sources = scratch.store(
            buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
        )
        weighted = scratch.store(_with_source_weights(sources, weights))
        targets = scratch.store(
            _compute_source_targets(weighted, total_share, max_copies)
        )
        plan = scratch.store(_with_inclusion_level(targets, buckets, size_exponent))
        ranked = scratch.store(
            join_lookup(sizes, plan, ["source"]).withColumn("rank", rank)
        )
        plan = materialize(
            join_lookup(plan, _find_cutoff_ranks(ranked), ["source"], "left")
        )

    with_plan = join_lookup(
        df.select("doc_id", "source", size, pack_row()), plan, ["source"]
    )
    sampled_copies = F.zeroifnull((rank <= F.col("last_rank")).cast("int"))
    allocated = with_plan.withColumn("copies", F.col("whole_copies") + sampled_copies)
    return unpack_rows(allocated, "source_size", "target", "copies")


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """Replicate each row, unchanged, by the count that `allocate_copies` assigns with `options`.

    Null and empty texts have size 0. Long texts are included in full or dropped, never truncated.
    """
    sized = with_size(documents.select("doc_id", "source", "text", pack_row())).drop(
        "text"
    )
    allocated = allocate_copies(sized, **options)
    return allocated.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _with_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        return join_lookup(sources, source_weights, ["source"], "left")
    order = order_nulls_last("source")
    with_ones = sources.withColumn("one", F.lit(1))
    ranked = with_exclusive_running_sum(
        with_ones, [], order, [quantile_segment(sources, order)], "one"
    )
    weight_idx = (F.col("before") % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, F.lit(list(weights))[weight_idx].alias("weight")
    )


def _compute_source_targets(
    weighted: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, split into `whole_copies` and words to sample (`wanted`)."""
    buckets = weighted.withColumns(
        {
            "capacity": F.col("source_size") * max_copies,
            "width": F.greatest("weight", F.lit(0.0)),
            "wanted": weighted.agg(F.sum("source_size") * total_share).scalar(),
        }
    )
    level = F.zeroifnull(_solve_water_filling(buckets, []).scalar())
    targets = buckets.withColumn("target", F.least("capacity", level * F.col("width")))
    n_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int")
    remainder = F.col("target") - n_copies * F.col("source_size")
    return targets.select(
        "source",
        "source_size",
        "target",
        n_copies.alias("whole_copies"),
        remainder.alias("wanted"),
    )


def _with_inclusion_level(
    targets: DataFrame, size_buckets: DataFrame, exponent: float
) -> DataFrame:
    """Add `level`, which scales a source's probabilities to sample `wanted` words on average."""
    buckets = join_lookup(size_buckets, targets, ["source"]).withColumns(
        {"capacity": F.col("words"), "width": F.col("words") * F.pow("size", exponent)}
    )
    return join_lookup(
        targets, _solve_water_filling(buckets, ["source"]), ["source"], "left"
    )


def _solve_water_filling(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve sum(least(capacity, level * width)) = `wanted` for `level`, per key.

    Each possible number of saturated buckets gives a candidate level. Wrong candidates are too low,
    so the maximum is the solution. Buckets that saturate at the same level are merged first:
    documents totalling N words have at most sqrt(2N) distinct sizes.
    """
    merged = (
        buckets.filter(F.col("width") > 0)
        .groupBy(*keys, "wanted", F.try_divide("capacity", "width").alias("full_at"))
        .agg(F.sum("capacity").alias("capacity"), F.sum("width").alias("width"))
    )
    window = Window.partitionBy(*keys)
    used_capacity = F.sum("capacity").over(window.orderBy("full_at")) - F.col(
        "capacity"
    )
    unsaturated_width = F.sum("width").over(window.orderBy(F.desc("full_at")))
    candidates = merged.withColumn(
        "level", (F.col("wanted") - used_capacity) / unsaturated_width
    )
    return candidates.groupBy(*keys).agg(F.max("level").alias("level"))


def _sampling_rank(size_exponent: float, seed: int) -> Column:
    """Return log(random odds / inclusion odds), or null if the inclusion probability is zero."""

    def log_odds(probability: Column) -> Column:
        return F.log(probability) - F.log1p(-probability)

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    inclusion_prob = F.zeroifnull(F.col("level") * F.pow("size", size_exponent))
    capped_prob = F.when(
        F.col("size") > 0, F.least(inclusion_prob, F.lit(_MAX_PROBABILITY))
    )
    return log_odds(uniform) - log_odds(capped_prob)


def _find_cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff `last_rank`, where the cumulative size is closest to `wanted`."""
    words_by_rank = (
        ranked.dropna(subset="rank")
        .groupBy(F.struct("source").alias("key"), "wanted", "rank")
        .agg(F.sum("size").alias("words"))
    )
    segments = [
        F.floor(F.col("rank") * resolution) for resolution in _SEGMENTS_PER_RANK_UNIT
    ]
    cumulative = with_exclusive_running_sum(
        words_by_rank, ["key"], ["rank"], segments, "words"
    )
    sample = cumulative.filter(F.col("before") + F.col("words") / 2 <= F.col("wanted"))
    return sample.groupBy(F.col("key.source").alias("source")).agg(
        F.max("rank").alias("last_rank")
    )
