"""First, last and adjacent rows per key, without sorting all of a key's rows in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.arrays import count_below
from fleetpulse.sources.scratch import Scratch

Order = Sequence[Column | str]

SEGMENTS_PER_PARTITION = 4
SAMPLED_ROWS_PER_SEGMENT = 16


def order_nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions for `columns` that place nulls last instead of first."""
    return [expr for name in columns for expr in (F.col(name).isNull(), F.col(name))]


def get_first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_row_per_key(F.min_by, df, keys, order_by)


def get_last_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_row_per_key(F.max_by, df, keys, order_by)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
) -> DataFrame:
    # With partial aggregation, each task shuffles only one row per key.
    payload = F.struct(*[name for name in df.columns if name not in keys])
    selected_df = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_picked")
    )
    return selected_df.select(*keys, "_picked.*")


def quantile_segment(df: DataFrame, order_by: Order) -> Column:
    """Return a segment ID expression that splits `df` into similarly sized ranges of `order_by`.

    `order_by` must contain numeric or string columns that uniquely identify a row. Boundaries are
    quantiles of a sample, so segments are balanced for any value distribution. The sample size
    scales with the number of shuffle partitions, not the row count.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = n_partitions * SEGMENTS_PER_PARTITION * SAMPLED_ROWS_PER_SEGMENT
    sort_cols = [F.col(col) if isinstance(col, str) else col for col in order_by]
    sort_key = F.struct(
        *[col.alias(f"part_{index}") for index, col in enumerate(sort_cols)]
    )

    n_rows = df.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    sample_df = df.filter(F.pmod(F.xxhash64(sort_key), n_rows) < sample_size)
    sorted_keys = F.sort_array(F.collect_set(sort_key))
    quantiles = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLED_ROWS_PER_SEGMENT == 0
    )
    bounds_df = sample_df.agg(quantiles.alias("cuts"))
    # Serialize the boundaries to JSON so they become a single literal in the query plan.
    bounds_json = bounds_df.select(F.to_json("cuts")).first()[0]
    return count_below(
        F.from_json(F.lit(bounds_json), bounds_df.schema["cuts"].dataType), sort_key
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    segments: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's preceding row, or null for its first.

    `segments`, listed from coarse to fine, split each key's rows into contiguous ranges of
    `order_by`, such as hours. The lag is computed within the finest segment, and only each
    segment's first and last rows are passed to the next coarser level.
    """
    payload = F.struct(*columns)
    if not segments:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("previous", F.lag(payload).over(key_window))

    *coarser_segments, finest_segment = segments
    lag_col = f"_previous_at_level_{len(segments)}"
    segment_window = Window.partitionBy(*keys, "_segment").orderBy(*order_by)
    lagged_df = df.withColumn("_segment", finest_segment).withColumns(
        {
            lag_col: F.lag(payload).over(segment_window),
            "_closes": F.lead(F.lit(False), 1, True).over(segment_window),
        }
    )
    is_first = F.col(lag_col).isNull()
    resolved_df = lagged_df.filter(~is_first).select(
        *df.columns, F.col(lag_col).alias("previous")
    )
    boundary_df = lagged_df.filter(is_first | F.col("_closes")).select(
        *df.columns, lag_col
    )
    first_rows_df = (
        with_previous(boundary_df, keys, order_by, coarser_segments, columns)
        .filter(is_first)
        .drop(lag_col)
    )
    return resolved_df.unionByName(first_rows_df)


def with_least_later(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    segments: Sequence[Column],
    value_col: str,
) -> DataFrame:
    """Add `later`: the minimum of `value_col` over the key's following rows, or null if none.

    See `with_previous` for `segments`. Segments and keys must not be null. Each row uses the
    remaining rows in its finest segment, plus one aggregated row covering all later segments.
    """
    segment_cols = [f"_segment_{level}" for level in range(len(segments))]
    desc_window = Window.partitionBy(*keys, *segment_cols).orderBy(
        *map(F.desc, order_by)
    )
    local_min = F.min(value_col).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    if not segments:
        return df.withColumn("later", local_min)

    segmented_df = df.withColumns(dict(zip(segment_cols, segments)))
    mins_df = segmented_df.groupBy(*keys, *segment_cols).agg(
        F.min(value_col).alias(value_col)
    )
    later_mins_df = with_least_later(
        mins_df, keys, segment_cols[-1:], list(map(F.col, segment_cols[:-1])), value_col
    )
    return (
        segmented_df.withColumn("_nearby", local_min)
        .join(later_mins_df.drop(value_col), [*keys, *segment_cols])
        .select(*df.columns, F.least("_nearby", "later").alias("later"))
    )


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    segments: Sequence[Column],
    value_col: str,
) -> DataFrame:
    """Add `before`: the sum of `value_col` over the key's preceding rows, or 0 for its first.

    See `with_previous` for `segments`. Segments and keys must not be null. Rows are summed within
    their finest segment, and one total per segment is passed to the next coarser level.
    """
    segment_cols = [f"_segment_{level}" for level in range(len(segments))]
    asc_window = Window.partitionBy(*keys, *segment_cols).orderBy(*order_by)
    local_sum = F.zeroifnull(
        F.sum(value_col).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    if not segments:
        return df.withColumn("before", local_sum)

    segmented_df = df.withColumns(dict(zip(segment_cols, segments)))
    totals_df = segmented_df.groupBy(*keys, *segment_cols).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = with_exclusive_running_sum(
        totals_df,
        keys,
        segment_cols[-1:],
        list(map(F.col, segment_cols[:-1])),
        value_col,
    )
    return (
        segmented_df.withColumn("_nearby", local_sum)
        .join(offsets_df.drop(value_col), [*keys, *segment_cols])
        .select(*df.columns, (F.col("_nearby") + F.col("before")).alias("before"))
    )


def with_row_number(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `number`: a consecutive, zero-based row number in arbitrary order.

    Each partition assigns its own row IDs, which are materialized to keep them stable across task
    retries. Only the per-partition counts are sorted globally. The result is stored in `scratch`.
    """
    id_cols = {
        "_task": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = scratch.store(df.withColumns(id_cols))
    partition_stats_df = indexed_df.groupBy("_task").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_n")
    )
    offsets_df = with_exclusive_running_sum(partition_stats_df, [], ["_task"], [], "_n")
    row_number = (F.col("before") + F.col("_place") - F.col("_first")).alias("number")
    return scratch.store(
        indexed_df.join(offsets_df, "_task").select(*df.columns, row_number)
    )


def with_rank(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`: the rank by `count_col` in descending order. Ties share a rank.

    Only the distinct counts are sorted in a single partition. Counts that sum to N have at most
    sqrt(2N) + 1 distinct values.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ties_df = df.groupBy(count_col).agg(F.count("*").alias("_ties"))
    rank = F.coalesce(F.sum("_ties").over(preceding_window), F.lit(0)) + 1
    return df.join(ties_df.select(count_col, rank.alias(rank_col)), count_col)
