"""Search and grouping functions for sorted arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.evaluation import bind_once


def sort_and_group(elements: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array and group it into subarrays by `key`, which must prefix the sort order."""

    def group_sorted(sorted_array: Column) -> Column:
        def mark_group_start(element: Column, index: Column) -> Column:
            is_same_group = (index > 0) & key(element).eqNullSafe(
                key(F.get(sorted_array, index - 1))
            )
            return F.when(~is_same_group, index)

        def build_groups(starts: Column) -> Column:
            def slice_group(start: Column, group_index: Column) -> Column:
                end = F.coalesce(F.get(starts, group_index + 1), F.size(sorted_array))
                return F.transform(
                    F.sequence(start, end - 1), lambda index: sorted_array[index]
                )

            return F.transform(starts, slice_group)

        return bind_once(
            F.array_compact(F.transform(sorted_array, mark_group_start)), build_groups
        )

    return bind_once(F.sort_array(elements), group_sorted)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`, using binary search.

    Both arguments are evaluated at every step, so they should be column references or literals.
    """
    steps = F.array(*[F.lit(1 << bit) for bit in range(30, -1, -1)])
    n_steps = F.log2(F.size(sorted_array) + 1).cast("int") + 1

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(F.slice(steps, -n_steps, n_steps), F.lit(0), advance)
