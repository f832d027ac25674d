"""Helpers that prevent an expensive expression from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even if `func` reuses it or iterates over it."""
    return F.transform(F.array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` for a select so that it is evaluated once per row, regardless of downstream use.

    Spark inlines a plain projection into every filter pushed down through it, so a parsing
    expression would run repeatedly. Generator output is not inlined.
    """
    return F.explode(F.array(expr))
