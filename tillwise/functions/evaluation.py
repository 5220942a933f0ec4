"""Helpers for avoiding repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column | str) -> Column:
    """Block predicate pushdown so that ``value`` is evaluated only once per row.

    Spark pushes a filter below a projection by inlining the projected expressions into it.
    It cannot do so through a generator, so the value is wrapped in a single-element ``explode``.
    """
    return explode(array(value))
