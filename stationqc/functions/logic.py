"""Helpers for combining predicates over many columns and keeping query planning cheap."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a `withColumn` expression so downstream filters reuse it instead of recomputing it.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions.
    The optimizer cannot inline generator output, so the value is wrapped in a single-row explode.
    """
    return F.explode(F.array(value))
