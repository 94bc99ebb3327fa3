"""Small general-purpose column helpers."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, array_compact, explode, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def array_sum(numbers: Column | str) -> Column:
    """Sum an array of doubles from left to right."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order of ``rules``."""
    return array_compact(
        array(*(when(condition, label) for label, condition in rules.items()))
    )


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap a top-level column so that downstream filters reuse its value instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference, which multiplies the cost of text parsing. Filters on a generator's output are not
    pushed down, so the value is wrapped in a generator that always yields exactly one row.
    """
    return explode(array(column))
