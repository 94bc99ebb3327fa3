"""Shared column expressions for text and array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the leftmost, non-overlapping matches of ``pattern``."""
    return regexp_count(text, lit(pattern)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside higher-order functions, Spark re-evaluates an expression for every reference and every element, which
    makes iterating over the words of a long text quadratic. Binding it to a lambda variable avoids this.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum, in O(n log n).

    A fold that appends to an accumulator array would copy that array for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind(
        values,
        lambda xs: aggregate(indices(ceil(log2(size(xs))).cast("int")), xs, scan_step),
    )


def uniform(*key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a pseudorandom uniform value in (0, 1) that is deterministic across runs and retries."""
    return (shiftrightunsigned(xxhash64(*key_cols), 12) + 0.5) / 2.0**52
