"""Parse numbers from dirty text and format them as strings. Invalid values never raise an error."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    overlay,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    sequence,
    substring_index,
    transform,
    when,
)

from pricemill.functions.text import strip, remove_substring

# Spark's cast also accepts 'inf', 'NaN', '1d' and hexadecimal, none of which is a valid price.
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_amounts(raw_values: Column) -> Column:
    """Parse an array of raw numeric strings as doubles. Invalid or non-finite values become null."""
    return transform(
        transform(raw_values, _clean_number_text).try_cast("array<double>"), finite
    )


def parse_counts(raw_values: Column) -> Column:
    """Parse an array of raw numeric strings as longs, rounding half away from zero. Invalid values become null."""
    return transform(transform(raw_values, _clean_number_text), _round_to_long)


def finite(number: Column) -> Column:
    """Return ``number``, or null if it is infinite or NaN."""
    return when(F.abs(number) < float("inf"), number)


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with no exponent and at least one decimal place."""
    magnitude = F.abs(number)
    # Java formats these magnitudes in scientific notation, sometimes with more digits than a round trip needs.
    is_scientific = (magnitude < 0.001) | magnitude.between(1e7, sys.float_info.max)
    candidates = transform(
        sequence(lit(0), lit(17)), lambda n: printf(format_string("%%.%de", n), number)
    )
    shortest = F.slice(
        F.filter(candidates, lambda text: text.cast("double") == number), 1, 1
    )
    return when(
        is_scientific, get(transform(shortest, _expand_scientific_notation), 0)
    ).otherwise(number.cast("string"))


def strip_leading_zeros(digits: Column) -> Column:
    """Remove leading zeros from a digit string of any length."""
    return regexp_replace(digits, r"\A0+(?=[0-9])", "")


def exact_sum(column_name: str) -> Column:
    """Aggregate an integer column to its sum, or null if the sum overflows 64 bits."""
    return F.sum(col(column_name).cast("decimal(28,0)")).try_cast("long")


def clamp(number: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``number`` to the given bounds. Null becomes the lower bound."""
    return least(greatest(number, lit(float(lower_bound))), lit(float(upper_bound)))


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to plain decimal notation, e.g. -2.5e-04 to -0.00025."""
    sign = regexp_extract(scientific, r"\A-?", 0)
    digits = regexp_replace(scientific, "e.*|[-.]", "")
    point_position = substring_index(scientific, "e", -1).try_cast("int") + 1
    zero = lit("0")
    padded = concat(
        repeat(zero, 1 - point_position),
        digits,
        repeat(zero, point_position + 1 - length(digits)),
    )
    return concat(
        sign, overlay(padded, lit("."), greatest(point_position, lit(1)) + 1, 0)
    )


def _clean_number_text(text: Column) -> Column:
    """Remove padding, commas and spaces, returning '' if invalid. Clean values need only one regex match."""
    cleaned = remove_substring(remove_substring(strip(text), ","), " ")
    return when(text.rlike(_DECIMAL_NUMBER), text).otherwise(
        regexp_extract(cleaned, _DECIMAL_NUMBER, 0)
    )


def _round_to_long(number: Column) -> Column:
    """Round via decimal to preserve all 19 digits. The double cast only guards against extreme exponents."""
    magnitude = F.abs(number.try_cast("double"))
    return when(magnitude < 0.25, 0).when(
        magnitude < 1e19, number.try_cast("decimal(20,0)").try_cast("long")
    )
