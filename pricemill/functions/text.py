"""Trim text and split it into lines and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_QUOTED_SPAN = '"[^"]*+"'
_FIELD_AND_COMMA = f'((?:[^,"]++|{_QUOTED_SPAN})*+),'


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def remove_substring(text: Column | str, substring: str) -> Column:
    """Remove every occurrence of ``substring`` from ``text``."""
    return replace(text, lit(substring))


def null_if_missing(text: Column) -> Column:
    """Convert empty strings and 'nan' (case-insensitive) to null. 'NA' and 'NULL' can be real codes and are kept."""
    is_nan = (octet_length(text) == 3) & text.rlike("(?i)nan")
    return when((text != "") & ~is_nan, text)


def split_non_blank_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, dropping lines that are empty or contain only spaces and tabs."""
    return F.filter(split(text, r"\r?\n"), lambda line: line.rlike(r"[^ \t]"))


def has_open_quote(line: Column) -> Column:
    """Check whether ``line`` has an odd number of double quotes."""
    return (octet_length(line) - octet_length(remove_substring(line, '"'))) % 2 == 1


def split_fields(line: Column) -> Column:
    """Split a CSV line with balanced quotes into fields.

    Fields are delimited by commas outside double quotes. Quoted fields are unquoted, and doubled
    quotes inside them are unescaped. Whitespace is not trimmed.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def count_fields(line: Column) -> Column:
    """Count the fields that ``split_fields`` would return, without building the array."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_SPAN, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(remove_substring(unquoted, ",")) + 1


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
