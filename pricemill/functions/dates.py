"""Parse dates from strings in multiple formats, spreadsheet serial numbers and file names."""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    lit,
    regexp_extract,
    trunc,
    try_to_date,
    when,
    year,
)

# Trade date formats used in price files, in priority order: day-first before month-first.
TRADE_DATE_FORMATS = (
    "d-MMM-yyyy",
    "d-MMM-yy",
    "d-MMM-yyyy H:m:s",
    "d-MMM-yy H:m:s",
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "yyyy-M-d",
    "d MMM yyyy",
    "d-MMMM-yyyy",
    "M/d/yyyy",
)

# Epoch of spreadsheet serial dates, and the largest serial number accepted as a date.
SERIAL_EPOCH = datetime.date(1899, 12, 30)
MAX_SERIAL_DATE = 60000

# Two-digit years resolve to the 100-year window ending in this year.
MAX_TWO_DIGIT_YEAR = 2068

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(("yy", "MM", "dd", "HH", "mm", "ss"), "[0-9]{2}"),
    **dict.fromkeys(("M", "d", "H", "m", "s"), "[0-9]{1,2}"),
}


def parse_date(text: Column, date_format: str) -> Column:
    """Parse ``text`` as a date, returning null unless the whole string matches ``date_format``.

    The text is validated with a regex first. This rejects extra digits, which Spark's parser
    accepts, and avoids the exception that the parser throws internally on every mismatch.
    """
    tokens = [match.group() for match in re.finditer(r"(.)\1*", date_format)]
    pattern = "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
    date = try_to_date(text, date_format)
    if "yy" in tokens:
        date = add_months(
            date, when(year(date) > MAX_TWO_DIGIT_YEAR, -1200).otherwise(0)
        )
    return when(text.rlike(rf"\A{pattern}\z"), date)


def convert_serial_dates(text: Column) -> Column:
    """Convert a spreadsheet serial such as '45470' or '45470.0' to a date. Other text returns null."""
    serial = when(text.rlike(r"\A[0-9]++(\.0+)?\z"), text.cast("double"))
    return when(
        serial.between(1, MAX_SERIAL_DATE),
        date_add(date_literal(SERIAL_EPOCH), serial.try_cast("int")),
    )


def read_trade_date(text: Column, forms: Sequence[str] = TRADE_DATE_FORMATS) -> Column:
    """Parse ``text`` with the first matching format in ``forms``, falling back to a spreadsheet serial."""
    return coalesce(
        *(parse_date(text, date_format) for date_format in forms),
        convert_serial_dates(text),
    )


def file_name_date(name: Column | str) -> Column:
    """Parse the date from a file name's ``YYYYMMDD_`` prefix, or return null."""
    return parse_date(regexp_extract(name, r"\A([0-9]{8})_", 1), "yyyyMMdd")


def date_literal(date: datetime.date | None) -> Column:
    """Create a date literal that is unaffected by time zone or calendar conversion."""
    return lit(date and date.isoformat()).cast("date")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
