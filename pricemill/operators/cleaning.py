"""Convert raw price file rows into typed, validated and deduplicated bars."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    date_format,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    to_json,
    upper,
    when,
)

from pricemill.functions.columns import prevent_filter_pushdown
from pricemill.functions.dates import (
    TRADE_DATE_FORMATS,
    file_name_date,
    read_trade_date,
)
from pricemill.functions.numbers import parse_amounts, parse_counts
from pricemill.functions.text import null_if_missing, strip
from pricemill.schemas import (
    BAR_KEY,
    BARS_SCHEMA,
    CODE_FIELDS,
    COUNT_FIELDS,
    FILE_FIELDS,
    NUMBER_FIELDS,
    ROW_KEY,
    BARS_WITH_SOURCE_SCHEMA,
    TEXT_FIELDS,
)
from pricemill.session import materialize


class ValidationResult(NamedTuple):
    """The output of load validation: valid rows (``kept``) and rejected rows (``rejects``)."""

    kept: DataFrame
    rejects: DataFrame


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim the code and date strings, convert empty and 'nan' values to null, and upper-case the codes."""
    return (
        df.withColumns({name: strip(name) for name in TEXT_FIELDS})
        .withColumns({name: null_if_missing(col(name)) for name in TEXT_FIELDS})
        .withColumns({name: upper(name) for name in CODE_FIELDS})
    )


def coerce_numerics(df: DataFrame) -> DataFrame:
    """Cast the numeric columns. Invalid or non-finite values become null; no rows are dropped.

    The columns are parsed as arrays. Nine copies of the expression would generate a method too large
    for the JVM to JIT-compile, which would run at half the speed.
    """
    amount_cols = [name for name in NUMBER_FIELDS if name not in COUNT_FIELDS]
    parsed_arrays = {
        "amounts": parse_amounts(array(*amount_cols)),
        "counts": parse_counts(array(*COUNT_FIELDS)),
    }
    return (
        df.withColumns(parsed_arrays)
        .withColumns(
            {name: expr(f"amounts[{i}]") for i, name in enumerate(amount_cols)}
        )
        .withColumns(
            {name: expr(f"counts[{i}]") for i, name in enumerate(COUNT_FIELDS)}
        )
        .drop(*parsed_arrays)
    )


def normalize_price_fields(df: DataFrame) -> DataFrame:
    """Normalize the string columns and cast the numeric columns of raw rows."""
    return coerce_numerics(normalize_strings(df))


def fill_date_from_filename(df: DataFrame) -> DataFrame:
    """Fill a null ``timestamp`` from the file name's date prefix, flagging those rows with ``from_file_name``."""
    file_date = upper(date_format(file_name_date("source_file"), "dd-MMM-yyyy"))
    return (
        df.withColumn("filled", when(isnull("timestamp"), file_date))
        .withColumns(
            {
                "timestamp": coalesce("timestamp", "filled"),
                "from_file_name": isnotnull("filled"),
            }
        )
        .drop("filled")
    )


def normalize_trade_dates(
    df: DataFrame, formats: Sequence[str] = TRADE_DATE_FORMATS
) -> DataFrame:
    """Parse the trimmed ``timestamp`` string into ``trade_date``, which is null if parsing fails."""
    return df.withColumn(
        "trade_date",
        prevent_filter_pushdown(read_trade_date(col("timestamp"), formats)),
    )


def validate_keys(raw_df: DataFrame) -> DataFrame:
    """Clean and validate raw rows for the keyed load, filling missing dates from file names.

    ``error_reason`` is MISSING_PK if the symbol or date string is missing, INVALID_DATE if the date
    cannot be parsed, and null for a valid row.
    """
    cleaned = coerce_numerics(
        normalize_trade_dates(fill_date_from_filename(normalize_strings(raw_df)))
    )
    is_key_missing = isnull("symbol") | isnull("timestamp")
    return cleaned.withColumn(
        "error_reason",
        when(is_key_missing, "MISSING_PK").when(isnull("trade_date"), "INVALID_DATE"),
    )


def validate_with_reasons(raw_df: DataFrame) -> DataFrame:
    """Clean and validate raw rows for the bulk load, without filling missing values.

    ``error_reason`` lists whichever of MISSING_SYMBOL and INVALID_DATE apply, and is null for a valid row.
    """
    cleaned = coerce_numerics(normalize_trade_dates(normalize_strings(raw_df)))
    reasons = when(isnull("symbol"), "MISSING_SYMBOL"), when(
        isnull("trade_date"), "INVALID_DATE"
    )
    return cleaned.withColumn("error_reason", nullif(concat_ws("|", *reasons), lit("")))


def split_rejects(validated: DataFrame) -> ValidationResult:
    """Split the output of ``validate_keys`` or ``validate_with_reasons`` into valid rows and rejects."""
    is_valid = isnull("error_reason")
    return ValidationResult(
        validated.filter(is_valid).drop("error_reason"),
        _format_rejects(validated.filter(~is_valid)),
    )


def _format_rejects(df: DataFrame) -> DataFrame:
    """Convert cleaned rows with an ``error_reason`` to the rejects table schema."""
    row_struct = expr(
        f"struct({', '.join(f'`{name}` AS `{name.upper()}`' for name in FILE_FIELDS)})"
    )
    return df.select(
        *ROW_KEY,
        "error_reason",
        col("timestamp").alias("raw_timestamp"),
        to_json(row_struct, {"ignoreNullFields": "false"}).alias("raw_row_json"),
    )


def latest_file_row_agg(*columns: str) -> Column:
    """Build an aggregate that returns a struct of ``columns`` from the first row of each group's latest file.

    The latest file is the one whose name sorts last, since a revision's name sorts after that of the
    file it revises.
    """
    return max_by(struct(*columns), struct("source_file", bitwise_not("row_index")))


def dedupe_bars(valid_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate bars by symbol, trade date and ``extra_keys``, keeping the first row of the latest file.

    Partial aggregation runs before the shuffle, so heavily duplicated keys do not cause skew.
    """
    value_cols = [name for name in BARS_WITH_SOURCE_SCHEMA.names if name not in BAR_KEY]
    deduped = valid_df.groupBy(*BAR_KEY, *extra_keys).agg(
        latest_file_row_agg(*value_cols).alias("winner")
    )
    return deduped.select("*", "winner.*").select(
        *BARS_WITH_SOURCE_SCHEMA.names, *extra_keys
    )


def conform_bars(
    df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Project cleaned rows to the ``bars`` schema, or to a ``column_mapping`` of output names to bar columns."""
    if column_mapping is None:
        return df.select(BARS_SCHEMA.names)
    return df.select(*column_mapping.values()).toDF(*column_mapping)


def clean_bars(raw_df: DataFrame) -> ValidationResult:
    """Clean raw rows into one bar per symbol and trade date, rejecting rows without a valid key."""
    valid_df, rejects = split_rejects(validate_keys(raw_df))
    return ValidationResult(dedupe_bars(valid_df), rejects)


def stage_bars(validated: DataFrame) -> ValidationResult:
    """Materialize both outputs of ``clean_bars`` in a single pass over the output of ``validate_keys``."""
    rejected_row = when(isnotnull("error_reason"), struct(*ROW_KEY, "error_reason"))
    staged = dedupe_bars(
        validated.withColumn("rejected_row", rejected_row), "rejected_row"
    )
    return split_rejects(
        materialize(
            staged.select(*BARS_WITH_SOURCE_SCHEMA.names, "rejected_row.error_reason")
        )
    )


def preview_staging(bars: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` cleaned bars of a batch, ordered by file and row index."""
    return bars.select(*ROW_KEY, *BARS_SCHEMA.names).orderBy(ROW_KEY).limit(limit)
