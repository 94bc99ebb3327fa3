"""Queries that clean, validate and profile a bulk delivery of raw price rows."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.audits import deliveries
from pricemill.operators import cleaning, merging
from pricemill.queries.sql_text import parse_date_sql, trim_to_null_sql
from pricemill.schemas import (
    BARS_SCHEMA,
    CODE_FIELDS,
    COUNT_FIELDS,
    HISTORY_COLUMN_MAPPING,
    NUMBER_FIELDS,
    ROW_KEY,
    TEXT_FIELDS,
)
from pricemill.sources.datasets import read_table


def read_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery's raw rows, split into columns but not cleaned."""
    return read_table(spark, data_dir, "price_rows")


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the date and code strings, uppercase the codes and convert missing values to null."""
    return cleaning.normalize_strings(read_price_rows(spark, data_dir))


def _clean_text_sql(name: str) -> str:
    trimmed_expr = trim_to_null_sql(f'"{name}"')
    return (
        f'upper({trimmed_expr}) AS "{name}"'
        if name in CODE_FIELDS
        else f'{trimmed_expr} AS "{name}"'
    )


NORMALIZED_STRINGS_SQL = f"""
SELECT * REPLACE ({", ".join(map(_clean_text_sql, TEXT_FIELDS))}) FROM price_rows
"""


def normalize_price_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the string columns and cast the numeric columns of every raw row."""
    return cleaning.normalize_price_fields(read_price_rows(spark, data_dir))


def _number_sql(name: str) -> str:
    cleaned = "regexp_replace({}, '[, ]', '', 'g')".format(
        trim_to_null_sql(f'"{name}"')
    )
    cast_expr = (
        f"try_cast(try_cast({cleaned} AS DECIMAL(38, 12)) AS BIGINT)"
        if name in COUNT_FIELDS
        else f"{cleaned}::DOUBLE"
    )
    return rf"""
    CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(try_cast({cleaned} AS DOUBLE)) THEN {cast_expr} END AS "{name}"
    """


NORMALIZED_FIELDS_SQL = f"""
SELECT * REPLACE ({", ".join(map(_number_sql, NUMBER_FIELDS))}) FROM ({NORMALIZED_STRINGS_SQL})
"""


def normalize_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's date string, filled from the file name if missing, and its parsed trade date."""
    return cleaning.validate_keys(read_price_rows(spark, data_dir)).selectExpr(
        *ROW_KEY, "timestamp AS date_text", "from_file_name", "trade_date"
    )


_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_DATE_FORMATS = [
    (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    (r"\d\d?-[A-Za-z]{3}-\d\d", "%d-%b-%y"),
    (r"\d\d?-[A-Za-z]{3}-\d{4} " + _TIME_PATTERN, "%d-%b-%Y %H:%M:%S"),
    (r"\d\d?-[A-Za-z]{3}-\d\d " + _TIME_PATTERN, "%d-%b-%y %H:%M:%S"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y"),
    (r"\d\d?-[A-Za-z]+-\d{4}", "%d-%B-%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
]
_TRADE_DATE_SQL = rf"""
CASE WHEN NOT regexp_full_match("timestamp", '[0-9]+(\.0+)?')
     THEN coalesce({", ".join(parse_date_sql('"timestamp"', *format_spec) for format_spec in _DATE_FORMATS)})
     WHEN "timestamp"::DOUBLE BETWEEN 1 AND 60000 THEN DATE '1899-12-30' + "timestamp"::DOUBLE::INTEGER END
"""

VALIDATED_ROWS_SQL = rf"""
WITH named AS (
    SELECT *, try_strptime(regexp_extract(source_file, '^(\d{{8}})_', 1), '%Y%m%d')::DATE AS name_date
    FROM ({NORMALIZED_FIELDS_SQL})
), filled AS (
    SELECT * REPLACE (coalesce("timestamp", upper(strftime(name_date, '%d-%b-%Y'))) AS "timestamp"),
           named."timestamp" IS NULL AND name_date IS NOT NULL AS from_file_name
    FROM named
)
SELECT *, {_TRADE_DATE_SQL} AS trade_date,
       CASE WHEN symbol IS NULL OR "timestamp" IS NULL THEN 'MISSING_PK'
            WHEN trade_date IS NULL THEN 'INVALID_DATE' END AS error_reason
FROM filled
"""

TRADE_DATES_SQL = f"""
SELECT source_file, row_index, "timestamp" AS date_text, from_file_name, trade_date FROM ({VALIDATED_ROWS_SQL})
"""


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery to one bar per symbol and trade date, retaining its source file and row index."""
    return cleaning.clean_bars(read_price_rows(spark, data_dir)).kept


_BAR_COLUMNS_SQL = ", ".join(f'"{name}"' for name in BARS_SCHEMA.names)

BARS_WITH_SOURCE_SQL = f"""
SELECT {_BAR_COLUMNS_SQL}, source_file, row_index FROM ({VALIDATED_ROWS_SQL})
WHERE error_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY source_file DESC, row_index) = 1
"""


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated delivery in the bars schema, ready to be merged."""
    return cleaning.conform_bars(dedupe_bars(spark, data_dir))


CLEAN_BARS_SQL = f"SELECT {_BAR_COLUMNS_SQL} FROM ({BARS_WITH_SOURCE_SQL})"


def validate_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw row against the bulk load's strict rules and return its error reason, if any."""
    validated_df = cleaning.validate_with_reasons(read_price_rows(spark, data_dir))
    return validated_df.select(*ROW_KEY, "symbol", "trade_date", "error_reason")


STRICTLY_VALIDATED_ROWS_SQL = f"""
SELECT *, {_TRADE_DATE_SQL} AS trade_date,
       CASE WHEN symbol IS NULL AND trade_date IS NULL THEN 'MISSING_SYMBOL|INVALID_DATE'
            WHEN symbol IS NULL THEN 'MISSING_SYMBOL'
            WHEN trade_date IS NULL THEN 'INVALID_DATE' END AS error_reason
FROM ({NORMALIZED_FIELDS_SQL})
"""

VALIDATION_RESULTS_SQL = f"SELECT source_file, row_index, symbol, trade_date, error_reason FROM ({STRICTLY_VALIDATED_ROWS_SQL})"


def conform_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rows that pass strict validation, including duplicates, to the history table's column names."""
    valid_df, _ = cleaning.split_rejects(
        cleaning.validate_with_reasons(read_price_rows(spark, data_dir))
    )
    return cleaning.conform_bars(valid_df, HISTORY_COLUMN_MAPPING)


HISTORY_ROWS_SQL = f"""
SELECT {", ".join(f'"{source}" AS {target}' for target, source in HISTORY_COLUMN_MAPPING.items())}
FROM ({STRICTLY_VALIDATED_ROWS_SQL}) WHERE error_reason IS NULL
"""


def preview_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned bars of the delivery."""
    return cleaning.preview_staging(dedupe_bars(spark, data_dir))


STAGING_PREVIEW_SQL = f"""
SELECT source_file, row_index, {_BAR_COLUMNS_SQL} FROM ({BARS_WITH_SOURCE_SQL}) ORDER BY source_file, row_index LIMIT 5
"""


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored numeric values that upserting the delivery would change."""
    return merging.find_price_corrections(
        read_table(spark, data_dir, "bars"), clean_bars(spark, data_dir)
    )


_CORRECTIONS_BY_FIELD_SQL = " UNION ALL ".join(f"""
    SELECT symbol, trade_date, '{name}' AS field,
           s."{name}"::DOUBLE AS stored_value, i."{name}"::DOUBLE AS incoming_value
    FROM bars s JOIN incoming i USING (symbol, trade_date) WHERE s."{name}" IS DISTINCT FROM i."{name}"
    """ for name in NUMBER_FIELDS)

PRICE_CORRECTIONS_SQL = (
    f"WITH incoming AS MATERIALIZED ({CLEAN_BARS_SQL}) {_CORRECTIONS_BY_FIELD_SQL}"
)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (symbol, trade_date) keys in the delivery and the row that deduplication keeps."""
    return deliveries.report_duplicate_keys(_load_valid_rows(spark, data_dir))


DUPLICATE_KEYS_SQL = f"""
SELECT symbol, trade_date, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT series) AS series_count, count(DISTINCT "close") AS close_count,
       first(source_file ORDER BY source_file DESC, row_index) AS kept_file,
       first(row_index ORDER BY source_file DESC, row_index) AS kept_row_index,
       first(series ORDER BY source_file DESC, row_index) AS kept_series
FROM ({VALIDATED_ROWS_SQL}) WHERE error_reason IS NULL
GROUP BY symbol, trade_date HAVING count(*) > 1
"""


def approx_distinct_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the delivery's symbols, ISINs and bars, by month and overall."""
    return deliveries.approx_distinct_instruments(_load_valid_rows(spark, data_dir))


def _load_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.split_rejects(
        cleaning.validate_keys(read_price_rows(spark, data_dir))
    ).kept
