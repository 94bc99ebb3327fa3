"""Reader for daily price CSV files, whose columns are mapped by each file's own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    create_map,
    lit,
    size,
    sort_array,
    transform,
    upper,
    when,
)

from pricemill.functions.text import has_open_quote, split_fields, strip
from pricemill.schemas import FILE_FIELDS, ROW_KEY
from pricemill.sources.csv_blocks import CsvBlocks
from pricemill.sources.folders import FileSet, Location, has_suffix

# Error codes for unreadable files, mapped to the messages written to the rejects table.
FILE_ERROR_MESSAGES = {
    "NOT_UTF8": "the file is not valid UTF-8",
    "EMPTY": "the file has no lines",
    "OPEN_QUOTE": "a line has an unclosed double quote",
    "TOO_MANY_FIELDS": "a line has more fields than the header",
}


class PriceFiles:
    """A set of price files, validated once and exposed as rows, file errors and header audits."""

    def __init__(self, file_set: FileSet, block_bytes: int | None = None):
        self._blocks = CsvBlocks(file_set, block_bytes)
        header = col("header")
        header_names = transform(split_fields(header), lambda name: upper(strip(name)))
        error_code = (
            when(~col("is_utf8"), "NOT_UTF8")
            .when(header.isNull(), "EMPTY")
            .when(col("open_quote"), "OPEN_QUOTE")
            .when(col("most_fields") > size("names"), "TOO_MANY_FIELDS")
        )
        index_df = self._blocks.index.withColumn(
            "names", when(~has_open_quote(header), header_names).otherwise(array())
        )
        self._index = index_df.withColumn("cause", error_code)

    def rows(self) -> DataFrame:
        """Return each data line of the readable files with its source file, row index and 13 string fields.

        A field is null if it is empty, absent from the header or beyond the end of a short line.
        """
        positions = transform(
            _expected_header_names(),
            lambda name: array_position("names", name).cast("int") - 1,
        )
        valid_blocks_df = self._index.filter("cause IS NULL").withColumn(
            "positions", positions
        )
        field_exprs = [
            f"nullif(get(fields, positions[{i}]), '') AS `{name}`"
            for i, name in enumerate(FILE_FIELDS)
        ]
        lines_df = self._blocks.data_lines(valid_blocks_df, "positions")
        return lines_df.withColumn("fields", split_fields(col("line"))).selectExpr(
            *ROW_KEY, *field_exprs
        )

    def quarantine_files(self) -> DataFrame:
        """Return one row per unreadable file with its first error. These files are excluded from ``rows``."""
        error_messages = create_map(
            *(lit(text) for item in FILE_ERROR_MESSAGES.items() for text in item)
        )
        return self._index.filter("block_start = 0 AND cause IS NOT NULL").select(
            "source_file",
            lit(-1).cast("long").alias("row_index"),
            "cause",
            concat(lit("CSV_READ_ERROR: "), error_messages[col("cause")]).alias(
                "error_reason"
            ),
        )

    def audit_headers(self) -> DataFrame:
        """Return the missing and extra header columns for each file."""
        expected = _expected_header_names()
        actual = array_remove("names", "")
        return self._index.filter("block_start = 0").select(
            "source_file",
            array_join(array_except(expected, actual), ",").alias("missing_columns"),
            array_join(sort_array(array_except(actual, expected)), ",").alias(
                "extra_columns"
            ),
        )


def scan_bars_csv(spark: SparkSession, folder: Location) -> PriceFiles:
    """Scan the files in ``folder`` whose name ends in ``.csv`` (case-insensitive)."""
    return PriceFiles(FileSet.matching(spark, folder, is_price_file()))


def is_price_file() -> Column:
    """Check whether ``source_file`` is an input to the keyed load, i.e. ends in ``.csv`` (case-insensitive)."""
    return has_suffix(".csv", any_case=True)


def _expected_header_names() -> Column:
    return lit([name.upper() for name in FILE_FIELDS])
