"""Reader for corporate announcement CSV files, whose fields are mapped by position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pricemill.functions.text import has_open_quote, split_fields
from pricemill.schemas import ROW_KEY
from pricemill.sources.csv_blocks import CsvBlocks
from pricemill.sources.folders import FileSet, Location, has_suffix

# Zero-based position of each field in an announcement line.
FIELD_POSITIONS = {"symbol": 0, "purpose": 3, "ex_date": 5}


def read_announcements(file_set: FileSet) -> DataFrame:
    """Read the raw symbol, purpose and ex-date from each line, skipping each file's header.

    ``is_bad`` flags malformed lines, which have an unclosed quote or too few fields. Their fields
    are null, and ``bad_line`` preserves the raw text for repair.
    """
    blocks = CsvBlocks(file_set)
    line = col("line")
    is_malformed = has_open_quote(line) | (
        size("fields") <= max(FIELD_POSITIONS.values())
    )
    field_exprs = [
        f"if(is_bad, NULL, nullif(get(fields, {i}), '')) AS {name}"
        for name, i in FIELD_POSITIONS.items()
    ]
    return (
        blocks.data_lines(blocks.index)
        .withColumn("fields", split_fields(line))
        .withColumn("is_bad", is_malformed)
        .selectExpr(
            *ROW_KEY, *field_exprs, "is_bad", "if(is_bad, line, NULL) AS bad_line"
        )
    )


def scan_announcements(spark: SparkSession, folder: Location) -> DataFrame:
    """Read all announcement files in ``folder`` with ``read_announcements``."""
    return read_announcements(FileSet.matching(spark, folder, is_announcement_file()))


def is_announcement_file() -> Column:
    """Check whether ``source_file`` ends in ``.csv`` (case-sensitive)."""
    return has_suffix(".csv")


def get_bad_line_rejects(announcements_df: DataFrame) -> DataFrame:
    """Return a reject record for each malformed line in the output of ``read_announcements``."""
    return announcements_df.filter("is_bad").selectExpr(
        *ROW_KEY,
        "'BAD_LINE' AS error_reason",
        "to_json(named_struct('LINE', bad_line)) AS raw_row_json",
    )
