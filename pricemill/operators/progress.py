"""Track load progress: pending files, per-file results and the dates still to fetch."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from pricemill.functions.dates import date_literal
from pricemill.functions.text import strip


def get_ledger_file_names(ledger: DataFrame) -> DataFrame:
    """Return the trimmed file names in a ledger, skipping blank entries."""
    return ledger.select(strip("source_file").alias("source_file")).filter(
        "source_file != ''"
    )


def find_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the listed files that are not in the ledger, matching by case-sensitive name and ignoring content.

    Ledger entries are trimmed unless a load wrote them, since a real file name may start with whitespace.
    """
    file_name = when(col("is_exact"), col("source_file")).otherwise(
        strip("source_file")
    )
    return files.join(
        ledger.select(file_name.alias("source_file")), "source_file", "left_anti"
    )


def get_latest_watermark(bars: DataFrame) -> DataFrame:
    """Return the latest trade date as a watermark row, or no rows if ``bars`` is empty."""
    return bars.agg(F.max("trade_date").alias("last_crawled_date")).dropna()


def get_next_fetch_range(
    watermarks: DataFrame, today: datetime.date, start: datetime.date | None = None
) -> DataFrame:
    """Return the inclusive date range still to download as one row, or no rows if there is nothing to fetch.

    The range starts at the latest watermark, since that day may have been incomplete, or at ``start``
    for the initial load.
    """
    return (
        watermarks.agg(
            coalesce(F.max("last_crawled_date"), date_literal(start)).alias("from_date")
        )
        .withColumn("to_date", date_literal(today))
        .withColumn("day_count", datediff("to_date", "from_date") + 1)
        .filter("day_count > 0")
    )


def build_load_summary(
    files: DataFrame, unreadable_files: DataFrame, validated: DataFrame
) -> DataFrame:
    """Count inserted and rejected rows per file and add a TOTAL row. An unreadable file counts as one error."""
    is_valid = isnull("error_reason")
    file_counts = (
        files.selectExpr(
            "source_file", "'NO_ROWS' AS status", "0L AS inserted", "0L AS errors"
        )
        .union(unreadable_files.selectExpr("source_file", "'UNREADABLE'", "0", "1"))
        .union(
            validated.groupBy("source_file", lit("READ")).agg(
                count_if(is_valid), count_if(~is_valid)
            )
        )
        .withColumn("source_file", expr("explode(array(source_file, NULL))"))
        .union(files.sparkSession.sql("SELECT NULL, NULL, 0, 0"))
    )
    # Each row is also counted under a null file name to produce the total. NO_ROWS sorts before the other statuses.
    return file_counts.groupBy("source_file").agg(
        expr("if(source_file IS NULL, 'TOTAL', max(status)) AS status"),
        F.sum("inserted").alias("inserted"),
        F.sum("errors").alias("errors"),
    )


def summarize_ledger_files(
    ledger: DataFrame, previous_ledger: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return each ledger file's reject count and whether it was added since ``previous_ledger``."""
    entries = (
        get_ledger_file_names(ledger)
        .selectExpr("source_file", "'LEDGER' AS origin")
        .union(
            get_ledger_file_names(previous_ledger).selectExpr(
                "source_file", "'EARLIER'"
            )
        )
        .union(rejects.select(strip("source_file"), lit("REJECT")))
    )
    return (
        entries.groupBy("source_file")
        .agg(
            expr("any(origin = 'LEDGER') AS listed"),
            expr("every(origin != 'EARLIER') AS newly_loaded"),
            expr("count_if(origin = 'REJECT') AS reject_rows"),
        )
        .filter("listed")
        .drop("listed")
    )
