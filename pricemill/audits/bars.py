"""Validity and completeness checks for the stored bars.

Only DataFrames with one row per date are broadcast or used in unpartitioned windows, since their size
is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

from pricemill.functions.columns import any_of, matching_labels
from pricemill.schemas import BAR_KEY, PRICE_FIELDS, VOLUME_FIELDS


def audit_bar_quality(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated quality rule. Comparisons with null are not reported as violations."""
    high = col("high")
    low = col("low")
    trade_price_cols = ("open", "close", "last")
    issues = matching_labels(
        {
            "MISSING_PRICE": any_of(map(isnull, PRICE_FIELDS)),
            "NON_POSITIVE_PRICE": least(*PRICE_FIELDS) <= 0,
            "HIGH_BELOW_LOW": high < low,
            "OUTSIDE_RANGE": (greatest(*trade_price_cols) > high)
            | (least(*trade_price_cols) < low),
            "NEGATIVE_VOLUME": least(*VOLUME_FIELDS) < 0,
            "PREVCLOSE_MISMATCH": col("prevclose") != col("previous_close"),
        }
    )
    previous_close = lag("close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return bars.withColumn("previous_close", previous_close).select(
        *BAR_KEY, explode(issues).alias("issue")
    )


def find_trading_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive trading sessions that a symbol missed between two of its bars.

    A session is a date on which any symbol has a bar, so holidays don't count as gaps.
    """
    date_window = Window.orderBy("trade_date")
    history_window = Window.partitionBy("symbol").orderBy("trade_date")
    sessions = (
        bars.select("trade_date")
        .distinct()
        .select(
            "trade_date",
            row_number().over(date_window).cast("long").alias("session_no"),
            lag("trade_date").over(date_window).alias("session_before"),
            lead("trade_date").over(date_window).alias("session_after"),
        )
    )
    return (
        bars.join(broadcast(sessions), "trade_date")
        .select(
            "symbol",
            lag("session_after").over(history_window).alias("gap_start"),
            col("session_before").alias("gap_end"),
            (col("session_no") - lag("session_no").over(history_window) - 1).alias(
                "missed_sessions"
            ),
        )
        .filter("missed_sessions > 0")
    )


def audit_session_coverage(bars: DataFrame) -> DataFrame:
    """Classify the load for each weekday, and any other day with bars, as MISSING, THIN or OK.

    A day is THIN if its bar count is less than half the maximum over the previous seven days.
    """
    date_window = Window.orderBy("day")
    daily_counts = bars.groupBy(unix_date("trade_date").alias("day")).agg(
        F.count("*").alias("bar_count")
    )
    date_spine = (
        daily_counts.withColumn(
            "days_to_next", coalesce(lead("day").over(date_window) - col("day"), lit(1))
        )
        .withColumn("days_after", expr("explode(sequence(0, days_to_next - 1))"))
        .selectExpr(
            "day + days_after AS day", "if(days_after = 0, bar_count, 0) AS bar_count"
        )
    )
    count = col("bar_count")
    peak = col("recent_peak")
    return (
        date_spine.select(
            date_from_unix_date("day").alias("trade_date"),
            count,
            coalesce(F.max(count).over(date_window.rangeBetween(-7, -1)), lit(0)).alias(
                "recent_peak"
            ),
        )
        .filter("weekday(trade_date) < 5 OR bar_count > 0")
        .withColumn(
            "status",
            when(count == 0, "MISSING").when(2 * count < peak, "THIN").otherwise("OK"),
        )
    )
