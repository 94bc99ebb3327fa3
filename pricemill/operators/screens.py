"""Stock screens for the latest trading day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, desc, lit, max_by, try_divide

from pricemill.operators.adjustment import adjust_prices
from pricemill.schemas import BAR_KEY

DAYS_IN_52_WEEKS = 7 * 52
NEAR_HIGH_THRESHOLD = 0.95

SNAPSHOT_COLUMNS = [*BAR_KEY, "close", "week_high_52", "week_low_52"]


def latest_date_subquery(bars: DataFrame, days_before: int = 0) -> Column:
    """Return the table's latest trade date minus ``days_before``, as a scalar subquery usable in scan filters."""
    return bars.select(date_sub(F.max("trade_date"), days_before)).scalar()


def is_near_high(
    high_column: str = "week_high_52", threshold: float = NEAR_HIGH_THRESHOLD
) -> Column:
    """Check whether the close-to-high ratio is strictly above ``threshold``; false for nulls or a zero high."""
    return coalesce(try_divide("close", high_column) > threshold, lit(False))


def get_latest_snapshot(universe: DataFrame) -> DataFrame:
    """Return each symbol's close and precomputed 52-week range on the table's latest trade date."""
    return (
        universe.filter(col("trade_date") == latest_date_subquery(universe))
        .select(SNAPSHOT_COLUMNS)
        .orderBy("symbol")
    )


def derive_latest_snapshot(bars: DataFrame, action_log: DataFrame) -> DataFrame:
    """Compute the result of ``get_latest_snapshot`` directly from unadjusted bars and the audit log.

    Only one range per symbol is needed, so this aggregates the last year and avoids sorting the bars.
    """
    last_year_bars = bars.select(*BAR_KEY, "high", "close").filter(
        col("trade_date") >= latest_date_subquery(bars, DAYS_IN_52_WEEKS)
    )
    price_ranges = (
        adjust_prices(last_year_bars, action_log)
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("trade_date"),
            max_by("close", "trade_date").alias("close"),
            F.max("high").alias("week_high_52"),
            F.min("high").alias("week_low_52"),
        )
    )
    return price_ranges.filter(
        date_sub("trade_date", DAYS_IN_52_WEEKS)
        == latest_date_subquery(bars, DAYS_IN_52_WEEKS)
    ).orderBy("symbol")


def screen_near_high(
    snapshot: DataFrame, threshold: float = NEAR_HIGH_THRESHOLD
) -> DataFrame:
    """Return the symbols that close near their 52-week high, sorted by ``pct_of_high`` descending."""
    return (
        snapshot.filter(is_near_high(threshold=threshold))
        .selectExpr(
            "symbol",
            "close",
            "week_high_52",
            "try_divide(close, week_high_52) * 100 AS pct_of_high",
        )
        .orderBy(desc("pct_of_high"), "symbol")
    )
