"""Streaming job that maintains each symbol's latest close and 52-week range.

A symbol's latest date never decreases, so a high that has left the 52-week window cannot re-enter it. The
table therefore stores each symbol's last 365 days of highs, which can be merged regardless of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    expr,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pricemill.operators.screens import DAYS_IN_52_WEEKS, is_near_high
from pricemill.schemas import BAR_KEY
from pricemill.session import materialize
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.feeds import StreamConfig

_HIGHS_WITHIN_YEAR_SQL = (
    f"filter(highs, day -> day.date >= date_sub(trade_date, {DAYS_IN_52_WEEKS}))"
)


def stream_latest_extremes(
    warehouse: Warehouse, bars: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch of bars into the ``extremes_board`` table, deduplicating by symbol and trade date."""
    return schedule.run(
        bars,
        lambda batch: warehouse.extremes_board.merge(
            materialize(_aggregate_yearly_highs(batch)), _merge_yearly_highs
        ),
    )


def read_extremes_board(warehouse: Warehouse) -> DataFrame:
    """Return each symbol's latest close, 52-week max and min of ``high`` with their earliest dates, and ``near_high``."""
    return (
        warehouse.extremes_board.read()
        .withColumn(
            "top",
            expr(
                "array_min(transform(highs, day -> struct(-day.high, day AS day))).day"
            ),
        )
        .withColumn("bottom", array_min("highs"))
        .selectExpr(
            *BAR_KEY,
            "close",
            "top.high AS week_high_52",
            "top.date AS week_high_52_date",
            "bottom.high AS week_low_52",
            "bottom.date AS week_low_52_date",
        )
        .withColumn("near_high", is_near_high())
    )


def _aggregate_yearly_highs(bars: DataFrame) -> DataFrame:
    """Aggregate bars to one row per symbol. Deduplicating to one bar per day bounds the size of ``highs``."""
    daily_high = when(
        isnotnull("high"), struct("high", col("trade_date").alias("date"))
    )
    return (
        bars.dropDuplicates(BAR_KEY)
        .groupBy("symbol")
        .agg(
            F.max(struct("trade_date", "close")).alias("latest"),
            collect_list(daily_high).alias("highs"),
        )
        .select("symbol", "latest.*", "highs")
        .withColumn("highs", expr(_HIGHS_WITHIN_YEAR_SQL))
    )


def _merge_yearly_highs(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    new_highs_sql = (
        "filter(new.highs, day -> NOT array_contains(old.highs.date, day.date))"
    )
    return (
        stored.alias("old")
        .join(arrived.alias("new"), "symbol", "full")
        .selectExpr(
            "symbol",
            "greatest(old.trade_date, new.trade_date) AS trade_date",
            "if(old.trade_date IS NULL OR new.trade_date > old.trade_date, new.close, old.close) AS close",
            f"coalesce(concat(old.highs, {new_highs_sql}), old.highs, new.highs) AS highs",
        )
        .withColumn("highs", expr(_HIGHS_WITHIN_YEAR_SQL))
    )
