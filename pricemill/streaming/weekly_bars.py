"""Streaming job that maintains weekly bars and updates them when late daily bars arrive.

No week is ever final, so a streaming aggregation would keep the full history in its state store.
Instead, each stored week is a mergeable partial aggregate: it holds the dates of its open and close,
an exact decimal quantity, and a bitmask of the weekdays already included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from pricemill.schemas import BAR_KEY
from pricemill.session import materialize
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.feeds import StreamConfig

WEEK_KEY = ["symbol", "week_start"]


def stream_weekly_bars(
    warehouse: Warehouse, bars: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch of daily bars into the ``weekly_bars`` table, deduplicating by symbol and trade date."""

    def merge_batch(batch: DataFrame) -> None:
        warehouse.weekly_bars.merge(
            materialize(_to_weekly_rows(batch.dropDuplicates(BAR_KEY))),
            _merge_daily_bars,
        )

    return schedule.run(bars, merge_batch)


def read_weekly_bars(warehouse: Warehouse) -> DataFrame:
    """Return the weekly bars (Monday to Sunday) without the internal merge state columns."""
    return warehouse.weekly_bars.read().selectExpr(
        *WEEK_KEY,
        "open",
        "high",
        "low",
        "close",
        "try_cast(exact_quantity AS bigint) AS tottrdqty",
        "bigint(bit_count(weekday_bits)) AS bar_count",
    )


def _to_weekly_rows(bars: DataFrame) -> DataFrame:
    """Convert each daily bar to a partial weekly aggregate covering only that day."""
    return bars.selectExpr(
        "symbol",
        "date_sub(trade_date, weekday(trade_date)) AS week_start",
        "open",
        "if(open IS NULL, NULL, trade_date) AS open_date",
        "high",
        "low",
        "close",
        "if(close IS NULL, NULL, trade_date) AS close_date",
        "cast(tottrdqty AS decimal(38, 0)) AS exact_quantity",
        "shiftleft(1, weekday(trade_date)) AS weekday_bits",
    )


def _merge_daily_bars(weeks: DataFrame, days: DataFrame) -> DataFrame:
    weekday_masks = weeks.select(*WEEK_KEY, col("weekday_bits").alias("included"))
    new_days = (
        days.join(weekday_masks, WEEK_KEY, "left")
        .filter("weekday_bits & coalesce(included, 0) = 0")
        .drop("included")
    )
    return (
        weeks.unionByName(new_days)
        .groupBy(WEEK_KEY)
        .agg(
            min_by("open", "open_date").alias("open"),
            F.min("open_date").alias("open_date"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "close_date").alias("close"),
            F.max("close_date").alias("close_date"),
            F.sum("exact_quantity").alias("exact_quantity"),
            bit_or("weekday_bits").alias("weekday_bits"),
        )
    )
