"""Monthly roll-ups of daily bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    when,
)

from pricemill.functions.dates import month_start
from pricemill.functions.numbers import exact_sum
from pricemill.operators.ranking import top_n_per_group
from pricemill.operators.universe import get_member_symbols

TURNOVER_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into one bar per symbol and calendar month, ignoring nulls in each column."""
    return bars.groupBy("symbol", _trade_month()).agg(
        min_by("open", _date_if_present("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", _date_if_present("close")).alias("close"),
        exact_sum("tottrdqty").alias("tottrdqty"),
        F.sum("tottrdval").alias("tottrdval"),
        count("*").alias("bar_count"),
    )


def rank_liquidity_leaders(
    bars: DataFrame, members: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return each month's ``top_n`` symbols by turnover, with a membership flag."""
    monthly_turnover = (
        bars.filter("tottrdval > 0")
        .groupBy(_trade_month(), "symbol")
        .agg(F.sum("tottrdval").alias("turnover"), count("*").alias("traded_days"))
    )
    turnover_window = Window.partitionBy("trade_month").orderBy(
        desc("turnover"), "symbol"
    )
    leaders = top_n_per_group(monthly_turnover, turnover_window, top_n, "turnover_rank")
    member_flags = get_member_symbols(members).withColumn("is_member", lit(True))
    return (
        leaders.join(member_flags, "symbol", "left")
        .fillna({"is_member": False})
        .select(
            "trade_month",
            "symbol",
            "turnover_rank",
            "turnover",
            "traded_days",
            "is_member",
        )
    )


def approx_turnover_quantiles(bars: DataFrame) -> DataFrame:
    """Compute approximate quantiles of positive daily turnover per month, using mergeable sketches."""
    quantiles = percentile_approx(
        "tottrdval", list(TURNOVER_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        bars.filter("tottrdval > 0")
        .groupBy(_trade_month())
        .agg(
            count("*").alias("bar_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(TURNOVER_QUANTILES)),
        )
    )


def _trade_month() -> Column:
    return month_start("trade_date").alias("trade_month")


def _date_if_present(price_col: str) -> Column:
    return when(isnotnull(price_col), col("trade_date"))
