"""Market breadth metrics based on members' rolling highs and lows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from pricemill.functions.windows import symbol_history_window
from pricemill.operators.adjustment import adjust_prices
from pricemill.operators.extremes import add_rolling_extremes
from pricemill.operators.screens import is_near_high, latest_date_subquery
from pricemill.schemas import BAR_KEY, HORIZON_WEEKS, get_indicator_columns


def compute_high_low_breadth(universe: DataFrame) -> DataFrame:
    """Count the bars at a new high, at a new low or near the high, per date and horizon.

    Requires the indicator columns. A bar is not a new high or low if it only ties the previous extreme
    or is the only bar in its window.
    """
    horizons = array(*map(_breadth_counts, HORIZON_WEEKS)).alias("horizons")
    return (
        universe.groupBy("trade_date")
        .agg(horizons)
        .select("trade_date", inline("horizons"))
    )


def backtest_near_high_screen(
    bars: DataFrame, audit_log: DataFrame, days_ahead: int = 28
) -> DataFrame:
    """Backtest the near-high screen on each past date, comparing forward returns of selected and other members.

    Selection uses no future prices (no look-ahead bias). Symbols that stop trading are kept with a null return.
    """
    adjusted = adjust_prices(bars.select(*BAR_KEY, "high", "close"), audit_log)
    forward_window = symbol_history_window().rangeBetween(1, days_ahead)
    forward_close = last(when(col("close") > 0, col("close")), ignorenulls=True).over(
        forward_window
    )
    with_forward_return = adjusted.withColumn(
        "forward_return", try_divide(forward_close, "close")
    )
    return (
        add_rolling_extremes(with_forward_return, 52)
        .filter("close > 0 AND week_high_52 > 0")
        .filter(col("trade_date") <= latest_date_subquery(bars, days_ahead))
        .groupBy("trade_date", is_near_high().alias("selected"))
        .agg(
            count("*").alias("symbol_count"),
            count("forward_return").alias("priced_count"),
            avg("forward_return").alias("mean_gross_return"),
        )
    )


def _breadth_counts(weeks: int) -> Column:
    high, high_date, _, low_date = get_indicator_columns(weeks)
    return struct(
        lit(weeks).alias("weeks"),
        count("*").alias("bar_count"),
        expr(f"count_if({high_date} = trade_date AND {low_date} < trade_date)").alias(
            "new_highs"
        ),
        expr(f"count_if({low_date} = trade_date AND {high_date} < trade_date)").alias(
            "new_lows"
        ),
        count_if(is_near_high(high)).alias("near_highs"),
    )
