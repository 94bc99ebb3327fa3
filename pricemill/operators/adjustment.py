"""Back-adjust prices using the adjustment factors in the audit log.

The log has one row per symbol, ex-date and action type, and there are at most a dozen types. The number of
actions per symbol is therefore bounded by the date range, so they can safely be collected into an array.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    product,
    row_number,
    sort_array,
    struct,
    unix_date,
)

from pricemill.schemas import ACTION_KEY, BAR_KEY, PRICE_FIELDS


def adjust_prices(bars: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Multiply the price columns present in ``bars`` by the factor of every action with a later ex-date.

    Factors are applied sequentially, ordered by ex-date and then type. Multiplying them together first would
    change floating-point rounding, and therefore which adjusted highs tie. Volumes are not adjusted.
    """
    adjusted_cols = {
        name: _apply_factors(name, "pending")
        for name in PRICE_FIELDS
        if name in bars.columns
    }
    return (
        _with_pending_actions(bars, audit_log)
        .withColumns(adjusted_cols)
        .select(bars.columns)
    )


def get_prices_as_of(
    bars: DataFrame, audit_log: DataFrame, moment: datetime.datetime
) -> DataFrame:
    """Return each bar's point-in-time adjusted close as of ``moment``, alongside its current adjusted close."""
    if moment.tzinfo is None:
        raise ValueError("moment needs a time zone")
    flagged_log = audit_log.withColumn(
        "was_known", col("applied_timestamp") <= lit(moment)
    )
    return (
        _with_pending_actions(bars, flagged_log, "was_known")
        .withColumn("known", expr("filter(pending, action -> action.was_known)"))
        .select(
            *BAR_KEY,
            _apply_factors("close", "known").alias("close_then"),
            _apply_factors("close", "pending").alias("close_now"),
            expr("bigint(size(pending) - size(known)) AS later_actions"),
        )
    )


def build_action_timeline(audit_log: DataFrame) -> DataFrame:
    """Number each symbol's actions in application order, with the cumulative factor for the bars just before each."""
    symbol_window = Window.partitionBy("symbol")
    epoch_day = unix_date("exec_date")
    preceding_window = symbol_window.orderBy(epoch_day).rangeBetween(
        Window.unboundedPreceding, -1
    )
    current_and_later_window = symbol_window.orderBy(desc("exec_date"))
    return audit_log.select(
        *ACTION_KEY,
        "adjustment_factor",
        row_number()
        .over(symbol_window.orderBy("exec_date", "action_type"))
        .alias("sequence_no"),
        F.max("exec_date").over(preceding_window).alias("previous_exec_date"),
        product("adjustment_factor")
        .over(current_and_later_window)
        .alias("cumulative_factor"),
    )


def _with_pending_actions(
    bars: DataFrame, audit_log: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``pending``, an array of the actions that take effect after the bar, in application order."""
    action = struct("exec_date", "action_type", "adjustment_factor", *extra_cols)
    timelines = audit_log.groupBy("symbol").agg(
        sort_array(collect_list(action)).alias("timeline")
    )
    pending = expr(
        "coalesce(filter(timeline, action -> action.exec_date > trade_date), array())"
    )
    return bars.join(timelines, "symbol", "left").withColumn("pending", pending)


def _apply_factors(price_col: str, actions_col: str) -> Column:
    return expr(
        f"aggregate({actions_col}, `{price_col}`, (price, action) -> price * action.adjustment_factor)"
    )
