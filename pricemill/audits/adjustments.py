"""Reconciliation of the audit log against observed price moves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    desc,
    desc_nulls_first,
    expr,
    last,
    product,
    when,
)

from pricemill.schemas import ACTION_KEY, BAR_KEY


def find_unexplained_price_jumps(
    returns: DataFrame,
    audit_log: DataFrame,
    announcements: DataFrame,
    lower: float = 0.7,
    upper: float = 1.4,
) -> DataFrame:
    """Find adjusted returns outside the bounds, with counts of logged actions and announcements in each period.

    Events are pre-aggregated per symbol and day, and each jump is exploded into one row per day. This keeps
    the join one-to-one, however many announcements a symbol has.
    """
    jump_cols = [*BAR_KEY, "previous_date", "gross_return"]
    jump_days = (
        returns.filter(~col("gross_return").between(lower, upper))
        .select(
            *jump_cols,
            expr(
                "explode(sequence(1, datediff(trade_date, previous_date))) AS days_after"
            ),
        )
        .withColumn("exec_date", date_add("previous_date", "days_after"))
    )
    event_counts = (
        audit_log.selectExpr("symbol", "exec_date", "true AS is_logged")
        .union(announcements.selectExpr("symbol", "exec_date", "false"))
        .groupBy("symbol", "exec_date")
        .agg(
            expr("count_if(is_logged) AS logged"),
            expr("count_if(NOT is_logged) AS announced"),
        )
    )
    return (
        jump_days.join(event_counts, ["symbol", "exec_date"], "left")
        .groupBy(jump_cols)
        .agg(
            expr("coalesce(sum(logged), 0) AS logged_actions"),
            expr("coalesce(sum(announced), 0) AS announcement_count"),
        )
    )


def audit_adjustment_continuity(
    bars: DataFrame, audit_log: DataFrame, tolerance: float = 0.15
) -> DataFrame:
    """Compare each logged action's adjustment factor with the move in the unadjusted close across its ex-date.

    Actions between the same two closes are evaluated together, using the product of their factors.
    """
    closes = bars.filter("close > 0").selectExpr(
        "symbol", "trade_date AS exec_date", "struct(trade_date, close) AS bar"
    )
    timeline = audit_log.select(*ACTION_KEY, "adjustment_factor").unionByName(
        closes, allowMissingColumns=True
    )
    # A bar on an ex-date already trades without the entitlement, so it sorts after that day's actions.
    symbol_window = Window.partitionBy("symbol")
    asc_window = symbol_window.orderBy("exec_date", asc_nulls_last("action_type"))
    desc_window = symbol_window.orderBy(
        desc("exec_date"), desc_nulls_first("action_type")
    )
    gap_window = (
        Window.partitionBy("symbol", "before.trade_date")
        .orderBy("exec_date", "action_type")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    nearest_bar = last("bar", ignorenulls=True)
    observed = col("observed_factor")
    expected = col("expected_factor")
    return (
        timeline.withColumns(
            {
                "before": nearest_bar.over(asc_window),
                "after": nearest_bar.over(desc_window),
            }
        )
        .filter("action_type IS NOT NULL")
        .withColumn("observed_factor", col("after.close") / col("before.close"))
        .select(
            *ACTION_KEY,
            col("before.trade_date").alias("before_date"),
            col("after.trade_date").alias("after_date"),
            observed,
            when(
                observed.isNotNull(), product("adjustment_factor").over(gap_window)
            ).alias("expected_factor"),
        )
        .withColumn("is_suspect", F.abs(observed - expected) > tolerance * observed)
    )
