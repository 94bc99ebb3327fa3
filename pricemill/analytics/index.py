"""Equal-weighted index of the members, and each member's beta and correlation against it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    log,
    product,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from pricemill.session import materialize


def compute_daily_mean_returns(returns: DataFrame) -> DataFrame:
    """Return the count and arithmetic mean of non-null gross returns per date. The mean defaults to 1."""
    return returns.groupBy("trade_date").agg(
        count("gross_return").alias("constituents"),
        coalesce(avg("gross_return"), lit(1.0)).alias("mean_gross_return"),
    )


def build_equal_weight_index(
    returns: DataFrame, base_level: float = 1000.0
) -> DataFrame:
    """Compound the daily mean returns into an index level. The unpartitioned window has only one row per date."""
    cumulative_growth = product("mean_gross_return").over(Window.orderBy("trade_date"))
    return compute_daily_mean_returns(returns).withColumn(
        "index_level", base_level * cumulative_growth
    )


def compute_market_betas(returns: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute the beta and correlation of each symbol's log returns against the index's log returns."""
    returns = materialize(
        returns.filter("gross_return IS NOT NULL").select(
            "symbol", "trade_date", "gross_return"
        )
    )
    # One row per date, so this is small enough to broadcast.
    market_returns = compute_daily_mean_returns(returns).select(
        "trade_date", log("mean_gross_return").alias("x")
    )
    symbol_returns = returns.withColumn("y", log("gross_return"))
    # Floating-point error can give a constant series a tiny positive variance, so compare min and max instead.
    x_varies, y_varies = (F.min(name) < F.max(name) for name in "xy")
    covariance = covar_pop("x", "y")
    x_variance = var_pop("x")
    y_variance = var_pop("y")
    return (
        symbol_returns.join(broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            when(x_varies, try_divide(covariance, x_variance)).alias("beta"),
            when(
                x_varies & y_varies,
                try_divide(covariance, sqrt(x_variance * y_variance)),
            ).alias("correlation"),
        )
        .filter(col("return_count") >= min_returns)
    )
