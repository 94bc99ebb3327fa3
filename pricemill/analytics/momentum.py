"""Momentum ranking of members by trailing return."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    last,
    lit,
    struct,
)

from pricemill.functions.dates import month_start
from pricemill.functions.windows import symbol_history_window
from pricemill.operators.ranking import rank_descending
from pricemill.schemas import BAR_KEY, HORIZON_WEEKS
from pricemill.session import materialize


def compute_momentum_ranks(closes: DataFrame) -> DataFrame:
    """Rank symbols by trailing return for each horizon on the last trading day of each month.

    The return is measured from the latest close at least one full horizon earlier. Ties share a rank.
    """
    # One row per month, so this is small enough to broadcast.
    month_ends = closes.groupBy(month_start("trade_date")).agg(
        F.max("trade_date").alias("trade_date")
    )
    base_closes = array(
        *(
            last(struct(lit(weeks).alias("weeks"), "trade_date", "close")).over(
                symbol_history_window().rangeBetween(
                    Window.unboundedPreceding, -7 * weeks
                )
            )
            for weeks in HORIZON_WEEKS
        )
    )
    returns = materialize(
        closes.withColumn("bases", base_closes)
        .join(broadcast(month_ends), "trade_date", "left_semi")
        .withColumn("base", explode(array_compact("bases")))
        .selectExpr(
            *BAR_KEY,
            "base.weeks",
            "base.trade_date AS base_date",
            "close / base.close AS gross_return"
        )
    )
    ranked = rank_descending(
        returns, "gross_return", "momentum_rank", within=["trade_date", "weeks"]
    )
    return ranked.withColumn("momentum_rank", col("momentum_rank").cast("int"))
