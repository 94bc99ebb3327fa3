"""Entity resolution of symbols into companies: a rename preserves the ISIN, and a split preserves the symbol."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    struct,
    unix_date,
)

from pricemill.operators.components import find_connected_components
from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.schemas import BAR_KEY
from pricemill.session import materialize


def build_symbol_lineage(bars: DataFrame) -> DataFrame:
    """Return each symbol's first and last trade dates, with the size and current symbol of its lineage.

    A lineage is a connected component of symbols linked by shared ISINs.
    """
    listings = materialize(
        bars.groupBy("symbol", "isin")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
        .withColumn("node", expr("'symbol:' || symbol"))
    )
    components = find_connected_components(
        listings.filter("isin != ''").selectExpr("node AS a", "'isin:' || isin AS b")
    )
    symbols = materialize(
        listings.groupBy("node", "symbol")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .join(components, "node", "left")
        .withColumns(
            {"lineage": coalesce("component", "node"), "salt": compute_salt("symbol")}
        )
    )
    # One placeholder ISIN can link a large part of the market, so salt the aggregation to avoid skew.
    lineage_window = Window.partitionBy("lineage")
    lineage_stats = (
        symbols.groupBy("lineage", "salt")
        .agg(F.min(_latest_first_sort_key()).alias("latest"), count("*").alias("size"))
        .select(
            "lineage",
            "salt",
            F.min("latest").over(lineage_window)["symbol"].alias("current_symbol"),
            F.sum("size").over(lineage_window).alias("lineage_size"),
        )
    )
    return symbols.join(lineage_stats, ["lineage", "salt"]).select(
        "symbol", "first_date", "last_date", "current_symbol", "lineage_size"
    )


def build_company_histories(bars: DataFrame) -> DataFrame:
    """Map every bar to the current symbol of its lineage, keeping the original symbol as ``traded_as``.

    Symbols that trade on the same day may be unrelated and only share a placeholder ISIN, so no bar is
    dropped. ``overlaps`` flags the bars on those days. ``is_preferred`` marks one bar per lineage and day:
    the one whose symbol has the latest final trade date.
    """
    value_cols = [name for name in bars.columns if name not in BAR_KEY]
    join_keys = ["current_symbol", "trade_date"]
    bars_with_lineage = bars.join(materialize(build_symbol_lineage(bars)), "symbol")
    overlapping_days = materialize(
        bars_with_lineage.groupBy(join_keys)
        .agg(
            F.min(_latest_first_sort_key())["symbol"].alias("preferred"),
            count("*").alias("rivals"),
        )
        .filter("rivals > 1")
    )
    return broadcast_or_salted_join(
        bars_with_lineage, overlapping_days, join_keys, compute_salt("symbol")
    ).select(
        col("current_symbol").alias("symbol"),
        "trade_date",
        col("symbol").alias("traded_as"),
        *value_cols,
        isnotnull("rivals").alias("overlaps"),
        expr("coalesce(preferred = symbol, true) AS is_preferred"),
    )


def _latest_first_sort_key() -> Column:
    return struct(-unix_date("last_date"), "symbol")
