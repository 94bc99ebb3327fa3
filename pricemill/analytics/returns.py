"""Per-symbol return and risk metrics, computed from adjusted closes."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    log,
    product,
    stddev_samp,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from pricemill.functions.action_terms import parse_dividend_amount
from pricemill.functions.windows import symbol_history_window
from pricemill.operators.adjustment import adjust_prices
from pricemill.schemas import BAR_KEY, DOUBLE, build_schema

TRADING_DAYS_PER_YEAR = 252


def get_adjusted_closes(bars: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return the symbol, date and adjusted close of each bar with a positive adjusted close."""
    closes = adjust_prices(bars.select(*BAR_KEY, "close"), audit_log)
    return closes.where("close > 0")


def compute_adjusted_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_date`` and the ``gross_return`` since the previous close, across gaps of any length.

    The previous close in the source files can't be used because it is not adjusted on an ex-date.
    """
    history_window = symbol_history_window()
    return closes.withColumns(
        {
            "previous_date": lag("trade_date").over(history_window),
            "gross_return": col("close") / lag("close").over(history_window),
        }
    )


def compute_adjusted_dividends(
    announcements: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Compute the cash ``dividend`` per current share for each symbol and ex-date, deduplicating repeated amounts."""
    amounts = announcements.select(
        "symbol", "exec_date", parse_dividend_amount(col("purpose")).alias("close")
    )
    # A dividend is paid on shares held the day before its ex-date, so it is adjusted like that day's close.
    as_closes = (
        amounts.dropna().distinct().withColumn("trade_date", date_sub("exec_date", 1))
    )
    return (
        adjust_prices(as_closes, audit_log)
        .groupBy("symbol", "exec_date")
        .agg(F.sum("close").alias("dividend"))
    )


def compute_total_returns(closes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Add the ``dividend`` since the previous close, the ``gross_total_return`` and its cumulative ``growth``.

    Dividends are unioned with the closes and sorted by date, so each symbol's rows need one shuffle and no join.
    """
    timeline = closes.unionByName(
        dividends.withColumnRenamed("exec_date", "trade_date"), allowMissingColumns=True
    )
    date_desc_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    next_close_date = F.min(when(isnotnull("close"), col("trade_date"))).over(
        date_desc_window
    )
    prev_close = lag("close").over(symbol_history_window())
    return (
        timeline.withColumn("trade_date", next_close_date)
        .where("trade_date IS NOT NULL")
        .groupBy(BAR_KEY)
        .agg(F.max("close").alias("close"), F.sum("dividend").alias("dividend"))
        .withColumn(
            "dividend",
            coalesce(when(prev_close.isNotNull(), col("dividend")), lit(0.0)),
        )
        .withColumn("gross_total_return", (col("close") + col("dividend")) / prev_close)
        .withColumn(
            "growth",
            coalesce(
                product("gross_total_return").over(symbol_history_window()), lit(1.0)
            ),
        )
    )


def compute_rolling_volatility(returns: DataFrame, weeks: int = 12) -> DataFrame:
    """Compute the rolling mean close and the annualised standard deviation of log returns."""
    window = symbol_history_window().rangeBetween(-7 * weeks, 0)
    return returns.withColumn("log_return", log("gross_return")).select(
        *BAR_KEY,
        avg("close").over(window).alias("mean_close"),
        count("gross_return").over(window).alias("return_count"),
        (
            stddev_samp("log_return").over(window) * math.sqrt(TRADING_DAYS_PER_YEAR)
        ).alias("volatility"),
    )


def compute_max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    peak = F.max(
        struct("close", (-unix_date("trade_date")).alias("earliness"), "trade_date")
    )
    drawdown = expr(
        "struct(close / peak.close AS trough_ratio, trade_date AS trough_date,"
        " peak.trade_date AS peak_date, peak.close AS peak_close)"
    )
    recovered = expr(
        "deepest.trough_ratio < 1 AND trade_date > deepest.trough_date AND close >= deepest.peak_close"
    )
    return (
        closes.withColumn("peak", peak.over(symbol_history_window()))
        .withColumn("deepest", F.min(drawdown).over(Window.partitionBy("symbol")))
        .groupBy(
            "symbol", "deepest.peak_date", "deepest.trough_date", "deepest.trough_ratio"
        )
        .agg(F.min(when(recovered, col("trade_date"))).alias("recovery_date"))
    )


def add_ema_columns(closes: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Add an exponential moving average ``ema_N`` per span, seeded with the symbol's first close and updated per bar.

    No window function can express the recurrence, so it runs in ``mapInPandas`` over sorted partitions,
    carrying the last EMA values of each batch into the next.
    """
    ema_spans = {f"ema_{span}": span for span in spans}
    schema = StructType(
        [*closes.schema, *build_schema(**dict.fromkeys(ema_spans, DOUBLE))]
    )
    return (
        closes.repartition("symbol")
        .sortWithinPartitions(BAR_KEY)
        .mapInPandas(partial(_compute_ema_batches, ema_spans), schema)
    )


def _compute_ema_batches(
    averages: dict[str, int], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    prev_tail: list[pd.DataFrame] = []
    for batch in filter(len, batches):
        # Initialise the EMA columns to the close. The previous batch's last row keeps its EMAs to seed the recurrence.
        pdf = pd.concat(
            [*prev_tail, batch.assign(**dict.fromkeys(averages, batch["close"]))],
            ignore_index=True,
        )
        by_symbol = pdf.groupby("symbol", sort=False)
        for name, span in averages.items():
            pdf[name] = (
                by_symbol[name].ewm(span=span, adjust=False).mean().droplevel("symbol")
            )
        yield pdf.tail(len(batch))
        prev_tail = [pdf.tail(1)]
