"""Anomaly detection that ranks stored bars by how likely they are to be data errors.

A real price move persists and leaves the bar internally consistent. An error either reverts the next
day or makes the bar's fields contradict each other. Each signal therefore measures an inconsistency,
scaled by the symbol's typical daily move, rather than the size of a move alone. The model is the
market-wide empirical distribution of each signal, and bars are scored by their tail probabilities.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    log2,
    median,
    posexplode,
    sort_array,
    try_divide,
    when,
    zip_with,
)

from pricemill.functions.columns import any_of, array_sum
from pricemill.functions.numbers import clamp
from pricemill.functions.windows import symbol_history_window
from pricemill.operators.adjustment import adjust_prices
from pricemill.operators.ranking import rank_descending
from pricemill.schemas import BAR_KEY, NUMBER_FIELDS, PRICE_FIELDS, VOLUME_FIELDS
from pricemill.session import materialize

TRADED_PRICES = ("open", "high", "low", "close", "last")

# The log of an impossible value is null, which suppresses the other signals. Double its weight to compensate.
SIGNAL_WEIGHTS = {
    "IMPOSSIBLE_VALUE": 2,
    "MISSING_VALUE": 1,
    "PRICE_SPIKE": 1,
    "OUTSIDE_RANGE": 1,
    "TURNOVER_MISMATCH": 1,
    "PREVCLOSE_MISMATCH": 1,
}

# Typical daily log move: the default for symbols without history, and the lower bound for all symbols.
DEFAULT_MOVE, LEAST_MOVE = 0.02, 0.005
# Largest daily move still considered normal, as a multiple of the typical move.
LARGE_MOVE = 8
# Signals are binned on a log scale, two bins per doubling from 1/16 of the typical move.
# Rule violations go in the last bin.
MAX_BIN = 31


def detect_bad_bars(bars: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return every bar with its ``error_score``, top contributing ``main_signal`` and 1-based ``error_rank``.

    The score is the weighted sum of each signal's surprisal: the negative log of the fraction of bars
    whose signal is at least as strong. A bar with no signals scores 0.
    """
    signals = _build_anomaly_signals()
    bins = array(*(_bin_signal(signals[name]) for name in SIGNAL_WEIGHTS))
    binned = materialize(
        _add_context_features(bars, audit_log).select(*BAR_KEY, bins.alias("bins"))
    )

    surprisals = zip_with(
        "bins",
        _fit_surprisal_scores(binned),
        lambda bin_no, bin_scores: bin_scores[bin_no],
    )
    max_surprisal = array_max("surprises")
    name = element_at(
        lit(list(SIGNAL_WEIGHTS)),
        array_position("surprises", max_surprisal).cast("int"),
    )
    scored = binned.withColumn("surprises", surprisals).select(
        *BAR_KEY,
        array_sum("surprises").alias("error_score"),
        when(max_surprisal > 0, name).alias("main_signal"),
    )
    return rank_descending(scored, "error_score", "error_rank")


def _add_context_features(bars: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Add adjusted log prices, the median price level of the bar and its neighbours, and the typical daily move."""
    window = symbol_history_window()
    # Turnover and the previous close correspond to unadjusted prices, so check them before adjusting.
    log_vwap = log(try_divide("tottrdval", "tottrdqty"))
    unadjusted = bars.select(
        *BAR_KEY,
        *NUMBER_FIELDS,
        _distance_outside_range(log_vwap, log_vwap).alias("off_range"),
        F.abs(log("prevclose") - log(lag("close").over(window))).alias("off_previous"),
    )

    level = col("level")
    prev_level = lag("level").over(window)
    next_level = lead("level").over(window)
    median_level = greatest(
        least(prev_level, next_level), least(greatest(prev_level, next_level), level)
    )
    # The first and last bars have one neighbour, which can't distinguish a jump from an error, so it gets half weight.
    midpoint = (level + coalesce(prev_level, next_level, level)) / 2
    reference_level = when(
        prev_level.isNotNull() & next_level.isNotNull(), median_level
    ).otherwise(midpoint)
    median_move = median("move").over(Window.partitionBy("symbol"))
    return (
        adjust_prices(unadjusted, audit_log)
        .withColumn("logs", sort_array(array_compact(array(*map(log, TRADED_PRICES)))))
        .withColumn("level", expr("get(logs, int(size(logs) div 2))"))
        .withColumns({"agreed": reference_level, "move": F.abs(level - prev_level)})
        .withColumn(
            "usual_move",
            greatest(coalesce(median_move, lit(DEFAULT_MOVE)), lit(LEAST_MOVE)),
        )
    )


def _build_anomaly_signals() -> dict[str, Column]:
    min_log_price = array_min("logs")
    max_log_price = array_max("logs")
    reference_level = col("agreed")
    move_threshold = LARGE_MOVE * col("usual_move")
    rule_violation = float("inf")
    return {
        "IMPOSSIBLE_VALUE": when(
            (least(*PRICE_FIELDS) <= 0) | (least(*VOLUME_FIELDS) < 0), rule_violation
        ),
        "MISSING_VALUE": when(any_of(map(isnull, NUMBER_FIELDS)), rule_violation),
        "PRICE_SPIKE": greatest(
            max_log_price - reference_level, reference_level - min_log_price
        )
        - move_threshold,
        "OUTSIDE_RANGE": _distance_outside_range(min_log_price, max_log_price),
        "TURNOVER_MISMATCH": col("off_range"),
        # Flag the previous close only if it is inconsistent with both the previous bar and the current bar.
        "PREVCLOSE_MISMATCH": least(
            "off_previous", F.abs(log("prevclose") - col("level")) - move_threshold
        ),
    }


def _distance_outside_range(min_log_price: Column, max_log_price: Column) -> Column:
    return greatest(max_log_price - log("high"), log("low") - min_log_price)


def _bin_signal(signal: Column) -> Column:
    return clamp(2 * log2(signal / col("usual_move")) + 9, 0, MAX_BIN).cast("int")


def _fit_surprisal_scores(binned: DataFrame) -> Column:
    """Compute the weighted surprisal per signal and bin, from the fraction of bars in that bin or a higher one.

    The histogram collected to the driver has at most one row per signal and bin, regardless of the number of bars.
    """
    counts = np.zeros((len(SIGNAL_WEIGHTS), MAX_BIN + 1))
    histogram = (
        binned.select(posexplode("bins").alias("signal_no", "bin_no"))
        .groupBy("signal_no", "bin_no")
        .count()
    )
    for signal_no, bin_no, count in histogram.collect():
        counts[signal_no, bin_no] = count
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    surprisals = np.log(tail_counts[:, :1] / tail_counts)
    return array(
        *(
            lit(weight * bin_scores)
            for weight, bin_scores in zip(SIGNAL_WEIGHTS.values(), surprisals)
        )
    )
