"""Rolling highs and lows over calendar windows, with the dates they occurred.

A Spark sliding window re-aggregates its whole frame for every row, which means about 450 row visits
per bar across the four horizons. Here Spark only shuffles and sorts the bars. Each task then answers
all windows of an Arrow batch with range minimum queries on a sparse table, keeping only that batch and
one year of one symbol's history in memory.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, struct
from pyspark.sql.types import StructType

from pricemill.functions.columns import any_of
from pricemill.schemas import (
    BAR_KEY,
    HORIZON_WEEKS,
    get_indicator_columns,
    get_indicator_types,
    build_schema,
)


def add_rolling_extremes(
    bars: DataFrame, weeks: int | Sequence[int] = HORIZON_WEEKS, low_col: str = "high"
) -> DataFrame:
    """Add or overwrite the four indicator columns for each horizon in ``weeks``.

    A bar's window covers its symbol's bars from ``7 * weeks`` days earlier through its own date. The
    high is the maximum ``high`` in the window and the low is the minimum ``low_col``. That also defaults
    to ``high``, giving the lowest daily high; pass ``low`` for the lowest price. Ties resolve to the
    earliest date, and nulls are ignored.

    ``bars`` must have one row per symbol and date. All columns are passed through, so prune unused ones first.
    """
    horizons = [weeks] if isinstance(weeks, int) else list(weeks)
    indicator_schema = build_schema(**get_indicator_types(*horizons))
    bars = bars.drop(*indicator_schema.names)
    sorted_bars = bars.repartition("symbol").sortWithinPartitions(BAR_KEY)
    return sorted_bars.mapInArrow(
        partial(_append_extremes, horizons, low_col),
        StructType([*bars.schema, *indicator_schema]),
    )


def has_missing_extremes(weeks: int) -> Column:
    """Check whether any of the horizon's four indicator columns is null."""
    return any_of(isnull(name) for name in get_indicator_columns(weeks))


def fill_missing_extremes(bars: DataFrame, weeks: int) -> DataFrame:
    """Recompute a horizon's four columns where any of them is null, flagging those rows with ``was_incomplete``.

    Complete rows keep their values, even if backfilled bars have made them stale.
    """
    indicator_cols = get_indicator_columns(weeks)
    flagged = bars.withColumns(
        {
            "was_incomplete": has_missing_extremes(weeks),
            "stored": struct(*indicator_cols),
        }
    )
    filled = add_rolling_extremes(flagged, weeks).withColumns(
        {
            name: expr(f"if(was_incomplete, {name}, stored.{name})")
            for name in indicator_cols
        }
    )
    return filled.select(*bars.columns, "was_incomplete")


def _append_extremes(
    horizons: Sequence[int], low_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    required_cols = list(dict.fromkeys([*BAR_KEY, "high", low_col]))
    lookback: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        bars = pa.concat_batches([*lookback, batch.select(required_cols)])
        day_index = _build_day_index(bars)
        ends = np.arange(len(bars) - len(batch), len(bars))
        starts = {
            weeks: np.searchsorted(day_index, day_index[ends] - 7 * weeks)
            for weeks in horizons
        }
        max_window_rows = int((ends - starts[max(horizons)]).max()) + 1
        high_table = _SparseTable(bars["high"], max_window_rows, greatest=True)
        low_table = _SparseTable(bars[low_col], max_window_rows, greatest=False)
        columns, names = batch.columns, batch.schema.names
        for weeks in horizons:
            for table in high_table, low_table:
                extreme_indices = table.positions(starts[weeks], ends)
                columns += [
                    table.prices.take(extreme_indices),
                    bars["trade_date"].take(extreme_indices),
                ]
            names += get_indicator_columns(weeks)
        yield pa.RecordBatch.from_arrays(columns, names)
        lookback = [bars.slice(starts[max(horizons)][-1])]


def _build_day_index(bars: pa.RecordBatch) -> np.ndarray:
    """Return ascending day numbers for sorted bars, offset per symbol so that no window spans two symbols."""
    symbols = bars["symbol"]
    is_new_symbol = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(
        zero_copy_only=False
    )
    symbol_ids = np.concatenate([[0], np.cumsum(is_new_symbol)])
    return (symbol_ids << 33) + bars["trade_date"].cast(pa.int32()).to_numpy()


class _SparseTable:
    """Sparse table that finds the earliest maximum or minimum price in any range of up to ``max_window_rows`` rows."""

    def __init__(self, prices: pa.Array, max_window_rows: int, greatest: bool):
        self.prices = prices
        values = prices.to_numpy(zero_copy_only=False)
        self._is_null = np.isnan(values)
        # A stable sort breaks ties in favor of the earlier row. Nulls rank last.
        self._by_rank = np.argsort(-values if greatest else values, kind="stable")
        ranks = np.empty_like(self._by_rank)
        ranks[self._by_rank] = np.arange(len(values))
        # Level k holds the minimum rank among the 2**k rows starting at each index.
        self._levels = np.tile(ranks, (max_window_rows.bit_length(), 1))
        for k in range(1, len(self._levels)):
            prev_level = self._levels[k - 1]
            half = 1 << (k - 1)
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self._levels[k, :-half]
            )

    def positions(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the row index of the extreme price in each inclusive range, or null if all its prices are null."""
        level = np.frexp(ends - starts + 1)[1] - 1
        min_ranks = np.minimum(
            self._levels[level, starts], self._levels[level, ends + 1 - (1 << level)]
        )
        extreme_indices = self._by_rank[min_ranks]
        return pa.array(extreme_indices, mask=self._is_null[extreme_indices])
