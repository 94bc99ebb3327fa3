"""Full and incremental refreshes of the adjusted universe and its rolling highs and lows."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
)

from pricemill.functions.dates import date_literal, month_start
from pricemill.operators import extremes
from pricemill.operators.joins import broadcast_if_small
from pricemill.operators.merging import (
    find_changed_rows,
    add_change_type,
    find_new_rows,
)
from pricemill.operators.universe import derive_universe
from pricemill.schemas import (
    BAR_KEY,
    HORIZON_WEEKS,
    INDICATOR_COLUMNS,
    PRICE_FIELDS,
    UNIVERSE_SCHEMA,
    get_indicator_columns,
)
from pricemill.session import materialize, create_empty_df
from pricemill.sources.tables import Table
from pricemill.sources.warehouse import Warehouse

_INPUT_TABLES = ("universe_raw", "action_log")
_DERIVED_COLUMNS = PRICE_FIELDS + INDICATOR_COLUMNS


def update_indicators(warehouse: Warehouse) -> None:
    """Adjust all members' bars using the full audit log and recompute all 16 indicator columns."""
    input_versions = warehouse.versions(*_INPUT_TABLES)
    warehouse.universe.replace(
        derive_universe(warehouse.universe_raw.read(), warehouse.action_log.read())
    )
    warehouse.universe.record_inputs(input_versions)


def refresh_extremes(warehouse: Warehouse, weeks: int) -> None:
    """Overwrite one horizon's four columns on every row of the adjusted universe."""
    input_versions = warehouse.universe.manifest().inputs
    warehouse.universe.replace(
        extremes.add_rolling_extremes(warehouse.universe.read(), weeks)
    )
    warehouse.universe.record_inputs(input_versions)


def fill_missing_extremes(warehouse: Warehouse, weeks: int) -> DataFrame:
    """Backfill one horizon, updating only the rows where any of its four columns is null.

    Returns those columns for the whole updated table, with a ``was_incomplete`` flag.
    """
    incomplete_ranges = _SymbolDateRanges(
        warehouse.universe.read().filter(extremes.has_missing_extremes(weeks))
    )
    recomputed = extremes.fill_missing_extremes(
        incomplete_ranges.rows_around(warehouse.universe, days_before=7 * weeks), weeks
    )
    backfilled = materialize(recomputed.filter("was_incomplete"))
    warehouse.universe.upsert(backfilled)
    indicators = warehouse.universe.read().select(
        *BAR_KEY, *get_indicator_columns(weeks)
    )
    return indicators.join(
        backfilled.select(*BAR_KEY, "was_incomplete"), BAR_KEY, "left"
    ).fillna({"was_incomplete": False})


def refresh_changed_indicators(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the adjusted universe with the bars and actions added since the last refresh.

    A new bar affects only its own symbol for the following year, and a new action only its symbol up to a
    year after the ex-date. Only those ranges are recomputed, and only monthly partitions with changed values
    are rewritten. Falls back to a full refresh if an input was revised rather than appended to. Returns the
    changed rows, with ``change_type`` INSERTED or UPDATED.
    """
    universe = warehouse.universe
    input_versions = warehouse.versions(*_INPUT_TABLES)
    processed_versions = universe.manifest().inputs
    if input_versions == processed_versions:
        return _find_changed_bars(
            create_empty_df(warehouse.spark, UNIVERSE_SCHEMA),
            create_empty_df(warehouse.spark, UNIVERSE_SCHEMA),
        )
    if not processed_versions or any(
        warehouse.table(name).manifest().revised_in > processed_versions[name]
        for name in _INPUT_TABLES
    ):
        old_bars = universe.read()
        update_indicators(warehouse)
        return _find_changed_bars(old_bars, universe.read())

    written_keys = warehouse.universe_raw.read_written_since(
        processed_versions["universe_raw"]
    ).select(BAR_KEY)
    action_date_bounds = warehouse.action_log.read_written_since(
        processed_versions["action_log"]
    ).select("symbol", explode(array(date_literal(datetime.date.min), "exec_date")))
    affected_ranges = _SymbolDateRanges(
        find_new_rows(
            universe.read_months_of(written_keys), written_keys, BAR_KEY
        ).union(action_date_bounds)
    )
    window_days = 7 * max(HORIZON_WEEKS)
    derived = derive_universe(
        affected_ranges.rows_around(warehouse.universe_raw, window_days, window_days),
        warehouse.action_log.read(),
    )
    old_bars, new_bars = (
        affected_ranges.rows_around(source, days_after=window_days)
        for source in (universe, derived)
    )
    recomputed = materialize(
        add_change_type(old_bars, new_bars, BAR_KEY, _DERIVED_COLUMNS)
    )
    changes = recomputed.filter("change_type IS NOT NULL")
    _write_changes(universe, changes, recomputed)
    universe.record_inputs(input_versions)
    return changes


def _write_changes(universe: Table, changes: DataFrame, recomputed: DataFrame) -> None:
    """Overwrite each symbol's changed date range with rows from ``recomputed``, only in the months where it has changes.

    An action changes a symbol's entire history, so the changed keys quickly become too large to broadcast. Joining
    on one range per symbol instead avoids shuffling and sorting the stored bars just to find the rows to retain.
    """
    trade_date = col("trade_date")
    trade_month = month_start("trade_date")
    changed_ranges = changes.groupBy(col("symbol").alias("changed_symbol")).agg(
        F.min(trade_date).alias("first_change"),
        F.max(trade_date).alias("last_change"),
        collect_set(trade_month).alias("months"),
    )
    changed_ranges = broadcast_if_small(materialize(changed_ranges))
    in_changed_range = (
        (col("symbol") == col("changed_symbol"))
        & trade_date.between(col("first_change"), col("last_change"))
        & array_contains("months", trade_month)
    )
    universe.merge(
        recomputed.join(changed_ranges, in_changed_range, "left_semi"),
        lambda existing, incoming: existing.join(
            changed_ranges, in_changed_range, "left_anti"
        ).unionByName(incoming),
    )


def _find_changed_bars(old_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    return find_changed_rows(old_bars, new_bars, BAR_KEY, _DERIVED_COLUMNS)


class _SymbolDateRanges:
    """The range from the earliest to the latest trade date of each symbol in the given bars."""

    def __init__(self, bars: DataFrame):
        date_ranges = materialize(
            bars.groupBy("symbol").agg(
                F.min("trade_date").alias("span_start"),
                F.max("trade_date").alias("span_end"),
            )
        )
        bounds = date_ranges.agg(F.min("span_start"), F.max("span_end")).first()
        self._start, self._end = (
            (bound or datetime.date.min).toordinal() for bound in bounds
        )
        self._spans = broadcast_if_small(date_ranges)

    def rows_around(
        self, bars: Table | DataFrame, days_before: int = 0, days_after: int = 0
    ) -> DataFrame:
        """Return the bars within their symbol's padded date range, pruning partitions if ``bars`` is a ``Table``."""
        if isinstance(bars, Table):
            bounds = max(self._start - days_before, 1), min(
                self._end + days_after, datetime.date.max.toordinal()
            )
            bars = bars.read_between(*map(datetime.date.fromordinal, bounds))
        in_range = col("trade_date").between(
            date_sub("span_start", days_before), date_add("span_end", days_after)
        )
        return bars.join(self._spans, "symbol").filter(in_range).select(bars.columns)
