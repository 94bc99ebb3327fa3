"""Queries for member bars, adjusted prices, rolling highs and lows, and stock screens."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from pricemill.operators import adjustment, extremes, merging, screens, universe
from pricemill.schemas import BAR_KEY, HORIZON_WEEKS, PRICE_FIELDS
from pricemill.sources.datasets import read_table

RESTATEMENT_TIMESTAMP = datetime.datetime(2024, 8, 1, tzinfo=datetime.UTC)


def read_bars_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the inputs to price adjustment: the unadjusted universe and the action log."""
    return read_table(spark, data_dir, "universe_raw"), read_table(
        spark, data_dir, "action_log"
    )


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars of every symbol that has ever been on a member list."""
    return universe.select_universe(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "member_lists")
    )


MEMBER_BARS_SQL = 'SELECT * EXCLUDE ("timestamp") FROM bars WHERE symbol IN (SELECT symbol FROM member_lists)'


def missing_member_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member bars missing from the universe, which the next build will insert."""
    return merging.find_new_rows(
        read_table(spark, data_dir, "universe_raw"),
        select_universe(spark, data_dir),
        BAR_KEY,
    )


MISSING_MEMBER_BARS_SQL = f"SELECT b.* FROM ({MEMBER_BARS_SQL}) b ANTI JOIN universe_raw USING (symbol, trade_date)"


def action_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's logged actions in the order applied, with cumulative adjustment factors."""
    return adjustment.build_action_timeline(read_table(spark, data_dir, "action_log"))


ACTION_TIMELINE_SQL = """
SELECT a.symbol, a.exec_date, a.action_type, a.adjustment_factor,
       count(*) FILTER ((b.exec_date, b.action_type) <= (a.exec_date, a.action_type))::INTEGER AS sequence_no,
       max(b.exec_date) FILTER (b.exec_date < a.exec_date) AS previous_exec_date,
       product(b.adjustment_factor) FILTER (b.exec_date >= a.exec_date) AS cumulative_factor
FROM action_log a JOIN action_log b USING (symbol) GROUP BY 1, 2, 3, 4
"""


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust member bars for all logged corporate actions."""
    return adjustment.adjust_prices(*read_bars_and_log(spark, data_dir))


def _adjusted_price_sql(price_col: str, factors_col: str) -> str:
    return f'list_reduce(list_prepend("{price_col}", coalesce({factors_col}, [])), lambda price, factor: price * factor)'


_FACTORS_SQL = "list(adjustment_factor ORDER BY exec_date, action_type)"
_BARS_WITH_LATER_ACTIONS_SQL = "universe_raw b JOIN action_log a ON a.symbol = b.symbol AND a.exec_date > b.trade_date"

ADJUSTED_BARS_SQL = f"""
SELECT bar.* REPLACE ({", ".join(f'{_adjusted_price_sql(name, "factors")} AS "{name}"' for name in PRICE_FIELDS)})
FROM universe_raw bar LEFT JOIN (
    SELECT b.symbol, b.trade_date, {_FACTORS_SQL} AS factors FROM {_BARS_WITH_LATER_ACTIONS_SQL} GROUP BY 1, 2
) USING (symbol, trade_date)
"""


def prices_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime.datetime = RESTATEMENT_TIMESTAMP,
) -> DataFrame:
    """Return point-in-time adjusted closes, using the action log as of ``moment``, alongside current values."""
    return adjustment.get_prices_as_of(*read_bars_and_log(spark, data_dir), moment)


_AS_OF_CONDITION_SQL = f"applied_timestamp <= TIMESTAMPTZ '{RESTATEMENT_TIMESTAMP}'"

PRICES_AS_OF_SQL = f"""
SELECT symbol, trade_date, {_adjusted_price_sql("close", "known")} AS close_then,
       {_adjusted_price_sql("close", "factors")} AS close_now, coalesce(later, 0) AS later_actions
FROM universe_raw LEFT JOIN (
    SELECT b.symbol, b.trade_date, {_FACTORS_SQL} AS factors, {_FACTORS_SQL} FILTER ({_AS_OF_CONDITION_SQL}) AS known,
           count(*) FILTER (NOT {_AS_OF_CONDITION_SQL}) AS later
    FROM {_BARS_WITH_LATER_ACTIONS_SQL} GROUP BY 1, 2
) USING (symbol, trade_date)
"""


def rolling_extremes(
    spark: SparkSession, data_dir: str, weeks: int = 52, low_col: str = "low"
) -> DataFrame:
    """Compute the unadjusted rolling high and low over ``weeks`` weeks for every stored bar in the market."""
    price_cols = sorted({"high", low_col})
    bars = read_table(spark, data_dir, "bars").select(*BAR_KEY, *price_cols)
    return extremes.add_rolling_extremes(bars, weeks, low_col).drop(*price_cols)


def extremes_sql(
    bars_table: str, horizons: tuple[int, ...] = HORIZON_WEEKS, low_col: str = "high"
) -> str:
    """Build a self-join query that returns the key and indicator columns for each row of ``bars_table``."""
    select_exprs = []
    for weeks in horizons:
        for extreme, price_col, direction in ("high", "past.high", "DESC"), (
            "low",
            f"past.{low_col}",
            "ASC",
        ):
            order_by = f"ORDER BY {price_col} {direction}, past.trade_date"
            window_filter = f"FILTER (bar.trade_date - past.trade_date <= {7 * weeks} AND {price_col} IS NOT NULL)"
            select_exprs.append(
                f"first({price_col} {order_by}) {window_filter} AS week_{extreme}_{weeks}"
            )
            select_exprs.append(
                f"first(past.trade_date {order_by}) {window_filter} AS week_{extreme}_{weeks}_date"
            )
    return f"""
    SELECT bar.symbol, bar.trade_date, {", ".join(select_exprs)}
    FROM {bars_table} bar JOIN {bars_table} past
        ON past.symbol = bar.symbol AND past.trade_date BETWEEN bar.trade_date - {7 * max(horizons)} AND bar.trade_date
    GROUP BY 1, 2
    """


MARKET_EXTREMES_SQL = extremes_sql("bars", (52,), "low")

ADJUSTED_UNIVERSE_SQL = f"""
WITH adjusted AS MATERIALIZED ({ADJUSTED_BARS_SQL})
SELECT * FROM adjusted JOIN ({extremes_sql("adjusted")}) USING (symbol, trade_date)
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's adjusted close and 52-week high and low on the latest trade date, sorted by symbol."""
    return screens.derive_latest_snapshot(*read_bars_and_log(spark, data_dir))


LATEST_SNAPSHOT_SQL = f"""
SELECT symbol, trade_date, "close", week_high_52, week_low_52 FROM ({ADJUSTED_UNIVERSE_SQL})
WHERE trade_date = (SELECT max(trade_date) FROM universe_raw) ORDER BY symbol
"""


def near_high_screen(
    spark: SparkSession, data_dir: str, threshold: float = screens.NEAR_HIGH_THRESHOLD
) -> DataFrame:
    """Return the members whose latest close exceeds ``threshold`` times their 52-week high, highest ratio first."""
    return screens.screen_near_high(latest_snapshot(spark, data_dir), threshold)


NEAR_HIGH_SQL = f"""
SELECT symbol, "close", week_high_52, share_of_high * 100 AS pct_of_high
FROM (SELECT *, "close" / nullif(week_high_52, 0) AS share_of_high FROM ({LATEST_SNAPSHOT_SQL}))
WHERE share_of_high > 0.95 ORDER BY pct_of_high DESC, symbol
"""
