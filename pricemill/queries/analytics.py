"""Queries for returns, risk, breadth and liquidity."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.analytics import breadth, index, momentum, monthly, returns, similarity
from pricemill.operators.screens import latest_date_subquery
from pricemill.operators.universe import derive_universe
from pricemill.queries.actions import CLEAN_ANNOUNCEMENTS_SQL, clean_announcements
from pricemill.queries.prices import (
    ADJUSTED_BARS_SQL,
    ADJUSTED_UNIVERSE_SQL,
    adjust_prices,
    read_bars_and_log,
)
from pricemill.queries.sql_text import WHITESPACE_PATTERN, WHITESPACE_CHARS
from pricemill.schemas import BAR_KEY, HORIZON_WEEKS
from pricemill.sources.datasets import read_table

_CLOSES_SQL = (
    f'SELECT symbol, trade_date, "close" FROM ({ADJUSTED_BARS_SQL}) WHERE "close" > 0'
)


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's bar-to-bar returns, adjusted for logged splits and bonus issues."""
    return returns.compute_adjusted_returns(_load_adjusted_closes(spark, data_dir))


ADJUSTED_RETURNS_SQL = f"""
WITH closes AS MATERIALIZED ({_CLOSES_SQL})
SELECT c.*, p.trade_date AS previous_date, c."close" / p."close" AS gross_return
FROM closes c ASOF LEFT JOIN closes p ON c.symbol = p.symbol AND c.trade_date > p.trade_date
"""


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's total returns, including announced cash dividends, and their cumulative growth."""
    action_log = read_table(spark, data_dir, "action_log")
    dividends = returns.compute_adjusted_dividends(
        clean_announcements(spark, data_dir), action_log
    )
    return returns.compute_total_returns(
        _load_adjusted_closes(spark, data_dir), dividends
    )


_DIVIDEND_PATTERN = rf"(?:DIVI?DEND|PAYOUT)[{WHITESPACE_CHARS}-]*(?:R[SE]\.?|PER{WHITESPACE_PATTERN}+SHARE){WHITESPACE_PATTERN}*(\d+(?:\.\d+)?)"

TOTAL_RETURNS_SQL = f"""
WITH returns AS MATERIALIZED ({ADJUSTED_RETURNS_SQL}), amounts AS (
    SELECT DISTINCT symbol, exec_date, try_cast(regexp_extract(purpose, '{_DIVIDEND_PATTERN}', 1) AS DOUBLE) AS amount
    FROM ({CLEAN_ANNOUNCEMENTS_SQL})
), dividends AS MATERIALIZED (
    SELECT symbol, exec_date, amount * (SELECT coalesce(product(adjustment_factor), 1) FROM action_log l
                                        WHERE l.symbol = a.symbol AND l.exec_date >= a.exec_date) AS amount
    FROM amounts a
), paid AS (
    SELECT symbol, trade_date, "close", lag("close") OVER (PARTITION BY symbol ORDER BY trade_date) AS before,
           (SELECT coalesce(sum(amount), 0) FROM dividends d
            WHERE d.symbol = r.symbol AND d.exec_date > r.previous_date AND d.exec_date <= r.trade_date) AS dividend
    FROM returns r
)
SELECT symbol, trade_date, "close", dividend, ("close" + dividend) / before AS gross_total_return,
       coalesce(product(gross_total_return) OVER (PARTITION BY symbol ORDER BY trade_date), 1) AS growth
FROM paid
"""


def monthly_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each member's adjusted daily bars into monthly bars."""
    return monthly.aggregate_monthly_bars(adjust_prices(spark, data_dir))


MONTHLY_BARS_SQL = f"""
SELECT symbol, date_trunc('month', trade_date)::DATE AS trade_month,
       any_value("open" ORDER BY trade_date) AS "open", max(high) AS high, min(low) AS low,
       any_value("close" ORDER BY trade_date DESC) AS "close", try_cast(sum(tottrdqty) AS BIGINT) AS tottrdqty,
       sum(tottrdval) AS tottrdval, count(*) AS bar_count
FROM ({ADJUSTED_BARS_SQL}) GROUP BY 1, 2
"""


def high_low_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members that set a new high, set a new low or close near their high, per date and horizon."""
    bars, action_log = read_bars_and_log(spark, data_dir)
    return breadth.compute_high_low_breadth(
        derive_universe(bars.select(*BAR_KEY, "high", "close"), action_log)
    )


_BREADTH_BY_HORIZON_SQL = " UNION ALL ".join(f"""
    SELECT trade_date, {weeks} AS weeks, count(*) AS bar_count,
           count(*) FILTER (week_high_{weeks}_date = trade_date AND week_low_{weeks}_date < trade_date) AS new_highs,
           count(*) FILTER (week_low_{weeks}_date = trade_date AND week_high_{weeks}_date < trade_date) AS new_lows,
           count(*) FILTER ("close" / nullif(week_high_{weeks}, 0) > 0.95) AS near_highs
    FROM universe GROUP BY trade_date
    """ for weeks in HORIZON_WEEKS)

BREADTH_SQL = (
    f"WITH universe AS MATERIALIZED ({ADJUSTED_UNIVERSE_SQL}) {_BREADTH_BY_HORIZON_SQL}"
)


def near_high_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four-week forward returns of members selected by the near-high screen with the rest."""
    return breadth.backtest_near_high_screen(*read_bars_and_log(spark, data_dir))


FORWARD_RETURNS_SQL = f"""
WITH universe AS MATERIALIZED ({ADJUSTED_UNIVERSE_SQL}), candidates AS (
    SELECT u.trade_date, u."close" / u.week_high_52 > 0.95 AS selected,
           arg_max(later."close", later.trade_date) / u."close" AS forward_return
    FROM universe u LEFT JOIN universe later
        ON later.symbol = u.symbol AND later."close" > 0 AND later.trade_date - u.trade_date BETWEEN 1 AND 28
    WHERE u."close" > 0 AND u.week_high_52 > 0 AND u.trade_date <= (SELECT max(trade_date) - 28 FROM universe)
    GROUP BY u.symbol, u.trade_date, u."close", u.week_high_52
)
SELECT trade_date, selected, count(*) AS symbol_count, count(forward_return) AS priced_count,
       avg(forward_return) AS mean_gross_return
FROM candidates GROUP BY 1, 2
"""


def momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank members at each month end by their trailing 4, 12, 24 and 52-week returns."""
    return momentum.compute_momentum_ranks(_load_adjusted_closes(spark, data_dir))


MOMENTUM_RANKS_SQL = f"""
WITH closes AS MATERIALIZED ({_CLOSES_SQL}), month_ends AS (
    SELECT *, unnest({list(HORIZON_WEEKS)}) AS weeks FROM closes
    WHERE trade_date IN (SELECT max(trade_date) FROM closes GROUP BY date_trunc('month', trade_date))
)
SELECT e.symbol, e.trade_date, weeks, b.trade_date AS base_date, e."close" / b."close" AS gross_return,
       rank() OVER (PARTITION BY e.trade_date, weeks ORDER BY e."close" / b."close" DESC)::INTEGER AS momentum_rank
FROM month_ends e ASOF JOIN closes b ON e.symbol = b.symbol AND e.trade_date - 7 * weeks >= b.trade_date
"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's rolling 12-week mean close and annualised volatility."""
    return returns.compute_rolling_volatility(adjusted_returns(spark, data_dir))


ROLLING_VOLATILITY_SQL = f"""
WITH moves AS MATERIALIZED ({ADJUSTED_RETURNS_SQL})
SELECT r.symbol, r.trade_date, avg(past."close") AS mean_close, count(past.gross_return) AS return_count,
       stddev_samp(ln(past.gross_return)) * sqrt(252) AS volatility
FROM moves r JOIN moves past ON past.symbol = r.symbol AND r.trade_date - past.trade_date BETWEEN 0 AND 84
GROUP BY 1, 2
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's maximum drawdown with its peak, trough and recovery dates."""
    return returns.compute_max_drawdown(_load_adjusted_closes(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH closes AS MATERIALIZED ({_CLOSES_SQL}), troughs AS (
    SELECT symbol, trade_date AS trough_date, peak, "close" / peak AS trough_ratio
    FROM (SELECT *, max("close") OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trough_ratio, trade_date) = 1
)
SELECT symbol, min(trade_date) FILTER ("close" = peak) AS peak_date, trough_date, trough_ratio,
       min(trade_date) FILTER (trough_ratio < 1 AND trade_date > trough_date AND "close" >= peak) AS recovery_date
FROM troughs JOIN closes USING (symbol) GROUP BY symbol, trough_date, trough_ratio
"""


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily equal-weighted index of the members with a base level of 1000."""
    return index.build_equal_weight_index(adjusted_returns(spark, data_dir))


EQUAL_WEIGHT_INDEX_SQL = f"""
SELECT trade_date, count(gross_return) AS constituents, coalesce(avg(gross_return), 1) AS mean_gross_return,
       1000 * product(mean_gross_return) OVER (ORDER BY trade_date) AS index_level
FROM ({ADJUSTED_RETURNS_SQL}) GROUP BY trade_date
"""


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's beta and correlation against the equal-weighted index."""
    return index.compute_market_betas(adjusted_returns(spark, data_dir))


MARKET_BETAS_SQL = f"""
SELECT symbol, count(*) AS return_count,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (
    SELECT symbol, ln(gross_return) AS y, ln(avg(gross_return) OVER (PARTITION BY trade_date)) AS x
    FROM ({ADJUSTED_RETURNS_SQL}) WHERE gross_return IS NOT NULL
) GROUP BY symbol HAVING count(*) >= 20
"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's adjusted closes with their 12 and 26-bar exponential moving averages (EMAs)."""
    return returns.add_ema_columns(_load_adjusted_closes(spark, data_dir))


EXPONENTIAL_AVERAGES_SQL = f"""
SELECT symbol, trade_date, "close",
       list_reduce(so_far, lambda mean, price: 2 / 13 * price + (1 - 2 / 13) * mean) AS ema_12,
       list_reduce(so_far, lambda mean, price: 2 / 27 * price + (1 - 2 / 27) * mean) AS ema_26
FROM (SELECT *, list("close") OVER (PARTITION BY symbol ORDER BY trade_date) AS so_far FROM ({_CLOSES_SQL}))
"""


def liquidity_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 symbols by turnover for each month, with a membership flag."""
    return monthly.rank_liquidity_leaders(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "member_lists")
    )


LIQUIDITY_LEADERS_SQL = """
SELECT trade_month, symbol,
       row_number() OVER (PARTITION BY trade_month ORDER BY turnover DESC, symbol)::INTEGER AS turnover_rank,
       turnover, traded_days, EXISTS (FROM member_lists m WHERE m.symbol = t.symbol) AS is_member
FROM (
    SELECT date_trunc('month', trade_date)::DATE AS trade_month, symbol, sum(tottrdval) AS turnover,
           count(*) AS traded_days
    FROM bars WHERE tottrdval > 0 GROUP BY 1, 2
) t QUALIFY turnover_rank <= 50
"""


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily turnover across the market for each month."""
    return monthly.approx_turnover_quantiles(read_table(spark, data_dir, "bars"))


def approx_similar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's five approximate nearest neighbours by return similarity over the last year."""
    latest_date = latest_date_subquery(read_table(spark, data_dir, "universe_raw"))
    return similarity.find_similar_members(
        adjusted_returns(spark, data_dir), latest_date
    )


def _load_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.get_adjusted_closes(*read_bars_and_log(spark, data_dir))
