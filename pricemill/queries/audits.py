"""Data quality queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.audits import actions, adjustments, bars, lineage, universe
from pricemill.queries.actions import (
    ACTIONS_SQL,
    CLEAN_ANNOUNCEMENTS_SQL,
    clean_announcements,
    combine_actions,
)
from pricemill.queries.analytics import ADJUSTED_RETURNS_SQL, adjusted_returns
from pricemill.queries.prices import MEMBER_BARS_SQL, read_bars_and_log
from pricemill.queries.sql_text import trim_sql
from pricemill.schemas import BAR_KEY, UNIVERSE_RAW_SCHEMA
from pricemill.sources.datasets import read_table


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars that fail a data quality check, one row per issue."""
    return bars.audit_bar_quality(read_table(spark, data_dir, "bars"))


BAR_ISSUES_SQL = """
WITH paired AS (
    SELECT *, ["open", high, low, "close", "last", prevclose] AS prices,
           lag("close") OVER (PARTITION BY symbol ORDER BY trade_date) AS close_before
    FROM bars
), candidates AS (
    SELECT symbol, trade_date, unnest([
        CASE WHEN list_count(prices) < 6 THEN 'MISSING_PRICE' END,
        CASE WHEN list_min(prices) <= 0 THEN 'NON_POSITIVE_PRICE' END,
        CASE WHEN high < low THEN 'HIGH_BELOW_LOW' END,
        CASE WHEN "open" > high OR "close" > high OR "last" > high OR "open" < low OR "close" < low OR "last" < low
             THEN 'OUTSIDE_RANGE' END,
        CASE WHEN tottrdqty < 0 OR tottrdval < 0 OR totaltrades < 0 THEN 'NEGATIVE_VOLUME' END,
        CASE WHEN prevclose <> close_before THEN 'PREVCLOSE_MISMATCH' END
    ]) AS issue
    FROM paired
)
SELECT * FROM candidates WHERE issue IS NOT NULL
"""


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading sessions in which a symbol has no bar."""
    return bars.find_trading_gaps(read_table(spark, data_dir, "bars"))


TRADING_GAPS_SQL = """
SELECT symbol, min(s.trade_date) AS gap_start, max(s.trade_date) AS gap_end, count(*) AS missed_sessions
FROM (SELECT *, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date FROM bars) b
JOIN (SELECT DISTINCT trade_date FROM bars) s ON s.trade_date > b.trade_date AND s.trade_date < b.next_date
GROUP BY symbol, b.trade_date
"""


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's load as OK, THIN or MISSING based on its bar count."""
    return bars.audit_session_coverage(read_table(spark, data_dir, "bars"))


SESSION_COVERAGE_SQL = """
WITH counts AS (SELECT trade_date, count(*) AS n FROM bars GROUP BY 1), calendar AS (
    SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date FROM bars
), days AS (
    SELECT trade_date, coalesce(n, 0) AS bar_count,
           (SELECT coalesce(max(p.n), 0) FROM counts p WHERE c.trade_date - p.trade_date BETWEEN 1 AND 7) AS recent_peak
    FROM calendar c LEFT JOIN counts USING (trade_date) WHERE isodow(trade_date) <= 5 OR n > 0
)
SELECT *, CASE WHEN bar_count = 0 THEN 'MISSING' WHEN 2 * bar_count < recent_peak THEN 'THIN' ELSE 'OK' END AS status
FROM days
"""


def universe_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the insert-only universe with the stored bars and return missing, extra or changed rows."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("universe_raw", "bars", "member_lists")
    )
    return universe.detect_universe_drift(*tables)


_MISMATCHED_COLUMNS_SQL = ", ".join(
    f"""CASE WHEN e."{name}" IS DISTINCT FROM u."{name}" THEN '{name}' END"""
    for name in UNIVERSE_RAW_SCHEMA.names
    if name not in BAR_KEY
)

UNIVERSE_DRIFT_SQL = f"""
SELECT * FROM (
    SELECT coalesce(e.symbol, u.symbol) AS symbol, coalesce(e.trade_date, u.trade_date) AS trade_date,
           CASE WHEN u.symbol IS NULL THEN 'MISSING' WHEN e.symbol IS NULL THEN 'EXTRA' ELSE 'CHANGED' END AS status,
           CASE WHEN status = 'CHANGED' THEN concat_ws(',', {_MISMATCHED_COLUMNS_SQL}) END AS changed_columns
    FROM ({MEMBER_BARS_SQL}) e FULL JOIN universe_raw u ON e.symbol = u.symbol AND e.trade_date = u.trade_date
) WHERE changed_columns IS DISTINCT FROM ''
"""


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large jumps in adjusted prices, with counts of the actions and announcements in each interval."""
    action_log = read_table(spark, data_dir, "action_log")
    return adjustments.find_unexplained_price_jumps(
        adjusted_returns(spark, data_dir),
        action_log,
        clean_announcements(spark, data_dir),
    )


_JUMP_JOIN_CONDITION_SQL = "e.symbol = r.symbol AND e.exec_date > r.previous_date AND e.exec_date <= r.trade_date"

PRICE_JUMPS_SQL = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_ANNOUNCEMENTS_SQL})
SELECT symbol, trade_date, previous_date, gross_return,
       (SELECT count(*) FROM action_log e WHERE {_JUMP_JOIN_CONDITION_SQL}) AS logged_actions,
       (SELECT count(*) FROM cleaned e WHERE {_JUMP_JOIN_CONDITION_SQL}) AS announcement_count
FROM ({ADJUSTED_RETURNS_SQL}) r WHERE gross_return < 0.7 OR gross_return > 1.4
"""


def adjustment_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged adjustment factor with the observed price change across its ex-date."""
    return adjustments.audit_adjustment_continuity(*read_bars_and_log(spark, data_dir))


ADJUSTMENT_CONTINUITY_SQL = """
WITH closes AS (SELECT * FROM universe_raw WHERE "close" > 0), factors AS (
    SELECT a.symbol, a.exec_date, a.action_type, b.trade_date AS before_date, c.trade_date AS after_date,
           c."close" / b."close" AS observed_factor,
           (SELECT product(adjustment_factor) FROM action_log o
            WHERE o.symbol = a.symbol AND o.exec_date > b.trade_date AND o.exec_date <= c.trade_date) AS expected_factor
    FROM action_log a
    ASOF LEFT JOIN closes b ON a.symbol = b.symbol AND a.exec_date > b.trade_date
    ASOF LEFT JOIN closes c ON a.symbol = c.symbol AND a.exec_date <= c.trade_date
)
SELECT *, abs(observed_factor - expected_factor) > 0.15 * observed_factor AS is_suspect FROM factors
"""


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each symbol to its company's current symbol across renames and ISIN changes."""
    return lineage.build_symbol_lineage(read_table(spark, data_dir, "bars"))


SYMBOL_LINEAGE_SQL = """
WITH RECURSIVE codes AS (SELECT DISTINCT symbol, isin FROM bars WHERE isin <> ''), symbols AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM bars GROUP BY symbol
), reach (symbol, relative) AS (
    SELECT symbol, symbol FROM symbols
    UNION
    SELECT r.symbol, b.symbol FROM reach r JOIN codes a ON a.symbol = r.relative JOIN codes b ON b.isin = a.isin
)
SELECT s.symbol, s.first_date, s.last_date, first(o.symbol ORDER BY o.last_date DESC, o.symbol) AS current_symbol,
       count(*) AS lineage_size
FROM symbols s JOIN reach r ON r.symbol = s.symbol JOIN symbols o ON o.symbol = r.relative GROUP BY 1, 2, 3
"""


def company_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each company's stored bars across renames under its current symbol."""
    return lineage.build_company_histories(read_table(spark, data_dir, "bars"))


COMPANY_HISTORIES_SQL = f"""
SELECT l.current_symbol AS symbol, b.trade_date, b.symbol AS traded_as, b.* EXCLUDE (symbol, trade_date),
       count(*) OVER same_day > 1 AS "overlaps",
       row_number() OVER (same_day ORDER BY l.last_date DESC, b.symbol) = 1 AS is_preferred
FROM bars b JOIN ({SYMBOL_LINEAGE_SQL}) l ON l.symbol = b.symbol
WINDOW same_day AS (PARTITION BY l.current_symbol, b.trade_date)
"""


def revised_action_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged actions whose announced adjustment factor differs from the applied factor."""
    return actions.find_revised_action_terms(
        combine_actions(spark, data_dir), read_table(spark, data_dir, "action_log")
    )


REVISED_TERMS_SQL = f"""
SELECT symbol, exec_date, action_type, l.adjustment_factor AS logged_factor, count(*) OVER same_action AS revisions,
       a.adjustment_factor AS announced_factor, source_file, row_index
FROM ({ACTIONS_SQL}) a JOIN action_log l USING (symbol, exec_date, action_type)
WHERE abs(a.adjustment_factor - l.adjustment_factor) > 1e-6
WINDOW same_action AS (PARTITION BY symbol, exec_date, action_type)
QUALIFY row_number() OVER (same_action ORDER BY source_file DESC, row_index DESC) = 1
"""


def approval_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approval responses that conflict, are unclear or approve an unknown action."""
    return actions.find_approval_issues(
        read_table(spark, data_dir, "approvals"), combine_actions(spark, data_dir)
    )


APPROVAL_ISSUES_SQL = f"""
WITH answers AS (
    SELECT symbol, exec_date, list(coalesce(lower({trim_sql("answer")}), '')) AS given FROM approvals GROUP BY 1, 2
)
SELECT symbol, exec_date, 'CONFLICT' AS issue FROM answers WHERE 'y' IN given AND 'n' IN given
UNION ALL SELECT symbol, exec_date, 'UNCLEAR' FROM answers
WHERE NOT ('y' IN given OR 'n' IN given) OR NOT list_has_all(['y', 'n', ''], given)
UNION ALL SELECT symbol, exec_date, 'NO_SUCH_ACTION'
FROM answers ANTI JOIN ({ACTIONS_SQL}) USING (symbol, exec_date) WHERE 'y' IN given
"""
