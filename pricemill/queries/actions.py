"""Queries that turn announcements into planned corporate actions."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.operators import announcements, approval, joins
from pricemill.operators.announcements import ANNOUNCEMENT_KEY
from pricemill.queries.sql_text import WHITESPACE_PATTERN, parse_date_sql, trim_sql
from pricemill.schemas import ACTION_COLUMNS, ROW_KEY
from pricemill.session import materialize
from pricemill.sources.datasets import read_table

_KEY_SQL = ", ".join(ANNOUNCEMENT_KEY)
_AMOUNT_PATTERN = rf"R[SE]\.?{WHITESPACE_PATTERN}*(\d+(?:\.\d+)?)"
_BONUS_PATTERN = rf"BONUS(?:{WHITESPACE_PATTERN}+DEBENTURES)?{WHITESPACE_PATTERN}+(\d+){WHITESPACE_PATTERN}*:{WHITESPACE_PATTERN}*(\d+)"
_RIGHTS_PATTERN = rf"RIGHTS(?:-EQ)?{WHITESPACE_PATTERN}*(\d+){WHITESPACE_PATTERN}*:{WHITESPACE_PATTERN}*(\d+)"
_RIGHTS_LEG_PATTERN = rf"(\d+):(\d+).*?@.*?RS{WHITESPACE_PATTERN}*(\d+(?:\.\d+)?)"


def clean_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised announcements that have a symbol and a valid ex-date."""
    return announcements.clean_announcements(
        read_table(spark, data_dir, "announcements")
    )


_EX_DATE_SQL = parse_date_sql(
    trim_sql("replace(ex_date, chr(34), '')"), r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"
)

CLEAN_ANNOUNCEMENTS_SQL = f"""
SELECT * FROM (
    SELECT source_file, row_index, upper({trim_sql("replace(symbol, chr(34), '')")}) AS symbol,
           {_EX_DATE_SQL} AS exec_date, coalesce(upper({trim_sql("purpose")}), '') AS purpose
    FROM announcements
) WHERE symbol <> '' AND exec_date IS NOT NULL
"""


def split_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the announced face-value splits and their price adjustment factors."""
    return announcements.compute_split_factors(clean_announcements(spark, data_dir))


SPLIT_FACTORS_SQL = f"""
SELECT {_KEY_SQL}, regexp_extract(purpose, '{_AMOUNT_PATTERN}', 1)::DOUBLE AS old_value,
       regexp_extract(purpose, 'TO{WHITESPACE_PATTERN}+{_AMOUNT_PATTERN}', 1)::DOUBLE AS new_value,
       new_value / nullif(old_value, 0) AS factor, 'Face Split: ' || old_value || ':' || new_value AS details
FROM ({CLEAN_ANNOUNCEMENTS_SQL})
WHERE contains(purpose, 'FACE VALUE SPLIT') AND regexp_matches(purpose, 'TO{WHITESPACE_PATTERN}+{_AMOUNT_PATTERN}')
"""


def bonus_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the announced bonus issues and their price adjustment factors."""
    return announcements.compute_bonus_factors(clean_announcements(spark, data_dir))


BONUS_FACTORS_SQL = f"""
SELECT {_KEY_SQL}, regexp_extract(purpose, '{_BONUS_PATTERN}', 1)::DOUBLE AS new_shares,
       regexp_extract(purpose, '{_BONUS_PATTERN}', 2)::DOUBLE AS old_shares,
       old_shares / nullif(old_shares + new_shares, 0) AS factor,
       'Bonus: ' || new_shares::HUGEINT || ':' || old_shares::HUGEINT AS details
FROM ({CLEAN_ANNOUNCEMENTS_SQL}) WHERE regexp_matches(purpose, '{_BONUS_PATTERN}')
"""


def prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last unadjusted close before each announcement's ex-date."""
    return joins.prior_close(
        clean_announcements(spark, data_dir).drop("purpose"),
        _read_unadjusted_bars(spark, data_dir),
    )


_WITH_PRIOR_CLOSE_SQL = f"""
SELECT a.*, b.trade_date AS prior_date, b."close" AS prior_close
FROM ({CLEAN_ANNOUNCEMENTS_SQL}) a ASOF LEFT JOIN universe_raw b ON a.symbol = b.symbol AND a.exec_date > b.trade_date
"""

PRIOR_CLOSES_SQL = f"SELECT * EXCLUDE (purpose) FROM ({_WITH_PRIOR_CLOSE_SQL})"


def rights_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the announced single rights offers and their price adjustment factors."""
    return announcements.compute_rights_factors(
        clean_announcements(spark, data_dir), _read_unadjusted_bars(spark, data_dir)
    )


_IS_SINGLE_OFFER_SQL = f"(regexp_matches(purpose, '{_RIGHTS_PATTERN}') AND regexp_matches(purpose, '{_AMOUNT_PATTERN}'))"

RIGHTS_FACTORS_SQL = f"""
SELECT {_KEY_SQL}, ratio.a::DOUBLE AS new_shares, ratio.b::DOUBLE AS old_shares,
       regexp_extract(purpose, '{_AMOUNT_PATTERN}', 1)::DOUBLE AS offer_price, prior_close,
       CASE WHEN prior_close <> 0 AND offer_price <> 0 AND new_shares + old_shares <> 0
            THEN (prior_close * old_shares + offer_price * new_shares) / (old_shares + new_shares) / prior_close
       END AS factor,
       CASE WHEN factor IS NOT NULL
            THEN 'Rights: ' || ratio.a || ':' || ratio.b || ' (based on close price ' || prior_close || ')'
       END AS details
FROM (SELECT *, regexp_extract(purpose, '{_RIGHTS_PATTERN}', ['a', 'b']) AS ratio FROM ({_WITH_PRIOR_CLOSE_SQL}))
WHERE {_IS_SINGLE_OFFER_SQL}
"""


def rights_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leg for rights announcements that are not single offers."""
    return announcements.explode_rights_legs(clean_announcements(spark, data_dir))


RIGHTS_LEGS_SQL = f"""
SELECT {_KEY_SQL}, (generate_subscripts(regexp_extract_all(purpose, '{_RIGHTS_LEG_PATTERN}'), 1) - 1)::INTEGER AS leg_index,
       unnest(regexp_extract_all(purpose, '{_RIGHTS_LEG_PATTERN}', 1))::DOUBLE AS new_shares,
       unnest(regexp_extract_all(purpose, '{_RIGHTS_LEG_PATTERN}', 2))::DOUBLE AS old_shares,
       unnest(regexp_extract_all(purpose, '{_RIGHTS_LEG_PATTERN}', 3))::DOUBLE AS offer_price
FROM ({CLEAN_ANNOUNCEMENTS_SQL}) WHERE contains(purpose, 'RIGHTS') AND NOT {_IS_SINGLE_OFFER_SQL}
"""


def blended_rights_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one blended price adjustment factor for each multi-leg rights offer."""
    return announcements.compute_blended_rights_factors(
        clean_announcements(spark, data_dir), _read_unadjusted_bars(spark, data_dir)
    )


BLENDED_RIGHTS_FACTORS_SQL = f"""
SELECT {_KEY_SQL}, count(*)::INTEGER AS leg_count, prior_close,
       CASE WHEN prior_close IS NULL THEN NULL
            WHEN prior_close = 0 OR min(old_shares) = 0 THEN 1
            ELSE (prior_close + sum(new_shares / nullif(old_shares, 0) * offer_price ORDER BY leg_index))
                 / (1 + sum(new_shares / nullif(old_shares, 0) ORDER BY leg_index)) / prior_close
       END AS factor,
       'Blended Rights: '
           || string_agg(new_shares::HUGEINT || ':' || old_shares::HUGEINT || ' at ' || offer_price, ', '
                         ORDER BY leg_index)
           || ' (based on close price ' || prior_close || ')' AS details
FROM ({RIGHTS_LEGS_SQL}) JOIN ({PRIOR_CLOSES_SQL}) USING ({_KEY_SQL})
GROUP BY {_KEY_SQL}, prior_close
"""


def combine_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one action per announcement, with its combined factor, type and details."""
    return announcements.drop_noop_actions(
        _load_combined_actions(spark, data_dir)
    ).select(*ROW_KEY, *ACTION_COLUMNS)


_COMBINED_ACTIONS_SQL = f"""
WITH components AS (
    SELECT source_file, row_index, 1 AS place, 'Face Split' AS kind, factor, details FROM ({SPLIT_FACTORS_SQL})
    UNION ALL SELECT source_file, row_index, 2, 'Bonus', factor, details FROM ({BONUS_FACTORS_SQL})
    UNION ALL SELECT source_file, row_index, 3, 'Rights', factor, details FROM ({RIGHTS_FACTORS_SQL})
    UNION ALL SELECT source_file, row_index, 4, 'Blended Rights', factor, details FROM ({BLENDED_RIGHTS_FACTORS_SQL})
), combined AS (
    SELECT source_file, row_index, list(kind) AS kinds, string_agg(kind, ' & ' ORDER BY place) AS action_type,
           string_agg(details, ', ' ORDER BY place) AS action_details,
           list_reduce(list(factor ORDER BY place), lambda a, b: a * b) AS adjustment_factor
    FROM components GROUP BY source_file, row_index
)
SELECT *, CASE WHEN contains(purpose, 'RIGHTS') AND prior_date IS NULL THEN 'NO_PRIOR_BAR'
               WHEN kinds IS NULL THEN 'UNPARSED'
               WHEN adjustment_factor IS NULL OR adjustment_factor <= 0 THEN 'BAD_FACTOR'
               WHEN abs(adjustment_factor - 1) < 1e-9 THEN 'NO_EFFECT' END AS reason
FROM ({_WITH_PRIOR_CLOSE_SQL}) LEFT JOIN combined USING (source_file, row_index)
"""

ACTIONS_SQL = f"""
SELECT {_KEY_SQL}, action_type, action_details, adjustment_factor FROM ({_COMBINED_ACTIONS_SQL}) WHERE reason IS NULL
"""


def skipped_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the announcements that mention an action but produce none, with the skip reason."""
    return announcements.get_skipped_announcements(
        _load_combined_actions(spark, data_dir)
    )


SKIPPED_ANNOUNCEMENTS_SQL = f"""
SELECT {_KEY_SQL}, purpose, reason FROM ({_COMBINED_ACTIONS_SQL})
WHERE reason IS NOT NULL AND regexp_matches(purpose, 'FACE VALUE SPLIT|BONUS|RIGHTS')
"""


def action_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warning for actions whose text may have been parsed incorrectly."""
    return announcements.explode_action_warnings(
        announcements.drop_noop_actions(_load_combined_actions(spark, data_dir))
    )


ACTION_WARNINGS_SQL = f"""
WITH actions AS (
    SELECT *, 'Face Split' IN kinds AS split, 'Bonus' IN kinds AS bonus, 'Rights' IN kinds AS offer,
           'Blended Rights' IN kinds AS legs, len(regexp_extract_all(purpose, '{_AMOUNT_PATTERN}')) AS amounts
    FROM ({_COMBINED_ACTIONS_SQL}) WHERE reason IS NULL
), candidates AS (
    SELECT {_KEY_SQL}, unnest([
        CASE WHEN (split AND amounts > 2) OR (offer AND amounts > 1) THEN 'EXTRA_AMOUNT' END,
        CASE WHEN (offer OR legs) AND contains(purpose, 'PREM') THEN 'PREMIUM_AS_PRICE' END,
        CASE WHEN offer AND purpose LIKE '%@%@%' THEN 'LEGS_IGNORED' END,
        CASE WHEN bonus AND contains(purpose, 'DEBENTURES') THEN 'DEBENTURES' END,
        CASE WHEN (contains(purpose, 'FACE VALUE SPLIT') AND NOT split) OR (contains(purpose, 'BONUS') AND NOT bonus)
                  OR (contains(purpose, 'RIGHTS') AND NOT (offer OR legs)) THEN 'PARTLY_PARSED' END
    ]) AS warning
    FROM actions
)
SELECT * FROM candidates WHERE warning IS NOT NULL
"""


def plan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsed action with a status showing whether it will be applied or why not."""
    actions = announcements.drop_noop_actions(
        _load_combined_actions(spark, data_dir)
    ).drop("warnings")
    action_log = read_table(spark, data_dir, "action_log")
    approvals = read_table(spark, data_dir, "approvals")
    return approval.plan_actions(materialize(actions), action_log, approvals).select(
        *ROW_KEY, *ACTION_COLUMNS, "status"
    )


ACTION_PLAN_SQL = f"""
SELECT *, CASE
    WHEN EXISTS (FROM action_log l
                 WHERE l.symbol = a.symbol AND l.exec_date = a.exec_date AND l.action_type = a.action_type)
        THEN 'ALREADY_APPLIED'
    WHEN row_number() OVER (PARTITION BY symbol, exec_date, action_type ORDER BY source_file, row_index) > 1
        THEN 'REPEAT'
    WHEN NOT EXISTS (FROM universe_raw b WHERE b.symbol = a.symbol AND b.trade_date < a.exec_date)
        THEN 'NO_HISTORY'
    WHEN NOT EXISTS (FROM approvals p
                     WHERE p.symbol = a.symbol AND p.exec_date = a.exec_date AND lower({trim_sql("answer")}) = 'y')
        THEN 'NOT_APPROVED'
    ELSE 'APPLY' END AS status
FROM ({ACTIONS_SQL}) a
"""


def unapplied_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first announcement of each action that is not yet in the audit log."""
    return approval.filter_unapplied_actions(plan_actions(spark, data_dir))


UNAPPLIED_ACTIONS_SQL = f"SELECT * FROM ({ACTION_PLAN_SQL}) WHERE status IN ('NO_HISTORY', 'NOT_APPROVED', 'APPLY')"


def actions_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unapplied actions that have price history to adjust, regardless of approval."""
    return approval.filter_actions_with_history(plan_actions(spark, data_dir))


ACTIONS_WITH_HISTORY_SQL = (
    f"SELECT * FROM ({ACTION_PLAN_SQL}) WHERE status IN ('NOT_APPROVED', 'APPLY')"
)


def approved_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approved actions that the next run will apply."""
    return approval.filter_approved_actions(plan_actions(spark, data_dir))


APPROVED_ACTIONS_SQL = f"SELECT * FROM ({ACTION_PLAN_SQL}) WHERE status = 'APPLY'"


def _read_unadjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "universe_raw")


def _load_combined_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return announcements.combine_actions(
        clean_announcements(spark, data_dir), _read_unadjusted_bars(spark, data_dir)
    )
