"""Parse corporate announcement text into actions with price adjustment factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    posexplode,
    regexp_count,
    struct,
    upper,
    when,
)

from pricemill.functions import action_terms as terms
from pricemill.functions.columns import prevent_filter_pushdown, matching_labels
from pricemill.functions.dates import parse_date
from pricemill.functions.numbers import finite
from pricemill.functions.text import strip, remove_substring
from pricemill.operators.joins import prior_close
from pricemill.schemas import ROW_KEY

ANNOUNCEMENT_KEY = [*ROW_KEY, "symbol", "exec_date"]

EX_DATE_FORMAT = "d-MMM-yyyy"
# Factors within this tolerance of 1 are treated as no-ops.
NO_EFFECT_TOLERANCE = 1e-9

_SHARE_COUNT_EXPRS = [
    "double(terms.new_shares) AS new_shares",
    "double(terms.old_shares) AS old_shares",
]


def clean_purpose(purpose: Column | str) -> Column:
    """Trim and upper-case the announcement text, replacing null with an empty string."""
    return coalesce(upper(strip(purpose)), lit(""))


def clean_announcements(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Normalize announcements and drop those without a symbol or a valid ex-date, keeping ``passthrough_cols``."""
    trimmed = raw_df.select(
        *ROW_KEY,
        upper(strip(remove_substring("symbol", '"'))).alias("symbol"),
        strip(remove_substring("ex_date", '"')).alias("ex_date"),
        clean_purpose("purpose").alias("purpose"),
        *passthrough_cols,
    )
    with_exec_date = trimmed.withColumn(
        "exec_date", prevent_filter_pushdown(parse_date(col("ex_date"), EX_DATE_FORMAT))
    )
    return with_exec_date.filter("symbol != '' AND exec_date IS NOT NULL").select(
        *ANNOUNCEMENT_KEY, "purpose", *passthrough_cols
    )


def compute_split_factors(announcements: DataFrame) -> DataFrame:
    """Return the terms and adjustment factor of each face-value split in the cleaned announcements."""
    splits = _extract_terms(announcements, terms.parse_split_terms(col("purpose")))
    with_factors = splits.withColumn(
        "priced", terms.compute_split_adjustment(col("terms"))
    )
    return with_factors.select(*ANNOUNCEMENT_KEY, "terms.*", "priced.*")


def compute_bonus_factors(announcements: DataFrame) -> DataFrame:
    """Return the terms and adjustment factor of each bonus issue in the cleaned announcements."""
    bonus_issues = _extract_terms(
        announcements, terms.parse_bonus_terms(col("purpose"))
    )
    with_factors = bonus_issues.withColumn(
        "priced", terms.compute_bonus_adjustment(col("terms"))
    )
    return with_factors.selectExpr(*ANNOUNCEMENT_KEY, *_SHARE_COUNT_EXPRS, "priced.*")


def compute_rights_factors(announcements: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the factor of each single rights offer in the cleaned announcements, using unadjusted ``bars``."""
    offers = prior_close(
        _extract_terms(announcements, terms.parse_rights_terms(col("purpose"))), bars
    )
    with_factors = offers.withColumn(
        "priced", terms.compute_rights_adjustment(col("terms"), col("prior_close"))
    )
    return with_factors.selectExpr(
        *ANNOUNCEMENT_KEY,
        *_SHARE_COUNT_EXPRS,
        "terms.offer_price",
        "prior_close",
        "priced.*",
    )


def explode_rights_legs(announcements: DataFrame) -> DataFrame:
    """Return one row per leg of each rights announcement that is not a plain single offer."""
    offers = _extract_terms(announcements, terms.parse_rights_legs(col("purpose")))
    legs = offers.select(
        *ANNOUNCEMENT_KEY, posexplode("terms").alias("leg_index", "terms")
    )
    return legs.selectExpr(
        *ANNOUNCEMENT_KEY, "leg_index", *_SHARE_COUNT_EXPRS, "terms.offer_price"
    )


def compute_blended_rights_factors(
    announcements: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute one factor across all legs of each offer in ``explode_rights_legs``, using unadjusted ``bars``."""
    offers = prior_close(
        _extract_terms(announcements, terms.parse_rights_legs(col("purpose"))), bars
    )
    with_factors = offers.withColumn(
        "priced",
        terms.compute_blended_rights_adjustment(col("terms"), col("prior_close")),
    )
    return with_factors.selectExpr(
        *ANNOUNCEMENT_KEY, "size(terms) AS leg_count", "prior_close", "priced.*"
    )


def combine_actions(announcements: DataFrame, bars: DataFrame) -> DataFrame:
    """Build one combined action for each cleaned announcement that mentions a split, bonus or rights issue.

    An announcement may contain several actions. Their factors are multiplied into ``adjustment_factor``
    and their labels are concatenated into ``action_type`` and ``action_details``. ``skip_reason`` explains
    why the announcement must not adjust prices, and is null otherwise. ``warnings`` flags text that may
    have been parsed incorrectly, and ``has_history`` indicates whether ``bars`` has any prices to adjust.
    """
    purpose = col("purpose")
    close = col("prior_close")
    parsed = prior_close(
        announcements.filter(terms.mentions_action(purpose)), bars
    ).withColumns(
        {
            "has_history": isnotnull("prior_date"),
            "split": terms.parse_split_terms(purpose),
            "bonus": terms.parse_bonus_terms(purpose),
            "rights": terms.parse_rights_terms(purpose),
            "legs": terms.parse_rights_legs(purpose),
        }
    )
    components = array(
        _build_action_component(
            terms.SPLIT, "split", terms.compute_split_adjustment(col("split"))
        ),
        _build_action_component(
            terms.BONUS, "bonus", terms.compute_bonus_adjustment(col("bonus"))
        ),
        _build_action_component(
            terms.RIGHTS,
            "rights",
            terms.compute_rights_adjustment(col("rights"), close),
        ),
        _build_action_component(
            terms.BLENDED_RIGHTS,
            "legs",
            terms.compute_blended_rights_adjustment(col("legs"), close),
        ),
    )
    product = aggregate(
        "components.priced.factor", lit(1.0), lambda acc, factor: acc * factor
    )
    combined = parsed.withColumn(
        "components", prevent_filter_pushdown(array_compact(components))
    ).select(
        *ANNOUNCEMENT_KEY,
        "purpose",
        "has_history",
        array_join("components.kind", " & ").alias("action_type"),
        array_join("components.priced.details", ", ").alias("action_details"),
        finite(product).alias("adjustment_factor"),
        _build_warnings(purpose, col("components.kind")).alias("warnings"),
    )
    factor = col("adjustment_factor")
    return combined.withColumn(
        "skip_reason",
        when(
            purpose.contains(terms.RIGHTS_KEYWORD) & ~col("has_history"), "NO_PRIOR_BAR"
        )
        .when(col("action_type") == "", "UNPARSED")
        .when(factor.isNull() | (factor <= 0), "BAD_FACTOR")
        .when(F.abs(factor - 1) < NO_EFFECT_TOLERANCE, "NO_EFFECT"),
    )


def drop_noop_actions(combined: DataFrame) -> DataFrame:
    """Keep the rows from ``combine_actions`` that are eligible to adjust prices."""
    return combined.filter("skip_reason IS NULL").drop("skip_reason", "purpose")


def get_skipped_announcements(combined: DataFrame) -> DataFrame:
    """Return the skipped rows from ``combine_actions`` with their reason, for manual review."""
    return combined.filter("skip_reason IS NOT NULL").selectExpr(
        *ANNOUNCEMENT_KEY, "purpose", "skip_reason AS reason"
    )


def get_invalid_factor_rejects(combined: DataFrame) -> DataFrame:
    """Return reject records for the rows from ``combine_actions`` with an undefined or non-positive factor."""
    return combined.filter("skip_reason = 'BAD_FACTOR'").selectExpr(
        *ROW_KEY,
        "skip_reason AS error_reason",
        "to_json(named_struct('SYMBOL', symbol, 'PURPOSE', purpose, 'EX_DATE', exec_date)) AS raw_row_json",
    )


def explode_action_warnings(actions: DataFrame) -> DataFrame:
    """Return one row per action and warning."""
    return actions.select(*ANNOUNCEMENT_KEY, explode("warnings").alias("warning"))


def _extract_terms(announcements: DataFrame, terms_expr: Column) -> DataFrame:
    return announcements.select(
        *ANNOUNCEMENT_KEY, prevent_filter_pushdown(terms_expr).alias("terms")
    ).filter("terms IS NOT NULL")


def _build_action_component(
    action_type: str, terms_col: str, adjustment: Column
) -> Column:
    return when(
        isnotnull(terms_col),
        struct(lit(action_type).alias("kind"), adjustment.alias("priced")),
    )


def _build_warnings(purpose: Column, action_types: Column) -> Column:
    has_split, has_bonus, has_single_offer, has_legs = (
        array_contains(action_types, action_type)
        for action_type in (
            terms.SPLIT,
            terms.BONUS,
            terms.RIGHTS,
            terms.BLENDED_RIGHTS,
        )
    )
    has_rights = has_single_offer | has_legs
    amount_count = regexp_count(purpose, lit(terms.AMOUNT))
    return matching_labels(
        {
            # The first amount is parsed as the face value or offer price, but it could be a dividend.
            "EXTRA_AMOUNT": (has_split & (amount_count > 2))
            | (has_single_offer & (amount_count > 1)),
            "PREMIUM_AS_PRICE": has_rights & purpose.contains("PREM"),
            "LEGS_IGNORED": has_single_offer & (regexp_count(purpose, lit("@")) > 1),
            "DEBENTURES": has_bonus & purpose.contains("DEBENTURES"),
            "PARTLY_PARSED": (purpose.contains(terms.SPLIT_KEYWORD) & ~has_split)
            | (purpose.contains(terms.BONUS_KEYWORD) & ~has_bonus)
            | (purpose.contains(terms.RIGHTS_KEYWORD) & ~has_rights),
        }
    )
