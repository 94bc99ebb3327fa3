"""Parse corporate action terms from announcement text and compute price adjustments.

Each ``parse_*`` function takes the upper-cased purpose text and returns null if it doesn't match.
Each ``compute_*_adjustment`` function converts the parsed terms into a struct of ``factor``, the
multiplier for prices before the ex-date, and ``details``, the audit log message. The factor is null
if the terms leave it undefined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
)

from pricemill.functions.columns import array_sum
from pricemill.functions.numbers import finite, plain_decimal, strip_leading_zeros


def _to_unicode_regex(regex: str) -> str:
    r"""Make ``\s`` match any Unicode whitespace and ``.`` match anything except a line feed."""
    return "(?d)" + regex.replace(r"\s", r"\p{IsWhite_Space}")


# Action type labels used in the audit log.
SPLIT = "Face Split"
BONUS = "Bonus"
RIGHTS = "Rights"
BLENDED_RIGHTS = "Blended Rights"

# Keywords and patterns that identify an action and its terms in announcement text.
SPLIT_KEYWORD = "FACE VALUE SPLIT"
BONUS_KEYWORD = "BONUS"
RIGHTS_KEYWORD = "RIGHTS"
AMOUNT = _to_unicode_regex(r"R[SE]\.?\s*(\d+(?:\.\d+)?)")
NEW_FACE_VALUE = _to_unicode_regex(r"TO\s+R[SE]\.?\s*(\d+(?:\.\d+)?)")
BONUS_RATIO = _to_unicode_regex(r"BONUS(?:\s+DEBENTURES)?\s+(\d+)\s*:\s*(\d+)")
RIGHTS_RATIO = _to_unicode_regex(r"RIGHTS(?:-EQ)?\s*(\d+)\s*:\s*(\d+)")
DIVIDEND_AMOUNT = _to_unicode_regex(
    r"(?:DIVI?DEND|PAYOUT)[\s-]*(?:R[SE]\.?|PER\s+SHARE)\s*(\d+(?:\.\d+)?)"
)
# Possessive quantifiers and the atomic group avoid cubic backtracking without changing the matches.
RIGHTS_LEG = _to_unicode_regex(r"(\d++):(\d++)(?>.*?@).*?RS\s*(\d+(?:\.\d+)?)")


def mentions_action(purpose: Column) -> Column:
    """Check whether the text contains a split, bonus or rights keyword."""
    return purpose.rlike(f"{SPLIT_KEYWORD}|{BONUS_KEYWORD}|{RIGHTS_KEYWORD}")


def parse_dividend_amount(purpose: Column) -> Column:
    """Extract the first cash dividend per share from the text, or null if there is none."""
    return when(
        purpose.rlike(DIVIDEND_AMOUNT), _extract_amount(purpose, DIVIDEND_AMOUNT)
    )


def parse_split_terms(purpose: Column) -> Column:
    """Extract the old and new face values of a split. The old value is the first amount in the text."""
    return when(
        purpose.contains(SPLIT_KEYWORD) & purpose.rlike(NEW_FACE_VALUE),
        struct(
            _extract_amount(purpose, AMOUNT).alias("old_value"),
            _extract_amount(purpose, NEW_FACE_VALUE).alias("new_value"),
        ),
    )


def parse_bonus_terms(purpose: Column) -> Column:
    """Extract the new and old share counts of a bonus issue as raw strings."""
    return when(
        purpose.rlike(BONUS_RATIO), struct(*_extract_ratio(purpose, BONUS_RATIO))
    )


def parse_rights_terms(purpose: Column) -> Column:
    """Extract the new and old share counts (as raw strings) and the price of a single rights offer."""
    return when(
        _is_single_offer(purpose),
        struct(
            *_extract_ratio(purpose, RIGHTS_RATIO),
            _extract_amount(purpose, AMOUNT).alias("offer_price"),
        ),
    )


def parse_rights_legs(purpose: Column) -> Column:
    """Extract the legs, in order of appearance, of a rights announcement that is not a single offer."""
    legs = transform(
        regexp_extract_all(purpose, lit(RIGHTS_LEG), 0),
        lambda leg: struct(
            *_extract_ratio(leg, RIGHTS_LEG),
            _extract_amount(leg, RIGHTS_LEG, group=3).alias("offer_price"),
        ),
    )
    return when(
        purpose.contains(RIGHTS_KEYWORD)
        & ~_is_single_offer(purpose)
        & purpose.rlike(RIGHTS_LEG),
        legs,
    )


def compute_split_adjustment(terms: Column) -> Column:
    """Compute the split adjustment: new face value / old face value."""
    old_value = terms["old_value"]
    new_value = terms["new_value"]
    return _adjustment_struct(
        try_divide(new_value, old_value),
        format_string(
            f"{SPLIT}: %s:%s", plain_decimal(old_value), plain_decimal(new_value)
        ),
    )


def compute_bonus_adjustment(terms: Column) -> Column:
    """Compute the bonus issue adjustment: old shares / (old shares + new shares)."""
    new_shares, old_shares = _cast_share_counts(terms)
    return _adjustment_struct(
        try_divide(old_shares, old_shares + new_shares),
        concat(lit(f"{BONUS}: "), _format_ratio(terms)),
    )


def compute_rights_adjustment(terms: Column, prior_close: Column) -> Column:
    """Compute the rights offer adjustment: theoretical ex-rights price / prior close."""
    (new_shares, old_shares), offer_price = (
        _cast_share_counts(terms),
        terms["offer_price"],
    )
    ex_rights_price = try_divide(
        prior_close * old_shares + offer_price * new_shares, old_shares + new_shares
    )
    factor = when(offer_price != 0, try_divide(ex_rights_price, prior_close))
    ratio_text = concat_ws(":", terms["new_shares"], terms["old_shares"])
    return _adjustment_struct(
        factor,
        when(
            factor.isNotNull(), _format_offer_details(RIGHTS, ratio_text, prior_close)
        ),
    )


def compute_blended_rights_adjustment(legs: Column, prior_close: Column) -> Column:
    """Compute one adjustment for a multi-leg rights offer, assuming every leg is fully subscribed."""
    new_shares = array_sum(
        transform(legs, lambda leg: try_divide(*_cast_share_counts(leg)))
    )
    cost = array_sum(
        transform(
            legs, lambda leg: try_divide(*_cast_share_counts(leg)) * leg["offer_price"]
        )
    )
    # A zero close or a leg with zero old shares makes a division null; fall back to 1.0 (no adjustment).
    factor = coalesce(
        try_divide((prior_close + cost) / (1 + new_shares), prior_close), lit(1.0)
    )
    leg_texts = transform(
        legs,
        lambda leg: concat_ws(
            " at ", _format_ratio(leg), plain_decimal(leg["offer_price"])
        ),
    )
    details = _format_offer_details(
        BLENDED_RIGHTS, array_join(leg_texts, ", "), prior_close
    )
    has_close = prior_close.isNotNull()
    return _adjustment_struct(when(has_close, factor), when(has_close, details))


def _is_single_offer(purpose: Column) -> Column:
    return purpose.rlike(RIGHTS_RATIO) & purpose.rlike(AMOUNT)


def _extract_amount(text: Column, pattern: str, group: int = 1) -> Column:
    return regexp_extract(text, pattern, group).try_cast("double")


def _extract_ratio(text: Column, pattern: str) -> tuple[Column, Column]:
    return (
        regexp_extract(text, pattern, 1).alias("new_shares"),
        regexp_extract(text, pattern, 2).alias("old_shares"),
    )


def _cast_share_counts(terms: Column) -> tuple[Column, Column]:
    return terms["new_shares"].try_cast("double"), terms["old_shares"].try_cast(
        "double"
    )


def _format_ratio(terms: Column) -> Column:
    return concat_ws(
        ":",
        strip_leading_zeros(terms["new_shares"]),
        strip_leading_zeros(terms["old_shares"]),
    )


def _format_offer_details(
    action_type: str, offer_text: Column, prior_close: Column
) -> Column:
    return format_string(
        f"{action_type}: %s (based on close price %s)",
        offer_text,
        plain_decimal(prior_close),
    )


def _adjustment_struct(factor: Column, details: Column) -> Column:
    return struct(finite(factor).alias("factor"), details.alias("details"))
