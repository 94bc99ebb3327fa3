"""Infer corporate actions that the parsing patterns miss.

Each announcement with no parsed action is scored under three hypotheses: no action occurred; an action
occurred on the terms implied by the numbers in the text; or one occurred on unknown terms. The text
classifier supplies the prior for each action type. The likelihood comes from the close-to-close return
across the ex-date, given the symbol's daily volatility and the adjustment factors in the audit log.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    datediff,
    get,
    greatest,
    hypot,
    lit,
    log,
    median,
    regexp_extract_all,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
)

from pricemill.analytics.returns import get_adjusted_closes, compute_adjusted_returns
from pricemill.functions import action_terms as terms
from pricemill.functions.columns import array_sum, prevent_filter_pushdown
from pricemill.functions.numbers import finite
from pricemill.models.announcement_labels import WordingModel
from pricemill.operators.announcements import (
    ANNOUNCEMENT_KEY,
    clean_announcements,
    combine_actions,
    drop_noop_actions,
)
from pricemill.operators.joins import (
    broadcast_or_salted_join,
    prior_close,
    compute_salt,
    salted_join,
)
from pricemill.schemas import ACTION_KEY, ROW_KEY
from pricemill.session import materialize

# Classifier labels that affect prices, mapped to the action type to propose.
ACTION_TYPES = {
    "split": terms.SPLIT,
    "bonus": terms.BONUS,
    "rights": terms.RIGHTS,
    "restructuring": "Restructuring",
}

# Prior probability that an announced action occurs, with and without usable terms in its text.
TAKES_PLACE, TAKES_PLACE_WITHOUT_TERMS = 0.85, 0.3
# Prior probability that the actual terms differ from the stated terms.
TERMS_MISMATCH_PROBABILITY = 0.15
MIN_DAILY_NOISE = 0.01
# Default mean and minimum standard deviation of log factors, for when the audit log has too few samples.
DEFAULT_LOG_FACTOR, LEAST_SPREAD = -0.5, 0.2

_EX_DATE_KEY = ["symbol", "exec_date"]


def infer_missed_actions(
    announcements: DataFrame,
    bars: DataFrame,
    audit_log: DataFrame,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Propose at most one action for each symbol and ex-date that has no parsed or logged action.

    ``confidence`` is the probability that an action of ``action_type`` occurred. ``basis`` is the source of
    ``proposed_factor``: STATED_TERMS, or PRICE_MOVE if the terms are missing or implausible.
    """
    cleaned = materialize(clean_announcements(announcements, "review_label"))
    parsed = materialize(
        drop_noop_actions(combine_actions(cleaned, bars)).select(*ROW_KEY, *ACTION_KEY)
    )
    unmatched = materialize(
        _with_price_move(
            _find_unmatched_texts(cleaned, parsed, audit_log), bars, audit_log
        )
    )

    model = WordingModel.train(_build_training_examples(cleaned, parsed, audit_log))
    if model:
        scored = model.score(unmatched, list(ACTION_TYPES))
    else:
        scored = unmatched.withColumn(
            "label_probabilities", lit(None).cast("map<string, double>")
        )

    proposals = _score_hypotheses(scored, _fit_factor_priors(audit_log))
    output_cols = [
        "purpose",
        "action_type",
        "proposed_factor",
        "observed_factor",
        "basis",
        "confidence",
    ]
    return (
        proposals.groupBy(_EX_DATE_KEY)
        .agg(F.max(struct("weight", *ROW_KEY, *output_cols)).alias("proposal"))
        .select(*_EX_DATE_KEY, "proposal.*")
        .filter(col("confidence") >= min_confidence)
        .select(*ANNOUNCEMENT_KEY, *output_cols)
    )


def _build_training_examples(
    cleaned: DataFrame, parsed: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Label each text by its logged action, falling back to the manual ``review_label``."""
    logged_label = coalesce(
        *(
            when(col("action_type").contains(action_type), label)
            for label, action_type in ACTION_TYPES.items()
        )
    )
    applied = parsed.join(audit_log, ACTION_KEY, "left_semi").select(
        *ROW_KEY, logged_label.alias("logged_label")
    )
    labelled = cleaned.join(applied, ROW_KEY, "left").withColumn(
        "label", coalesce("logged_label", "review_label")
    )
    return labelled.filter("label IS NOT NULL AND purpose != ''")


def _find_unmatched_texts(
    cleaned: DataFrame, parsed: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Return the distinct texts per symbol and ex-date with no known action, each with its first row key."""
    texts = (
        cleaned.filter("purpose != ''")
        .groupBy(*_EX_DATE_KEY, "purpose")
        .agg(F.min(struct(*ROW_KEY)).alias("first"))
    )
    known_keys = materialize(
        parsed.select(_EX_DATE_KEY)
        .union(audit_log.select(_EX_DATE_KEY))
        .distinct()
        .selectExpr("*", "true AS known")
    )
    joined = broadcast_or_salted_join(
        texts.select("first.*", *_EX_DATE_KEY, "purpose"),
        known_keys,
        _EX_DATE_KEY,
        compute_salt("purpose"),
    )
    return joined.filter("known IS NULL").drop("known")


def _with_price_move(
    texts: DataFrame, bars: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Add the adjusted return across the ex-date and the expected volatility over that interval."""
    # The median absolute return, scaled to a standard deviation, is robust to the jumps being detected.
    daily_volatility = 1.48 * median(F.abs(log("gross_return"))).over(
        Window.partitionBy("symbol")
    )
    days = datediff("trade_date", "previous_date")
    returns = compute_adjusted_returns(get_adjusted_closes(bars, audit_log)).select(
        "symbol",
        col("previous_date").alias("prior_date"),
        col("gross_return").alias("observed_factor"),
        log("gross_return").alias("log_move"),
        (greatest(daily_volatility, lit(MIN_DAILY_NOISE)) * sqrt(days)).alias("noise"),
    )
    with_prior_close = materialize(prior_close(texts, bars.filter("close > 0")))
    return salted_join(
        with_prior_close,
        returns,
        ["symbol", "prior_date"],
        compute_salt(*ROW_KEY),
        "inner",
    )


def _fit_factor_priors(audit_log: DataFrame) -> dict[str, tuple[float, float]]:
    """Estimate the mean and standard deviation of log factors per action type, pooling all types as a fallback."""
    log_factor = log("adjustment_factor")

    def compute_moments(action_type: str) -> Column:
        type_log_factor = when(col("action_type") == action_type, log_factor)
        mean = coalesce(avg(type_log_factor), avg(log_factor), lit(DEFAULT_LOG_FACTOR))
        return struct(
            mean,
            greatest(
                coalesce(stddev(type_log_factor), stddev(log_factor)), lit(LEAST_SPREAD)
            ),
        )

    return dict(
        zip(
            ACTION_TYPES,
            audit_log.agg(*map(compute_moments, ACTION_TYPES.values())).first(),
        )
    )


def _score_hypotheses(
    scored: DataFrame, factor_priors: dict[str, tuple[float, float]]
) -> DataFrame:
    """Add the most probable action type for each text, with its posterior probability as ``confidence``."""
    numbers = regexp_extract_all("purpose", lit(r"[0-9]+(?:\.[0-9]+)?"), 0).cast(
        "array<double>"
    )
    hypotheses = array(
        *(_build_hypothesis(label, *factor_priors[label]) for label in ACTION_TYPES)
    )
    no_action_weight = (1 - array_sum("explanations.prior")) * _student_t_density(
        col("log_move"), col("noise")
    )
    return (
        scored.withColumn("numbers", numbers)
        .withColumn("explanations", prevent_filter_pushdown(hypotheses))
        .withColumn("best", array_max("explanations"))
        .withColumn(
            "confidence",
            try_divide(
                "best.weight", no_action_weight + array_sum("explanations.weight")
            ),
        )
        .select("*", "best.*")
    )


def _stated_factor(label: str) -> Column:
    """Compute the adjustment factor, treating the first numbers in the text as the terms of a ``label`` action."""
    first, second, third = (get("numbers", i) for i in range(3))
    if label == "split":
        factor = try_divide(second, first)
    elif label == "bonus":
        factor = try_divide(second, first + second)
    elif label == "rights":
        factor = try_divide(second + first * third / col("prior_close"), first + second)
    else:
        return lit(None).cast("double")
    return when((factor > 0) & (factor != 1), finite(factor))


def _build_hypothesis(
    label: str, log_factor_mean: float, log_factor_stddev: float
) -> Column:
    """Build a struct with the unnormalised posterior ``weight`` and the proposed factor for one action type."""
    log_return = col("log_move")
    volatility = col("noise")
    stated_factor = _stated_factor(label)
    stated_terms_likelihood = coalesce(
        (1 - TERMS_MISMATCH_PROBABILITY)
        * _student_t_density(log_return - log(stated_factor), volatility),
        lit(0.0),
    )
    other_terms_likelihood = when(stated_factor.isNull(), 1).otherwise(
        TERMS_MISMATCH_PROBABILITY
    ) * _student_t_density(
        log_return - log_factor_mean, hypot(volatility, log_factor_stddev)
    )
    action_probability = when(
        stated_factor.isNull(), TAKES_PLACE_WITHOUT_TERMS
    ).otherwise(TAKES_PLACE)
    prior = action_probability * coalesce(col("label_probabilities")[label], lit(0.0))
    use_stated_terms = stated_terms_likelihood > other_terms_likelihood
    return struct(
        (prior * (stated_terms_likelihood + other_terms_likelihood)).alias("weight"),
        prior.alias("prior"),
        lit(ACTION_TYPES[label]).alias("action_type"),
        when(use_stated_terms, stated_factor)
        .otherwise(col("observed_factor"))
        .alias("proposed_factor"),
        when(use_stated_terms, "STATED_TERMS").otherwise("PRICE_MOVE").alias("basis"),
    )


def _student_t_density(residual: Column, scale: Column) -> Column:
    """Evaluate the Student's t density with three degrees of freedom, chosen because returns are heavy-tailed."""
    return 2 / (math.pi * math.sqrt(3)) / scale / (1 + (residual / scale) ** 2 / 3) ** 2
