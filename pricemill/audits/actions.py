"""Audits for issues that corporate action planning silently ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit, struct

from pricemill.functions.columns import matching_labels
from pricemill.operators.approval import answer_equals
from pricemill.schemas import ACTION_KEY, ROW_KEY


def find_revised_action_terms(
    actions: DataFrame, audit_log: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Find logged actions announced with a different adjustment factor, and the latest such announcement.

    An action is applied only once, with its original terms, so revisions never update prices automatically.
    """
    announced_factors = actions.groupBy(
        *ACTION_KEY, col("adjustment_factor").alias("announced_factor")
    ).agg(count("*").alias("copies"), F.max(struct(*ROW_KEY)).alias("position"))
    logged_factors = audit_log.select(
        *ACTION_KEY, col("adjustment_factor").alias("logged_factor")
    )
    return (
        announced_factors.join(logged_factors, ACTION_KEY)
        .filter(F.abs(col("announced_factor") - col("logged_factor")) > tolerance)
        .groupBy(*ACTION_KEY, "logged_factor")
        .agg(
            F.sum("copies").alias("revisions"),
            F.max(struct("position", "announced_factor")).alias("latest"),
        )
        .select(
            *ACTION_KEY,
            "logged_factor",
            "revisions",
            "latest.announced_factor",
            "latest.position.*"
        )
    )


def find_approval_issues(approvals: DataFrame, actions: DataFrame) -> DataFrame:
    """Find approval answers that may not have the intended effect, one row per symbol, ex-date and issue.

    - CONFLICT: both 'y' and 'n' were given; 'y' takes precedence.
    - UNCLEAR: an answer is unrecognised (such as 'yes' or 'no'), or all answers are blank. Neither has any effect.
    - NO_SUCH_ACTION: a 'y' matches no parsed action, possibly because of a typo.
    """
    join_keys = ["symbol", "exec_date"]
    answers = approvals.groupBy(join_keys).agg(
        (count_if(answer_equals("y")) > 0).alias("approved"),
        (count_if(answer_equals("n")) > 0).alias("declined"),
        (
            count_if(~(answer_equals("y") | answer_equals("n") | answer_equals(""))) > 0
        ).alias("has_other_text"),
    )
    announced = actions.select(*join_keys, lit(True).alias("announced")).distinct()
    approved = col("approved")
    declined = col("declined")
    issues = {
        "CONFLICT": approved & declined,
        "UNCLEAR": col("has_other_text") | ~(approved | declined),
        "NO_SUCH_ACTION": approved & isnull("announced"),
    }
    return answers.join(announced, join_keys, "left").select(
        *join_keys, explode(matching_labels(issues)).alias("issue")
    )
