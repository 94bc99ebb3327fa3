"""Determine which parsed corporate actions to apply."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, lower, struct, when

from pricemill.functions.text import strip
from pricemill.operators.joins import compute_salt
from pricemill.schemas import ACTION_COLUMNS, ACTION_KEY, ROW_KEY


def answer_equals(letter: str) -> Column:
    """Check whether an approval's ``answer`` equals the lower-case ``letter``, ignoring case and padding."""
    return lower(strip("answer")) == letter


def plan_actions(
    actions: DataFrame, audit_log: DataFrame, approvals: DataFrame
) -> DataFrame:
    """Assign each action the first matching ``status``.

    - ALREADY_APPLIED: the audit log already contains its symbol, ex-date and type.
    - REPEAT: it duplicates the key of an earlier row, ordered by file name and row index.
    - NO_HISTORY: there is no bar before the ex-date to adjust.
    - NOT_APPROVED: there is no 'y' answer for the symbol and ex-date.
    - APPLY: otherwise.

    The checks run once per action key and salt and are joined back on both, so a heavily duplicated
    action is still distributed across many tasks. ``actions`` is scanned twice.
    """
    position = struct(*ROW_KEY)
    salted = actions.withColumn("salt", compute_salt(*ROW_KEY))
    logged_keys = audit_log.select(*ACTION_KEY, lit(True).alias("is_logged")).distinct()
    approved_keys = (
        approvals.filter(answer_equals("y"))
        .select("symbol", "exec_date", lit(True).alias("is_approved"))
        .distinct()
    )
    checks = (
        salted.groupBy(*ACTION_KEY, "salt")
        .agg(F.min(position).alias("first_position"))
        .withColumn(
            "first_position",
            F.min("first_position").over(Window.partitionBy(ACTION_KEY)),
        )
        .join(logged_keys, ACTION_KEY, "left")
        .join(approved_keys, ["symbol", "exec_date"], "left")
    )
    status = (
        when(col("is_logged"), "ALREADY_APPLIED")
        .when(position != col("first_position"), "REPEAT")
        .when(~col("has_history"), "NO_HISTORY")
        .when(isnull("is_approved"), "NOT_APPROVED")
        .otherwise("APPLY")
    )
    return salted.join(checks, [*ACTION_KEY, "salt"]).select(
        *actions.columns, status.alias("status")
    )


def filter_unapplied_actions(plan: DataFrame) -> DataFrame:
    """Return the first announcement of each action that is not in the audit log."""
    return plan.filter("status NOT IN ('ALREADY_APPLIED', 'REPEAT')")


def filter_actions_with_history(plan: DataFrame) -> DataFrame:
    """Return the unapplied actions that have prices to adjust and therefore need an approval decision."""
    return filter_unapplied_actions(plan).filter("status != 'NO_HISTORY'")


def filter_approved_actions(plan: DataFrame) -> DataFrame:
    """Return the actions to apply in this run, at most one per symbol, ex-date and type."""
    return plan.filter("status = 'APPLY'")


def build_log_entries(actions: DataFrame) -> DataFrame:
    """Build audit log entries for the actions being applied, each with a new UUID and the run timestamp."""
    return actions.selectExpr(
        "uuid() AS log_id", *ACTION_COLUMNS, "current_timestamp() AS applied_timestamp"
    )
