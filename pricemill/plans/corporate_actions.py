"""Plan and log corporate actions from announcement files, and apply their price adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from pricemill.functions.action_terms import mentions_action
from pricemill.operators.announcements import (
    get_invalid_factor_rejects,
    clean_announcements,
    combine_actions,
    drop_noop_actions,
)
from pricemill.operators.approval import (
    filter_approved_actions,
    build_log_entries,
    plan_actions,
)
from pricemill.operators.joins import semi_join_on_column
from pricemill.plans.indicators import refresh_changed_indicators
from pricemill.schemas import APPROVALS_SCHEMA
from pricemill.session import materialize, create_empty_df
from pricemill.sources.announcement_files import (
    get_bad_line_rejects,
    is_announcement_file,
    read_announcements,
    scan_announcements,
)
from pricemill.sources.folders import FileSet, Location
from pricemill.sources.warehouse import Warehouse


def check_announcements(warehouse: Warehouse, folder: Location) -> DataFrame:
    """Read the announcement files in ``folder`` and record malformed lines as rejects, without planning actions."""
    lines = materialize(scan_announcements(warehouse.spark, folder))
    warehouse.write_rejects(get_bad_line_rejects(lines), warehouse.announcement_rejects)
    return lines.drop("bad_line")


def plan_corporate_actions(
    warehouse: Warehouse, folder: Location, approvals: DataFrame | None = None
) -> DataFrame:
    """Return every action announced in ``folder`` with a status showing whether it would be applied or why not.

    The plan is stored in ``action_plan`` for analyst review. Prices and the audit log are not modified.
    """
    if approvals is None:
        approvals = create_empty_df(warehouse.spark, APPROVALS_SCHEMA)
    return plan_announcement_lines(
        warehouse, scan_announcements(warehouse.spark, folder), approvals
    )


def plan_announcement_lines(
    warehouse: Warehouse, lines: DataFrame, approvals: DataFrame
) -> DataFrame:
    """Store and return the plan for scanned announcement lines, rejecting malformed lines and invalid factors.

    Rights are priced on unadjusted closes, so a factor doesn't depend on previously applied actions.
    """
    lines = materialize(lines)
    announcements = clean_announcements(lines).filter(mentions_action(col("purpose")))
    price_history = semi_join_on_column(
        warehouse.universe_raw.read(), announcements, "symbol"
    )
    combined_actions = materialize(combine_actions(announcements, price_history))
    rejects = get_bad_line_rejects(lines).unionByName(
        get_invalid_factor_rejects(combined_actions)
    )
    warehouse.write_rejects(rejects, warehouse.announcement_rejects)
    warehouse.action_plan.replace(
        plan_actions(
            drop_noop_actions(combined_actions), warehouse.action_log.read(), approvals
        )
    )
    return warehouse.action_plan.read()


def log_actions(warehouse: Warehouse, plan: DataFrame) -> None:
    """Append a plan's approved actions to the audit log. Idempotent, even if the plan is stale."""
    warehouse.action_log.insert_missing(
        build_log_entries(filter_approved_actions(plan))
    )


def log_announced_actions(
    warehouse: Warehouse, folder: Location, approvals: DataFrame
) -> None:
    """Plan and log the actions in ``folder`` if any file, approval or bar has changed since the last run."""
    file_set = FileSet.matching(warehouse.spark, folder, is_announcement_file())
    input_versions = {
        "files": _compute_fingerprint(file_set.files),
        "answers": _compute_fingerprint(approvals),
    }
    input_versions |= warehouse.versions("universe_raw")
    if input_versions != warehouse.action_log.manifest().inputs:
        log_actions(
            warehouse,
            plan_announcement_lines(warehouse, read_announcements(file_set), approvals),
        )
        warehouse.action_log.record_inputs(input_versions)


def _compute_fingerprint(df: DataFrame) -> int:
    """Return an order-independent hash of the rows, used in place of a version number."""
    return int(
        df.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))).first()[0]
        or 0
    )


def apply_corporate_actions(
    warehouse: Warehouse, folder: Location, approvals: DataFrame
) -> DataFrame:
    """Log the approved actions announced in ``folder``, then adjust the prices of the affected symbols.

    ``approvals`` has the columns ``symbol``, ``exec_date`` and ``answer``. Returns the executed plan.
    """
    plan = plan_corporate_actions(warehouse, folder, approvals)
    log_actions(warehouse, plan)
    refresh_changed_indicators(warehouse)
    return plan
