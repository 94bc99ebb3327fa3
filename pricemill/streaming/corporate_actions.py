"""Streaming job that applies corporate actions as announcement files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricemill.plans.corporate_actions import log_actions, plan_announcement_lines
from pricemill.plans.indicators import refresh_changed_indicators
from pricemill.sources.announcement_files import (
    is_announcement_file,
    read_announcements,
)
from pricemill.sources.folders import FileSet, Folder, Location
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.feeds import StreamConfig, watch_files


def stream_corporate_actions(
    warehouse: Warehouse,
    announcements: Location,
    approvals: DataFrame,
    schedule: StreamConfig,
    max_files: int | None = None,
) -> StreamingQuery:
    """Log each approved action exactly once and keep the adjusted universe in sync with the action log.

    A file is planned only on arrival. Run the batch job to apply actions that are approved later.
    """
    folder = Folder.at(warehouse.spark, announcements)

    def process_batch(listing: DataFrame) -> None:
        files = FileSet.of(folder, listing.filter(is_announcement_file()))
        log_actions(
            warehouse,
            plan_announcement_lines(warehouse, read_announcements(files), approvals),
        )
        refresh_changed_indicators(warehouse)

    return watch_files(warehouse.spark, folder, process_batch, schedule, max_files)
