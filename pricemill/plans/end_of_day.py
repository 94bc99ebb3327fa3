"""The full end-of-day pipeline."""

from pyspark.sql import DataFrame

from pricemill.plans.corporate_actions import log_announced_actions
from pricemill.plans.downloads import unpack_archives
from pricemill.plans.indicators import refresh_changed_indicators
from pricemill.plans.ingest import ingest_history
from pricemill.plans.universe import Symbols, build_universe
from pricemill.sources.folders import Location
from pricemill.sources.warehouse import Warehouse


def end_of_day_run(
    warehouse: Warehouse,
    *,
    downloads: Location,
    landing: Location,
    announcements: Location,
    approvals: DataFrame,
    members: Symbols | None = None,
) -> None:
    """Extract downloads, load prices, extend the universe, log actions and refresh the indicators.

    Stages exchange data only through persisted tables, so each can run independently and an interrupted
    pipeline can simply be rerun. Only the monthly partitions changed by new bars or actions are written.
    """
    unpack_archives(warehouse, downloads, landing)
    ingest_history(warehouse, landing)
    build_universe(warehouse, members)
    log_announced_actions(warehouse, announcements, approvals)
    refresh_changed_indicators(warehouse)
