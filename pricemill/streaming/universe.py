"""Streaming job that loads bars into the unadjusted universe."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricemill.operators.universe import select_universe
from pricemill.schemas import BAR_KEY
from pricemill.session import materialize
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.feeds import StreamConfig


def stream_universe(
    warehouse: Warehouse, bars: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Insert member bars missing from ``universe_raw``. New members take effect from the next micro-batch."""

    def insert_batch(batch: DataFrame) -> None:
        member_bars = select_universe(batch, warehouse.members.read()).dropDuplicates(
            BAR_KEY
        )
        warehouse.universe_raw.insert_missing(materialize(member_bars))

    return schedule.run(bars, insert_batch)
