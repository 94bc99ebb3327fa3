"""Streaming ingestion of price files and raw price rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, when
from pyspark.sql.streaming import StreamingQuery

from pricemill.functions.dates import file_name_date
from pricemill.operators.cleaning import validate_keys, dedupe_bars, stage_bars
from pricemill.plans.ingest import load_price_files
from pricemill.session import materialize
from pricemill.sources.folders import Folder, Location
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.feeds import StreamConfig, watch_files


def stream_ingest(
    warehouse: Warehouse,
    landing: Location,
    schedule: StreamConfig,
    max_files: int | None = None,
) -> StreamingQuery:
    """Load each price file arriving in ``landing`` exactly once, using the same logic as the batch load.

    The stream reads and updates the file ledger, so you can switch between batch and streaming runs.
    """
    folder = Folder.at(warehouse.spark, landing)
    return watch_files(
        warehouse.spark,
        folder,
        partial(load_price_files, warehouse, folder),
        schedule,
        max_files,
    )


def stream_clean_bars(
    warehouse: Warehouse, raw: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert a stream of raw rows into ``sourced_bars``, keeping the highest-precedence row for each key.

    Stored bars retain their source file and row index, so they are deduplicated with new rows by the same
    rule. The result is independent of arrival order, and the stream needs no state outside the table.
    """

    def merge_batch(validated: DataFrame) -> None:
        bars, rejects = stage_bars(validated)
        warehouse.write_rejects(rejects)
        warehouse.sourced_bars.merge(
            bars, lambda stored, incoming: dedupe_bars(stored.unionByName(incoming))
        )

    return schedule.run(validate_keys(raw), merge_batch)


def compute_load_metrics(raw: DataFrame) -> DataFrame:
    """Count the total, rejected, date-filled and late rows per source file in a batch or stream of raw rows.

    A valid row is late if its trade date is earlier than the date prefix of its file name.
    """
    is_valid = isnull("error_reason")
    flagged_rows = validate_keys(raw).select(
        "source_file",
        "error_reason",
        (is_valid & col("from_file_name")).alias("was_filled"),
        when(is_valid, datediff(file_name_date("source_file"), "trade_date")).alias(
            "days_late"
        ),
    )
    is_late = col("days_late") > 0
    return flagged_rows.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count("error_reason").alias("rejected_rows"),
        count_if("was_filled").alias("filled_dates"),
        count_if(is_late).alias("late_rows"),
        F.max(when(is_late, col("days_late"))).alias("max_days_late"),
    )


def stream_load_monitor(
    warehouse: Warehouse, raw: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert the running totals from ``compute_load_metrics`` into ``load_monitor`` after each micro-batch."""
    return schedule.run(
        compute_load_metrics(raw),
        lambda metrics: warehouse.load_monitor.upsert(materialize(metrics)),
        "update",
    )
