"""Incremental ingestion that upserts price files into the bars table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricemill.operators.cleaning import validate_keys, dedupe_bars, stage_bars
from pricemill.operators.merging import find_new_rows
from pricemill.operators.progress import get_latest_watermark, find_pending_files
from pricemill.operators.repair import parse_rejected_price_rows, repair_rows
from pricemill.schemas import BAR_KEY, ROW_KEY, BARS_WITH_SOURCE_SCHEMA
from pricemill.session import materialize, create_empty_df
from pricemill.sources.folders import FileSet, Folder, Location, list_files
from pricemill.sources.price_files import PriceFiles, is_price_file, scan_bars_csv
from pricemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def ingest_history(
    warehouse: Warehouse, landing: Location, overwrite: bool = False
) -> DataFrame:
    """Load the price files in ``landing`` that are not yet in the ledger, and return the loaded bars.

    With ``overwrite``, reload all files and reset the ledger. Existing bars are never deleted.
    """
    folder = Folder.at(warehouse.spark, landing)
    return load_price_files(
        warehouse, folder, list_files(warehouse.spark, folder), overwrite
    )


def load_price_files(
    warehouse: Warehouse, folder: Folder, listing: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Load price files as ``ingest_history`` does, restricted to the files in ``listing``.

    The ledger is written last, so the same files are still pending after an interruption. Every
    earlier step is idempotent and safe to retry.
    """
    files = listing.filter(is_price_file())
    pending = FileSet.of(
        folder,
        files if overwrite else find_pending_files(files, warehouse.file_ledger.read()),
    )
    logger.info(
        "loading %d price files of %d bytes from %s",
        pending.count,
        pending.total_bytes,
        folder.uri,
    )
    loaded_bars = create_empty_df(warehouse.spark, BARS_WITH_SOURCE_SCHEMA)
    if pending.count:
        price_files = PriceFiles(pending)
        loaded_bars = upsert_bars(
            warehouse, price_files.rows(), unreadable=price_files.quarantine_files()
        )
    record_watermark(warehouse)
    record_files(warehouse, pending, overwrite)
    return loaded_bars


def upsert_bars(
    warehouse: Warehouse, raw_rows: DataFrame, unreadable: DataFrame | None = None
) -> DataFrame:
    """Clean raw rows and upsert them into the bars table. Returns the upserted bars with their source metadata.

    Rows with a missing or invalid key and the ``unreadable`` files are written to the rejects table. Reprocessing
    a batch that is already merged, such as on a retry, rewrites no bars.
    """
    bars, rejects = stage_bars(validate_keys(raw_rows))
    if unreadable is not None:
        rejects = rejects.unionByName(unreadable, allowMissingColumns=True)
    warehouse.write_rejects(rejects)
    warehouse.bars.upsert(warehouse.bars.without_unchanged_months(bars))
    return bars


def replay_rejects(warehouse: Warehouse) -> DataFrame:
    """Repair the rejected price rows, insert those missing from the bars table, and return each row's outcome.

    Existing bars and reject records are not modified. Outcomes are written before the bars, so after an
    interruption they are preserved and only the insert is repeated. Unrepaired rows are retried on every run.
    """
    outcomes_table = warehouse.reject_outcomes
    bars_manifest = warehouse.bars.manifest()
    resolved_outcomes = outcomes_table.read().filter("status != 'UNREPAIRED'")
    pending_rejects = find_new_rows(
        resolved_outcomes, parse_rejected_price_rows(warehouse.rejects.read()), ROW_KEY
    )
    new_outcomes = materialize(repair_rows(pending_rejects, warehouse.bars.read()))
    outcomes_table.upsert(new_outcomes)
    # repair_rows has just verified that the new keys are absent, so only keys from previous runs need another lookup.
    new_inserts, previous_inserts = (
        df.filter("status = 'INSERTED'") for df in (new_outcomes, resolved_outcomes)
    )
    conflicting_inserts = previous_inserts.join(new_inserts, BAR_KEY, "left_semi")
    warehouse.bars.append_if_unchanged(
        dedupe_bars(new_inserts.unionByName(conflicting_inserts)), bars_manifest
    )
    warehouse.bars.insert_missing(dedupe_bars(previous_inserts))
    return outcomes_table.read().select(
        *ROW_KEY, "symbol", "trade_date", "close", "status"
    )


def record_watermark(warehouse: Warehouse) -> None:
    """Add the latest stored trade date to the watermarks table."""
    input_versions = warehouse.versions("bars")
    if warehouse.watermarks.manifest().inputs != input_versions:
        warehouse.watermarks.insert_missing(
            get_latest_watermark(warehouse.bars.read_last_month())
        )
        warehouse.watermarks.record_inputs(input_versions)


def record_files(
    warehouse: Warehouse, processed_files: FileSet, overwrite: bool = False
) -> None:
    """Append processed files, including empty and unreadable ones, to the ledger, or replace it if ``overwrite`` is set."""
    ledger_entries = processed_files.files.withColumn("is_exact", lit(True))
    if overwrite:
        warehouse.file_ledger.replace(ledger_entries)
    elif processed_files.count:
        warehouse.file_ledger.append(ledger_entries)


def list_pending_files(warehouse: Warehouse, landing: Location) -> DataFrame:
    """List the price files in ``landing`` that the next load would read, with their sizes."""
    files = list_files(warehouse.spark, Folder.at(warehouse.spark, landing)).filter(
        is_price_file()
    )
    return find_pending_files(files, warehouse.file_ledger.read()).select(
        "source_file", "size_bytes"
    )


def quarantine_files(warehouse: Warehouse, landing: Location) -> DataFrame:
    """Find the unreadable price files in ``landing`` and record them as rejects, without loading any data."""
    unreadable_files = scan_bars_csv(warehouse.spark, landing).quarantine_files()
    warehouse.write_rejects(unreadable_files)
    return unreadable_files
