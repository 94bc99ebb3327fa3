"""Append-only bulk load of a folder into the history table, with strict validation."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pricemill.operators.cleaning import (
    conform_bars,
    split_rejects,
    validate_with_reasons,
)
from pricemill.operators.progress import build_load_summary
from pricemill.schemas import HISTORY_COLUMN_MAPPING
from pricemill.session import materialize
from pricemill.sources.folders import FileSet, Location, has_suffix
from pricemill.sources.price_files import PriceFiles
from pricemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_LOGGED_WARNINGS = 20


def bulk_load(warehouse: Warehouse, folder: Location) -> DataFrame:
    """Append every valid row of the ``.csv`` files in ``folder`` and return the load summary.

    Not idempotent: there is no file ledger or deduplication, so duplicates are kept and a rerun appends everything again.
    """
    file_set = _list_csv_files(warehouse.spark, folder)
    if not file_set.count:
        raise FileNotFoundError(f"no CSV files in {file_set.folder.uri}")
    price_files = PriceFiles(file_set)
    _record_missing_column_warnings(warehouse, price_files)

    validated_rows = append_bars(
        warehouse, materialize(validate_with_reasons(price_files.rows()))
    )
    unreadable_files = price_files.quarantine_files()
    warehouse.write_rejects(
        split_rejects(validated_rows).rejects.unionByName(
            unreadable_files, allowMissingColumns=True
        )
    )

    summary = materialize(
        build_load_summary(file_set.files, unreadable_files, validated_rows)
    )
    total = summary.filter("status = 'TOTAL'").first()
    logger.info(
        "bulk load of %d files inserted %d rows and rejected %d",
        file_set.count,
        total.inserted,
        total.errors,
    )
    return summary


def preview_bulk_load(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the load summary for a dry run of ``bulk_load``, without writing anything."""
    file_set = _list_csv_files(spark, folder)
    price_files = PriceFiles(file_set)
    return build_load_summary(
        file_set.files,
        price_files.quarantine_files(),
        validate_with_reasons(price_files.rows()),
    )


def append_bars(warehouse: Warehouse, validated_rows: DataFrame) -> DataFrame:
    """Append the valid rows to the history table and return all rows with their final ``error_reason``.

    The append is atomic. If it fails, the valid rows are marked as DB_INSERT_ERROR.
    """
    try:
        warehouse.bars_history.append(
            conform_bars(split_rejects(validated_rows).kept, HISTORY_COLUMN_MAPPING)
        )
    except (Py4JJavaError, PySparkException, OSError) as error:
        logger.exception("could not append to %s", warehouse.bars_history.folder.uri)
        cause, _, _ = str(
            error.java_exception if isinstance(error, Py4JJavaError) else error
        ).partition("\n")
        return validated_rows.fillna({"error_reason": f"DB_INSERT_ERROR: {cause}"})
    return validated_rows


def _list_csv_files(spark: SparkSession, folder: Location) -> FileSet:
    return FileSet.matching(spark, folder, has_suffix(".csv"))


def _record_missing_column_warnings(
    warehouse: Warehouse, price_files: PriceFiles
) -> None:
    """Store a warning for each file in this load with missing columns, and log up to ``MAX_LOGGED_WARNINGS``."""
    warehouse.header_warnings.replace(
        price_files.audit_headers().filter("missing_columns != ''")
    )
    warnings_to_log = (
        warehouse.header_warnings.read()
        .orderBy("source_file")
        .take(MAX_LOGGED_WARNINGS)
    )
    for row in warnings_to_log:
        logger.warning("%s lacks the columns %s", row.source_file, row.missing_columns)
    if len(warnings_to_log) == MAX_LOGGED_WARNINGS:
        logger.warning("the header_warnings table lists all files that lack columns")
