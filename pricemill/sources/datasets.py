"""Reader for datasets: directories that store input and state tables as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pricemill import schemas

DATASET_SCHEMAS = {
    "price_rows": schemas.PRICE_ROWS_SCHEMA,
    "price_files": schemas.TEXT_FILES_SCHEMA,
    "price_archives": schemas.ARCHIVES_SCHEMA,
    "file_ledger": schemas.FILE_LEDGER_SCHEMA,
    "watermarks": schemas.WATERMARKS_SCHEMA,
    "bars": schemas.BARS_SCHEMA,
    "member_lists": schemas.MEMBER_LISTS_SCHEMA,
    "universe_raw": schemas.UNIVERSE_RAW_SCHEMA,
    "announcements": schemas.ANNOUNCEMENTS_SCHEMA,
    "announcement_files": schemas.TEXT_FILES_SCHEMA,
    "action_log": schemas.ACTION_LOG_SCHEMA,
    "approvals": schemas.APPROVALS_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table, which may be a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
