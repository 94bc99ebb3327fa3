"""Export bars as a table partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from pricemill.functions.dates import month_start
from pricemill.schemas import BAR_KEY, BARS_SCHEMA
from pricemill.sources.folders import Folder, Location
from pricemill.sources.tables import MONTH_COLUMN, write_by_month


def export_bars_by_month(bars: DataFrame, target: Location) -> DataFrame:
    """Write ``bars`` to ``target`` as Hive-style ``trade_month=`` partitions and return monthly statistics of the output.

    A rerun appends only the bars missing from the target, so it also resumes an interrupted export. Nothing is
    ever deleted: ``FileExistsError`` is raised if the target contains unrelated files or bars that have since changed.
    """
    folder = Folder.at(bars.sparkSession, target)
    entry_names = [
        entry.base_name
        for entry in folder.entries()
        if not entry.base_name.startswith(("_", "."))
    ]
    if not all(name.startswith(f"{MONTH_COLUMN}=") for name in entry_names):
        raise FileExistsError(f"{folder.uri} holds something other than an export")

    def read_exported_bars() -> DataFrame:
        return (
            bars.sparkSession.read.schema(BARS_SCHEMA)
            .parquet(folder.uri)
            .select(BARS_SCHEMA.names)
        )

    bars_to_export = bars.select(BARS_SCHEMA.names)
    if entry_names:
        if not read_exported_bars().exceptAll(bars_to_export).isEmpty():
            raise FileExistsError(
                f"{folder.uri} holds bars that have changed since; export to a new folder"
            )
        bars_to_export = bars_to_export.exceptAll(read_exported_bars())
    write_by_month(bars_to_export, "trade_date", BAR_KEY, folder)
    return (
        read_exported_bars()
        .groupBy(month_start("trade_date").alias(MONTH_COLUMN))
        .agg(
            count("*").alias("bar_count"),
            count_distinct("symbol").alias("symbol_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count_if(isnull("close")).alias("null_closes"),
        )
    )
