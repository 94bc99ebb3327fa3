"""Extract downloaded ZIP archives to the landing folder and ingest them into the bars table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.operators.merging import flag_new_rows, find_new_rows
from pricemill.plans.ingest import ingest_history
from pricemill.schemas import BAR_KEY, BARS_SCHEMA
from pricemill.sources.archives import ArchiveSet
from pricemill.sources.folders import FileSet, Folder, Location, list_files
from pricemill.sources.warehouse import Warehouse


def unpack_archives(
    warehouse: Warehouse, downloads: Location, landing: Location
) -> DataFrame:
    """Extract the new ZIP files in ``downloads`` into ``landing`` and record corrupt archives as rejects.

    Archives are left in place. An archive is skipped only if it was already processed for the same landing folder
    and its name, size and modification time are unchanged. Returns every file extracted to ``landing`` so far,
    with its archive and checksum.
    """
    spark = warehouse.spark
    ledger = warehouse.archive_ledger
    source = Folder.at(spark, downloads)
    target = Folder.at(spark, landing)
    landing_column = lit(target.uri).alias("landing")

    def read_unpacked_files() -> DataFrame:
        return (
            warehouse.unpacked_files.read()
            .filter(col("landing") == target.uri)
            .drop("landing")
        )

    pending = FileSet.of(
        source,
        find_new_rows(
            ledger.read(),
            list_files(spark, source).select("*", landing_column),
            ledger.key,
        ),
    )
    target.create()
    if pending.count:
        archives = ArchiveSet(pending)
        warehouse.write_rejects(
            archives.broken().unionByName(
                archives.unwritable(), allowMissingColumns=True
            )
        )
        warehouse.unpacked_files.upsert(
            archives.unpack(target, earlier=read_unpacked_files()).select(
                "*", landing_column
            )
        )
        ledger.append(pending.files)
    return read_unpacked_files()


def ingest_archives(
    warehouse: Warehouse, downloads: Location, landing: Location
) -> DataFrame:
    """Extract and load downloaded archives. Returns the bars written, with their archive and source file.

    The ``replaced`` column is true if the key existed before this load.
    """
    manifest_before_load = warehouse.bars.manifest()
    unpacked_files = unpack_archives(warehouse, downloads, landing)
    loaded_bars = ingest_history(warehouse, landing)
    flagged_bars = flag_new_rows(
        loaded_bars,
        warehouse.bars.read_months_of(loaded_bars, as_of=manifest_before_load),
        BAR_KEY,
    )
    return broadcast_or_salted_join(
        flagged_bars, unpacked_files, ["source_file"], compute_salt(*BAR_KEY)
    ).select(
        *BARS_SCHEMA.names,
        "archive_name",
        "source_file",
        (~col("is_new")).alias("replaced")
    )
