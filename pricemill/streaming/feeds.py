"""Streaming file sources and helpers for starting streaming queries."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from pricemill.operators.merging import find_new_rows
from pricemill.schemas import FILE_LISTING_SCHEMA
from pricemill.session import materialize
from pricemill.sources.folders import Folder, Location, list_files
from pricemill.sources.tables import Table

BatchHandler = Callable[[DataFrame], object]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger for a streaming query.

    If ``every`` is set to a trigger interval such as ``"5 minutes"``, the query runs in the background until
    stopped. Otherwise it processes all available data and returns; rerun it with the same ``checkpoint`` to resume.
    """

    checkpoint: Location
    every: str | None = None

    def run(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``stream`` to ``handler``."""
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(lambda batch, _batch_id: handler(batch))
            .option("checkpointLocation", os.fspath(self.checkpoint))
        )
        if self.every:
            return writer.trigger(processingTime=self.every).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query


def read_parquet_stream(
    spark: SparkSession,
    folder: Location,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream, with at most ``max_files`` files per micro-batch."""
    return (
        _build_stream_reader(spark, max_files).schema(schema).parquet(os.fspath(folder))
    )


def watch_files(
    spark: SparkSession,
    folder: Folder,
    handler: BatchHandler,
    schedule: StreamConfig,
    max_files: int | None = None,
) -> StreamingQuery:
    """Call ``handler`` with listings of the new files in ``folder``, at most ``max_files`` files per call.

    Spark's file source is used only as a trigger, because it orders files by modification time and skips
    empty files and names that start with ``_`` or ``.``. Each trigger passes on all unprocessed files in
    code point order, so the result doesn't depend on batch boundaries. Processed file names are stored with
    the checkpoint. File contents are left to the batch readers, which split large files into blocks.
    """
    processed_files = Table(
        spark,
        Folder.at(spark, schedule.checkpoint) / "handled_files",
        FILE_LISTING_SCHEMA,
        ["source_file"],
    )

    def process_new_files() -> None:
        pending = new_files = materialize(
            find_new_rows(
                processed_files.read(), list_files(spark, folder), processed_files.key
            )
        )
        while not pending.isEmpty():
            batch = (
                materialize(pending.orderBy("source_file").limit(max_files))
                if max_files
                else pending
            )
            handler(batch)
            processed_files.append(batch)
            pending = new_files.filter(
                col("source_file") > batch.agg(F.max("source_file")).first()[0]
            )

    file_stream = _build_stream_reader(spark).load(
        folder.uri, "binaryFile", _BINARY_FILE_SCHEMA, ignoreMissingFiles=True
    )
    with _limit_listing_parallelism(spark, schedule):
        query = schedule.run(file_stream.select("path"), lambda _: process_new_files())
    if not query.isActive:
        process_new_files()
    return query


@contextmanager
def _limit_listing_parallelism(
    spark: SparkSession, schedule: StreamConfig
) -> Iterator[None]:
    """Limit file listing to one task per core, unless the session already configures the parallelism.

    By default Spark launches one task per file, up to 10,000, and does so again when the stream restarts. The
    file source reads this setting from the session on every micro-batch, so it is left set for background queries.
    """
    is_unset = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
    if is_unset:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset and not schedule.every:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def _build_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    # By default Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
