"""Access to input folders on any file system supported by both Spark and Arrow."""

import itertools
import math
import os
import re
import shutil
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from pricemill.schemas import FILE_LISTING_SCHEMA
from pricemill.session import materialize

Location = str | os.PathLike

BYTES_PER_TASK = 128 * 2**20
FILES_PER_TASK = 1000
LISTING_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Folder:
    """A folder that both the driver and the executors can list, read and write."""

    uri: str
    filesystem: FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> "Folder":
        """Resolve ``location`` as Spark does: a path without a scheme uses the default file system."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
        qualified_path = hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        ).makeQualified(hadoop_path)
        arrow_uri = re.sub(r"\As3a:", "s3:", qualified_path.toUri().toASCIIString())
        return cls(qualified_path.toString(), *FileSystem.from_uri(arrow_uri))

    def __truediv__(self, name: str) -> "Folder":
        return Folder(f"{self.uri}/{name}", self.filesystem, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type == FileType.Directory

    def create(self) -> None:
        self.filesystem.create_dir(self.path)

    def entries(self) -> list[FileInfo]:
        """List files and subfolders non-recursively. Returns an empty list if the folder is missing."""
        return self.filesystem.get_file_info(
            FileSelector(self.path, allow_not_found=True)
        )

    def open(self, name: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(f"{self.path}/{name}")

    def publish(self, name: str, content: BinaryIO) -> None:
        """Write a file atomically via a temporary file, so task retries never expose partial output."""
        temp_path = f"{self.path}/.{uuid.uuid4().hex}.part"
        with self.filesystem.open_output_stream(
            temp_path, compression=None
        ) as output_stream:
            shutil.copyfileobj(content, output_stream)
        self.filesystem.move(temp_path, f"{self.path}/{name}")


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List ``source_file``, ``size_bytes`` and ``modified_ns`` for each file directly in ``folder``, which must exist.

    Unlike Spark's file sources, this includes empty files and names that start with ``_`` or ``.``. The
    listing runs in a task and is repeated each time the DataFrame is evaluated.
    """
    if not folder.exists():
        raise FileNotFoundError(f"no such folder: {folder.uri}")
    # An RDD-backed DataFrame has no size estimate. With one, Spark would assume the rows read
    # from these files are as small as the listing, and broadcast them.
    single_partition_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(0,)], 1), "task int"
    )
    return single_partition_df.mapInArrow(
        lambda _: _iter_listing_batches(folder), FILE_LISTING_SCHEMA
    )


def _iter_listing_batches(folder: Folder) -> Iterator[pa.RecordBatch]:
    if isinstance(folder.filesystem, LocalFileSystem):
        entries = (
            folder.filesystem.get_file_info(entry.path)
            for entry in os.scandir(folder.path)
        )
    else:
        entries = folder.entries()
    files = (
        (entry.base_name, entry.size, entry.mtime_ns or 0)
        for entry in entries
        if entry.is_file
    )
    for rows in itertools.batched(files, LISTING_BATCH_SIZE):
        yield pa.record_batch(
            list(zip(*rows)), schema=to_arrow_schema(FILE_LISTING_SCHEMA)
        )


def has_suffix(suffix: str, any_case: bool = False) -> Column:
    """Check whether ``source_file`` ends in ``suffix``."""
    return col("source_file").rlike(
        rf"{'(?i)' if any_case else ''}{re.escape(suffix)}\z"
    )


@dataclass(frozen=True)
class FileSet:
    """A snapshot of selected files in a folder. Files that arrive later are not included."""

    folder: Folder
    files: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def of(cls, folder: Folder, files_df: DataFrame) -> "FileSet":
        """Create a snapshot by materializing ``files_df``, a subset of the ``list_files`` output."""
        files_df = materialize(files_df)
        count, total_bytes = files_df.agg(F.count("*"), F.sum("size_bytes")).first()
        return cls(folder, files_df, count, total_bytes or 0)

    @classmethod
    def matching(
        cls, spark: SparkSession, location: Location, condition: Column
    ) -> "FileSet":
        """Create a snapshot of the files at ``location`` whose name and size satisfy ``condition``."""
        folder = Folder.at(spark, location)
        return cls.of(folder, list_files(spark, folder).where(condition))

    @property
    def task_count(self) -> int:
        """The number of tasks to use for reading the files."""
        default_parallelism = self.files.sparkSession.sparkContext.defaultParallelism
        return max(
            default_parallelism,
            math.ceil(self.total_bytes / BYTES_PER_TASK),
            math.ceil(self.count / FILES_PER_TASK),
        )
