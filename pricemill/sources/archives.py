"""Validation and extraction of ZIP archives of price files.

Archives are streamed, never held in memory, and large ones are split across tasks by entry range.
All entries are validated before any is extracted, because a corrupt archive must produce no files.
"""

import hashlib
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from pricemill.schemas import INT, LONG, TEXT, UNPACKED_FILES_SCHEMA, build_schema
from pricemill.session import materialize, new_scratch_path
from pricemill.sources.folders import BYTES_PER_TASK, FileSet, Folder, Location
from pricemill.sources.price_files import PriceFiles, scan_bars_csv

_ENTRY_RANGES_SCHEMA = build_schema(
    archive_name=TEXT, run_start=INT, run_end=INT, error=TEXT
)
_ENTRIES_SCHEMA = build_schema(
    archive_name=TEXT,
    run_start=INT,
    entry_index=INT,
    source_file=TEXT,
    size_bytes=LONG,
    sha256=TEXT,
    error=TEXT,
)

# Exceptions that the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

# Entries in subdirectories are skipped.
_IS_TOP_LEVEL_SQL = "instr(source_file, '/') = 0"
_IS_VALID_FILE_NAME_SQL = (
    "source_file NOT IN ('', '.', '..') AND octet_length(source_file) < 256"
)


class StorageError(Exception):
    """A file system failure. It triggers a task retry instead of marking the archive as corrupt."""


class ArchiveSet:
    """A set of ZIP archives whose entries have all been read and checksummed."""

    def __init__(self, file_set: FileSet, run_bytes: int = BYTES_PER_TASK):
        self._folder = file_set.folder
        self._tasks = file_set.task_count
        self._entries = materialize(
            file_set.files.repartition(self._tasks)
            .mapInArrow(
                partial(_plan_entry_ranges, self._folder, run_bytes),
                _ENTRY_RANGES_SCHEMA,
            )
            .repartition(self._tasks)
            .mapInArrow(partial(_validate_entry_ranges, self._folder), _ENTRIES_SCHEMA)
        )

    def broken(self) -> DataFrame:
        """Return a reject record for each archive that cannot be fully extracted."""
        errors_df = (
            self._entries.where("error IS NOT NULL")
            .groupBy("archive_name")
            .agg(F.min("error").alias("error"))
        )
        return errors_df.selectExpr(
            "archive_name AS source_file",
            "-1L AS row_index",
            "'ARCHIVE_READ_ERROR: ' || error AS error_reason",
        )

    def unwritable(self) -> DataFrame:
        """Return a reject record for each top-level entry of a valid archive that has an invalid file name."""
        return (
            self._wanted_entries()
            .where(f"NOT ({_IS_VALID_FILE_NAME_SQL})")
            .selectExpr(
                "archive_name AS source_file",
                "bigint(entry_index) AS row_index",
                "'UNWRITABLE_ENTRY' AS error_reason",
                "to_json(named_struct('ENTRY', source_file)) AS raw_row_json",
            )
        )

    def unpack(self, target: Folder, earlier: DataFrame | None = None) -> DataFrame:
        """Extract the top-level entries of valid archives to ``target`` and return the files written.

        Entries are deduplicated by file name, keeping the highest archive name, then the highest entry index.
        Results of previous calls, passed as ``earlier``, are included so that extraction order doesn't matter.
        """
        entries_df = self._wanted_entries().where(_IS_VALID_FILE_NAME_SQL)
        if earlier is not None:
            entries_df = entries_df.unionByName(earlier, allowMissingColumns=True)
        deduplicated_df = (
            entries_df.groupBy("source_file")
            .agg(
                F.max(
                    F.struct(
                        "archive_name",
                        "entry_index",
                        "run_start",
                        "size_bytes",
                        "sha256",
                    )
                ).alias("winner")
            )
            .select("source_file", "winner.*")
            .where("entry_index IS NOT NULL")
            .repartition(self._tasks, "archive_name", "run_start")
            .sortWithinPartitions("archive_name", "entry_index")
        )
        target.create()
        extracted_df = deduplicated_df.mapInArrow(
            partial(_extract_entries, self._folder, target), deduplicated_df.schema
        )
        return materialize(extracted_df.select(UNPACKED_FILES_SCHEMA.names))

    def _wanted_entries(self) -> DataFrame:
        corrupt_archives_df = self.broken().selectExpr("source_file AS archive_name")
        return self._entries.where(_IS_TOP_LEVEL_SQL).join(
            corrupt_archives_df, "archive_name", "left_anti"
        )


def scan_bar_archives(spark: SparkSession, downloads_dir: Location) -> PriceFiles:
    """Scan the archived price files in ``downloads_dir``, extracting to a scratch path instead of a landing folder."""
    scratch_path = new_scratch_path(spark, "unpacked")
    ArchiveSet(FileSet.matching(spark, downloads_dir, lit(True))).unpack(
        Folder.at(spark, scratch_path)
    )
    return scan_bars_csv(spark, scratch_path)


class _StorageFileWrapper:
    """File wrapper that raises ``StorageError`` on read failures to distinguish them from archive corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.tell = file.tell
        self.seekable = file.seekable

    def seek(self, offset: int, whence: int = 0) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # zipfile may seek before the start of the file and expects OSError, as a regular file raises.
            raise OSError(str(error)) from error

    def read(self, size: int = -1) -> bytes:
        remaining_bytes = self._file.size() - self._file.tell()
        if remaining_bytes <= 0:
            return b""
        with _wrap_storage_errors():
            return self._file.read(
                remaining_bytes if size < 0 else min(size, remaining_bytes)
            )


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(str(error)) from error


@contextmanager
def _open_archive(folder: Folder, name: str) -> Iterator[zipfile.ZipFile]:
    with _wrap_storage_errors():
        file = folder.open(name)
    with file, zipfile.ZipFile(_StorageFileWrapper(file)) as archive:
        yield archive


def _plan_entry_ranges(
    folder: Folder, run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each archive's entries into contiguous ranges of about ``run_bytes`` uncompressed bytes."""
    for batch in batches:
        entry_ranges = []
        for name in batch["source_file"].to_pylist():
            try:
                with _open_archive(folder, name) as archive:
                    entry_sizes = [entry.file_size for entry in archive.infolist()]
            except _CORRUPT_ARCHIVE_ERRORS as error:
                entry_ranges.append({"archive_name": name, "error": repr(error)})
                continue
            start = range_size = 0
            for end, entry_size in enumerate(entry_sizes, start=1):
                range_size += entry_size
                if range_size >= run_bytes or end == len(entry_sizes):
                    entry_ranges.append(
                        {"archive_name": name, "run_start": start, "run_end": end}
                    )
                    start, range_size = end, 0
        yield pa.RecordBatch.from_pylist(
            entry_ranges, to_arrow_schema(_ENTRY_RANGES_SCHEMA)
        )


def _validate_entry_ranges(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per entry in each range, or a single error row if the range is corrupt."""
    schema = to_arrow_schema(_ENTRIES_SCHEMA)
    for batch in batches:
        for entry_range in batch.to_pylist():
            try:
                rows = (
                    [entry_range]
                    if entry_range["error"]
                    else list(_checksum_entry_range(folder, entry_range))
                )
            except _CORRUPT_ARCHIVE_ERRORS as error:
                rows = [{**entry_range, "error": repr(error)}]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _checksum_entry_range(folder: Folder, entry_range: dict) -> Iterator[dict]:
    with _open_archive(folder, entry_range["archive_name"]) as archive:
        for index in range(entry_range["run_start"], entry_range["run_end"]):
            entry = archive.infolist()[index]
            with archive.open(entry) as content:
                sha256, size = (
                    hashlib.file_digest(content, "sha256").hexdigest(),
                    content.tell(),
                )
            yield {
                **entry_range,
                "entry_index": index,
                "source_file": entry.filename,
                "size_bytes": size,
                "sha256": sha256,
            }


def _extract_entries(
    folder: Folder, target: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_name, entries in itertools.groupby(
            batch.to_pylist(), itemgetter("archive_name")
        ):
            with _open_archive(folder, archive_name) as archive:
                for entry in entries:
                    with archive.open(
                        archive.infolist()[entry["entry_index"]]
                    ) as content:
                        target.publish(entry["source_file"], content)
        yield batch
