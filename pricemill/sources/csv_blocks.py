"""Block-based CSV reader that tracks each line's source file, line number and file header.

``spark.read.csv`` provides none of these: it maps columns by position across all files and has no
line numbers. Reading whole files would put a large file in a single task, so files are read in blocks,
in two passes. The first emits one metadata row per block, from which window functions derive each block's
first line number and each file's header and validation flags. The second emits the lines. No text is shuffled.
"""

import codecs
import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    exists,
    expr,
    first,
    get,
    is_valid_utf8,
    make_valid_utf8,
    posexplode,
    size,
    transform,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from pricemill.functions.text import count_fields, has_open_quote, split_non_blank_lines
from pricemill.session import materialize
from pricemill.sources.folders import FileSet, Folder

MIN_BLOCK_BYTES = 64 * 2**10
MAX_BLOCK_BYTES = 8 * 2**20
BLOCKS_PER_TASK = 8


class CsvBlocks:
    """A set of CSV files split into blocks for parallel reading.

    ``index`` has one row per block, and even an empty file has a block at offset 0. In addition to
    ``source_file``, ``block_start`` and ``lines_before``, each row carries file-level metadata:
    ``header`` (the first non-blank line), ``is_utf8``, ``open_quote`` and ``most_fields``.
    """

    def __init__(self, file_set: FileSet, block_bytes: int | None = None):
        self._folder = file_set.folder
        self._tasks = file_set.task_count
        target_block_bytes = file_set.total_bytes // (self._tasks * BLOCKS_PER_TASK)
        self._block_bytes = block_bytes or min(
            max(target_block_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
        )
        self.index = materialize(self._build_index(file_set.files))

    def data_lines(self, blocks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Read the non-blank, non-header lines of ``blocks_df``, a subset of ``index``.

        Returns ``source_file``, ``row_index`` (zero-based), ``line`` and the ``passthrough_cols``.
        """
        return (
            self._with_lines(
                blocks_df.select(
                    "source_file", "block_start", "lines_before", *passthrough_cols
                )
            )
            .select(
                "source_file",
                "lines_before",
                *passthrough_cols,
                posexplode("lines").alias("position", "line"),
            )
            .selectExpr(
                "source_file",
                "lines_before + position - 1 AS row_index",
                "line",
                *passthrough_cols,
            )
            .filter("row_index >= 0")
        )

    def _build_index(self, files_df: DataFrame) -> DataFrame:
        block_offsets = expr(
            f"explode(sequence(0L, greatest(size_bytes - 1, 0), {self._block_bytes}L))"
        )
        block_stats_df = self._with_lines(
            files_df.select("source_file", block_offsets.alias("block_start"))
        ).select(
            "source_file",
            "block_start",
            "is_utf8",
            size("lines").alias("line_count"),
            get("lines", 0).alias("first_line"),
            exists("lines", has_open_quote).alias("open_quote"),
            array_max(transform("lines", count_fields)).alias("most_fields"),
        )
        cumulative_window = Window.partitionBy("source_file").orderBy("block_start")
        file_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return block_stats_df.select(
            "source_file",
            "block_start",
            (F.sum("line_count").over(cumulative_window) - col("line_count")).alias(
                "lines_before"
            ),
            first("first_line", ignorenulls=True).over(file_window).alias("header"),
            F.min("is_utf8").over(file_window).alias("is_utf8"),
            F.max("open_quote").over(file_window).alias("open_quote"),
            F.max("most_fields").over(file_window).alias("most_fields"),
        )

    def _with_lines(self, blocks_df: DataFrame) -> DataFrame:
        schema = StructType([*blocks_df.schema, StructField("content", BinaryType())])
        read_partition = partial(_read_blocks, self._folder, self._block_bytes)
        text = col("content").cast("string")
        return (
            blocks_df.repartition(self._tasks)
            .mapInArrow(read_partition, schema)
            .withColumns(
                {
                    "is_utf8": is_valid_utf8(text),
                    "lines": split_non_blank_lines(make_valid_utf8(text)),
                }
            )
        )


def _read_blocks(
    folder: Folder, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, (name, start) in enumerate(
            zip(batch["source_file"].to_pylist(), batch["block_start"].to_pylist())
        ):
            with io.BufferedReader(folder.open(name)) as file:
                content = _read_lines_in_range(file, start, start + block_bytes)
            yield batch.slice(i, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def _read_lines_in_range(file: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``."""
    if start:
        file.seek(start - 1)
        file.readline()
    content = file.read(max(end - file.tell(), 0))
    if content and not content.endswith(b"\n"):
        content += file.readline()
    return content if start else content.removeprefix(codecs.BOM_UTF8)
