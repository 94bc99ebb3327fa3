"""Read and write WARC archives (ISO 28500) through a DataFrame of record chunks.

Each record is split into rows with ``record_id``, ``chunk_no`` and at most ``chunk_bytes`` of payload. Reader
and writer tasks process one chunk at a time, so their memory usage is independent of payload size.
"""

import base64
import hashlib
import io
import itertools
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    md5,
    raise_error,
    regexp_replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricemill.llm.expressions import bind, indices, text_or_empty
from pricemill.operators.joins import (
    broadcast_or_salted_join,
    compute_salt,
    salted_join,
)
from pricemill.session import materialize
from pricemill.sources.folders import FileSet, Folder, Location, has_suffix

CHUNK_BYTES = 2**20
ARCHIVE_BYTES = 128 * 2**20
COMPRESSION_LEVEL = 3
_BATCH_BYTES = 8 * 2**20
_MAX_HEADER_BYTES = 16 * 2**20
_GZIP_WBITS = 31

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
    }
)


def write_pages(
    pages: DataFrame,
    location: Location,
    captured_at: str,
    revisit_from_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Append gzipped archives to ``location``, with one record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is
    written as a response record and the rest as revisit records that refer to it. ``captured_at`` is the
    WARC-Date of every record, e.g. 2025-01-31T12:00:00Z.

    A null html becomes an empty payload, a null url is written as ``about:blank``, and a null id is omitted
    from the headers and sorts lowest. Rows tied for the largest id are all written as responses, and rows with
    the same id and payload share a record id. Empty input writes no archives.

    Tasks write to hidden staging files, and only the files from task attempts that Spark accepted are committed.
    """
    folder = Folder.at(pages.sparkSession, location)
    folder.create()
    chunks = _build_page_chunks(pages, captured_at, revisit_from_bytes, chunk_bytes)
    staged = materialize(
        chunks.mapInArrow(partial(_write_staged_archives, folder), "archive string")
    )
    staged.mapInArrow(partial(_commit_archives, folder), staged.schema).write.format(
        "noop"
    ).mode("append").save()


def read_chunks(
    spark: SparkSession, location: Location, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at ``location`` into a DataFrame with ``CHUNK_SCHEMA``.

    ``data`` holds only the payload, without HTTP headers. Each row has the cumulative length and base32 SHA-1 of
    its record's payload; the last chunk also has the WARC ``headers``, with lowercase names. An empty payload
    yields one empty chunk. A corrupt archive yields its records up to the point of corruption, followed by a
    row that only reports the error in ``problem``.
    """
    files = FileSet.matching(
        spark, location, has_suffix(".warc") | has_suffix(".warc.gz")
    )
    repartitioned = files.files.repartition(max(1, min(files.count, files.task_count)))
    return repartitioned.mapInArrow(
        partial(_read_archives, files.folder, chunk_bytes),
        from_arrow_schema(CHUNK_SCHEMA),
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and digest of its full payload as read.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page id
    of a revisit's response), ``url`` and ``digest_matches`` (whether the computed digest equals the declared one).
    If a revisit's response is missing, the columns derived from it are null. A corrupt archive fails the job.
    """
    corrupt_archive_error = raise_error(concat_ws(": ", "archive", "problem"))
    is_last_chunk = when(isnull("problem"), col("is_last")).otherwise(
        corrupt_archive_error
    )
    records = materialize(
        chunks.where(is_last_chunk).selectExpr(
            "record_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-target-uri'] AS url",
            "headers['warc-refers-to'] AS target",
            "headers['warc-payload-digest'] AS declared",
            "struct(try_cast(headers['page-id'] AS long) AS page_id, bytes_so_far, digest_so_far) AS own",
        )
    )
    responses = records.where("record_type = 'response'").withColumn(
        "response", col("own")
    )
    originals = responses.groupBy(col("record_id").alias("target")).agg(
        F.max("response").alias("response")
    )
    revisits = salted_join(
        records.where("record_type = 'revisit'"),
        originals,
        ["target"],
        compute_salt("record_id"),
    )
    return responses.unionByName(revisits).selectExpr(
        "own.page_id",
        "response.bytes_so_far AS payload_bytes",
        "response.digest_so_far AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        "url",
        "declared = 'sha1:' || response.digest_so_far AS digest_matches",
    )


def base32_sha1(payload: Column) -> Column:
    """Return the base32 SHA-1 digest used in WARC headers. Every ten hex digits map to eight base32 digits."""

    def hex_to_base32hex(digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            )
        )

    base32hex = bind(sha1(payload), hex_to_base32hex)
    return translate(
        base32hex,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _build_page_chunks(
    pages: DataFrame, captured_at: str, revisit_from_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Split each record into chunks, contiguous within one partition. The first has the headers in ``head``."""
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest")
    )
    duplicates = materialize(
        hashed_pages.where(length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page_id"))

    def split_into_chunks(body: Column) -> Column:
        chunk_count = greatest(ceil(length(body) / chunk_bytes), lit(1)).cast("int")
        return transform(
            indices(chunk_count),
            lambda i: struct(
                when(i == 0, _build_record_headers(is_revisit, captured_at)).alias(
                    "head"
                ),
                substring(body, i * chunk_bytes + 1, chunk_bytes).alias("data"),
                (i == chunk_count - 1).alias("is_last"),
            ),
        )

    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    return broadcast_or_salted_join(
        hashed_pages, duplicates, ["digest"], compute_salt("page_id")
    ).select(inline_outer(bind(body, split_into_chunks)))


def _record_id(page_id: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can derive the id of its response."""
    name_hash = md5(concat_ws(" ", page_id, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record_headers(is_revisit: Column, captured_at: str) -> Column:
    """Build the WARC and HTTP headers of a record."""
    payload_size = length("payload").cast("long")
    http_header = format_string(HTTP_HEADER, payload_size)
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _staging_path(folder: Folder, archive: str) -> str:
    return f"{folder.path}/.{archive}.part"


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Compress each record as a separate gzip member, yielding (archive number, compressed bytes) per chunk."""
    archive_no = bytes_written = 0
    for header, data, is_last in (
        chunk for batch in batches for chunk in zip(*batch.columns)
    ):
        if header.is_valid:
            compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
            if bytes_written >= ARCHIVE_BYTES:
                archive_no, bytes_written = archive_no + 1, 0
        compressed = compressor.compress((header.as_py() or b"") + data.as_py())
        if is_last.as_py():
            compressed += compressor.compress(b"\r\n\r\n") + compressor.flush()
        bytes_written += len(compressed)
        yield archive_no, compressed


def _write_staged_archives(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in itertools.groupby(_compress_records(batches), itemgetter(0)):
        archive = f"{uuid.uuid4().hex}.warc.gz"
        with folder.filesystem.open_output_stream(
            _staging_path(folder, archive), None, CHUNK_BYTES
        ) as stream:
            stream.writelines(compressed for _, compressed in chunks)
        yield pa.record_batch({"archive": [archive]})


def _commit_archives(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            if not folder.filesystem.get_file_info(f"{folder.path}/{archive}").is_file:
                folder.filesystem.move(
                    _staging_path(folder, archive), f"{folder.path}/{archive}"
                )
        yield batch


def _read_archives(
    folder: Folder, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in (
        name for batch in batches for name in batch["source_file"].to_pylist()
    ):
        rows, buffered_bytes = [], 0
        with io.BufferedReader(
            folder.filesystem.open_input_stream(f"{folder.path}/{archive}")
        ) as stream:
            for row in _read_chunks_until_corrupt(stream, chunk_bytes):
                rows.append(row | {"archive": archive})
                buffered_bytes += 1024 + len(row.get("data", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _read_chunks_until_corrupt(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record_chunks(stream, chunk_bytes)
            elif line.strip():
                raise ValueError("a record does not start with a WARC version")
    except ValueError as error:
        yield {"problem": str(error)}
    except OSError as error:
        # Re-raise storage errors so that Spark retries the task.
        if "zlib" not in str(error) and "compressed stream" not in str(error):
            raise
        yield {"problem": str(error)}


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = (
        line.decode(errors="replace").partition(":")
        for line in _read_header_lines(stream, _MAX_HEADER_BYTES)
    )
    headers = {
        name.lower(): value.strip(" \t\r\n") for name, colon, value in fields if colon
    }
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    size = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        size -= sum(map(len, _read_header_lines(stream, min(size, _MAX_HEADER_BYTES))))
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError("the archive ends inside a record")
        digest.update(data)
        yield {
            "record_id": headers.get("warc-record-id"),
            "chunk_no": chunk_no,
            "is_last": end == size,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
            "headers": headers if end == size else None,
        }


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield lines up to and including the first blank line, reading at most ``limit`` bytes."""
    while line := stream.readline(limit):
        yield line
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            return
