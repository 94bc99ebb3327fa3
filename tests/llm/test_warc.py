"""Tests that pages round-trip through WARC archives at any chunk size. Some archives are intentionally corrupt."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from pricemill.llm import warc
from tests.builders import collect_tuples, write_files
from tests.llm.corpus import table, text

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()}
)
WARC_DATE = "2025-01-31T12:00:00Z"
RESOURCE_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_duplicate_payloads_are_stored_under_largest_page_id(
    spark, either_join, tmp_path
):
    injected_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        (None, "same", 9),
        (1, None, 2),
        (2, "", None),
        (3, "same", 9),
        (3, "same", 9),
        (4, injected_header, None),
    ]
    pages += [(9, "same", None)] * 2
    warc.write_pages(
        table(
            spark, PAGES_SCHEMA, ((page_id, html, html) for page_id, html, _ in pages)
        ),
        tmp_path,
        WARC_DATE,
    )
    records = warc.summarize_records(warc.read_chunks(spark, tmp_path))
    payloads = [(html or "").encode() for _, html, _ in pages]
    assert collect_tuples(records.drop("url")) == [
        (
            page_id,
            len(payload),
            digest(payload),
            "revisit" if refers_to else "response",
            refers_to,
            True,
        )
        for (page_id, _, refers_to), payload in zip(pages, payloads)
    ]
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"\r\n\r\nsame")
            for path in tmp_path.iterdir()
        )
        == 2
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    warc.write_pages(
        table(spark, PAGES_SCHEMA, enumerate(["a", "a", "é", "é"])),
        tmp_path,
        WARC_DATE,
        revisit_from_bytes=2,
    )
    records = warc.summarize_records(warc.read_chunks(spark, tmp_path))
    assert collect_tuples(records, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, 3),
        (3, None),
    ]


def test_chunks_have_running_digests_and_records_do_not_span_archives(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    payloads = ["😀" + text(random.Random(1), 300_000), "x" * 2**17, "y"]
    warc.write_pages(
        table(spark, PAGES_SCHEMA, enumerate(payloads)).coalesce(1),
        tmp_path,
        WARC_DATE,
        chunk_bytes=9999,
    )
    assert len(list(tmp_path.iterdir())) == len(list(tmp_path.glob("*.warc.gz"))) == 2

    reassembled, buffer = {}, b""
    for chunk in (
        warc.read_chunks(spark, tmp_path, 2**16)
        .orderBy("record_id", "chunk_no")
        .collect()
    ):
        assert chunk.chunk_no * 2**16 == len(buffer) and 0 < len(chunk.data) <= 2**16
        buffer += chunk.data
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(buffer),
            digest(buffer),
        )
        if chunk.is_last:
            reassembled[int(chunk.headers["page-id"])], buffer = buffer.decode(), b""
    assert reassembled == dict(enumerate(payloads))


def test_third_party_archives_are_read_up_to_first_corrupt_record(spark, tmp_path):
    valid_files = {
        "plain.warc": RESOURCE_RECORD,
        "empty.warc": b"",
        ".draft.warc.gz.part": b"ignored",
    }
    corrupt_files = {
        "cut.warc": RESOURCE_RECORD + RESOURCE_RECORD[:-6],
        "junk.warc": RESOURCE_RECORD + b"junk",
        "cut.warc.gz": gzip.compress(RESOURCE_RECORD)[:40],
        "not.warc.gz": RESOURCE_RECORD,
    }
    chunks = warc.read_chunks(spark, write_files(tmp_path, valid_files | corrupt_files))
    complete_records = collect_tuples(chunks.filter("is_last"), "archive", "data")
    assert complete_records == [
        (f"{name}.warc", b"a\r\n\r\nb") for name in ("cut", "junk", "plain")
    ]
    assert collect_tuples(chunks.filter("problem IS NOT NULL"), "archive") == [
        (name,) for name in sorted(corrupt_files)
    ]
    with pytest.raises(Exception, match="warc"):
        warc.summarize_records(chunks)
