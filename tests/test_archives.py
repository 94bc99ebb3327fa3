"""Tests for unpacking downloaded archives. The archives are synthetic, and some are intentionally corrupt."""

import hashlib
import os
import zipfile

from pyspark.sql.functions import lit

from pricemill.plans.downloads import ingest_archives, unpack_archives
from pricemill.schemas import BARS_SCHEMA
from pricemill.sources.archives import ArchiveSet, scan_bar_archives
from pricemill.sources.folders import FileSet, Folder
from tests.builders import (
    make_archive,
    make_bar,
    make_df,
    make_price_file,
    collect_tuples,
    write_files,
)


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def test_last_entry_of_last_valid_archive_by_name_takes_precedence(warehouse, tmp_path):
    uncompressed_zip = make_archive(
        ("a.csv", "lost"), ("old/b.csv", "original"), compression=zipfile.ZIP_STORED
    )
    downloads = {
        "1.zip": make_archive(
            ("a.csv", "first"),
            ("A.csv", b"\xff"),
            ("notes.gz", ""),
            compression=zipfile.ZIP_BZIP2,
        ),
        "2.zip": make_archive(
            ("a.csv", "second"),
            ("a.csv", "third"),
            ("old/a.csv", "x"),
            ("../up.csv", "x"),
            ("..", "x"),
        ),
        "3.zip": uncompressed_zip.replace(b"original", b"tampered"),
        "4.zip": make_archive(("a.csv", "cut short"))[:-10],
        "5.zip": b"<p>Try again later</p>",
        "6.zip": b"",
        "7.zip": make_archive(),
    }
    write_files(tmp_path / "downloads", downloads)
    landing_dir = write_files(
        tmp_path / "landing", {"a.csv": "replaced", "kept.csv": "kept"}
    )

    unpacked_df = unpack_archives(warehouse, tmp_path / "downloads", landing_dir)

    expected = {
        "A.csv": ("1.zip", b"\xff"),
        "a.csv": ("2.zip", b"third"),
        "notes.gz": ("1.zip", b""),
    }
    assert collect_tuples(unpacked_df) == [
        (name, archive_name, len(data), hashlib.sha256(data).hexdigest())
        for name, (archive_name, data) in expected.items()
    ]
    unpack_archives(warehouse, tmp_path / "downloads", landing_dir)
    assert read_folder_contents(landing_dir) == {
        "kept.csv": b"kept",
        **{name: data for name, (_, data) in expected.items()},
    }
    assert read_folder_contents(tmp_path / "downloads") == downloads
    corrupt_archive_rejects = [(f"{i}.zip", -1) for i in (3, 4, 5, 6)]
    assert collect_tuples(warehouse.rejects.read(), "source_file", "row_index") == [
        ("2.zip", 4),
        *corrupt_archive_rejects,
    ]


def test_new_download_with_same_name_and_size_is_unpacked(warehouse, tmp_path):
    for mtime, name in enumerate(["a.csv", "b.csv"]):
        downloads_dir = write_files(
            tmp_path / "downloads", {"1.zip": make_archive((name, "x"))}
        )
        os.utime(downloads_dir / "1.zip", (mtime, mtime))
        unpack_archives(warehouse, downloads_dir, tmp_path / "landing")
    assert read_folder_contents(tmp_path / "landing") == {"a.csv": b"x", "b.csv": b"x"}

    assert collect_tuples(
        unpack_archives(warehouse, downloads_dir, tmp_path / "other"), "source_file"
    ) == [("b.csv",)]
    assert read_folder_contents(tmp_path / "other") == {"b.csv": b"x"}


def test_unwritable_entry_is_recorded_in_rejects(warehouse, tmp_path):
    max_length_name = "a" * 255
    too_long_name = "é" * 128
    write_files(
        tmp_path / "downloads",
        {"1.zip": make_archive((max_length_name, "x"), (too_long_name, "y"))},
    )
    unpack_archives(warehouse, tmp_path / "downloads", tmp_path / "landing")
    assert read_folder_contents(tmp_path / "landing") == {max_length_name: b"x"}
    (reject,) = warehouse.rejects.read().collect()
    assert (
        reject[:3] == ("1.zip", 1, "UNWRITABLE_ENTRY")
        and too_long_name in reject.raw_row_json
    )


def test_incremental_runs_read_only_new_archives_and_preserve_precedence(
    warehouse, tmp_path
):
    downloads_dir = write_files(
        tmp_path / "downloads",
        {"2.zip": make_archive(("a.csv", "2"), ("b.csv", "2")), "3.zip": b"PK"},
    )
    landing_dir = tmp_path / "landing"
    unpack_archives(warehouse, downloads_dir, landing_dir)
    write_files(landing_dir, {"a.csv": "edited"})
    write_files(
        downloads_dir,
        {
            "1.zip": make_archive(("a.csv", "1"), ("c.csv", "1")),
            "3.zip": make_archive(("b.csv", "3")),
        },
    )

    unpacked_df = unpack_archives(warehouse, downloads_dir, landing_dir)

    assert read_folder_contents(landing_dir) == {
        "a.csv": b"edited",
        "b.csv": b"3",
        "c.csv": b"1",
    }
    archive_by_file = dict(collect_tuples(unpacked_df, "source_file", "archive_name"))
    assert archive_by_file == {"a.csv": "2.zip", "b.csv": "3.zip", "c.csv": "1.zip"}


def test_archive_split_across_tasks_is_accepted_or_rejected_as_a_whole(spark, tmp_path):
    entries = [(f"{i}.csv", f"content {i:02d}") for i in range(20)]
    corrupt_zip = make_archive(
        *entries, ("other.csv", "last entry"), compression=zipfile.ZIP_STORED
    ).replace(b"last", b"lost")
    write_files(
        tmp_path / "downloads", {"a.zip": make_archive(*entries), "b.zip": corrupt_zip}
    )
    archives = ArchiveSet(
        FileSet.matching(spark, tmp_path / "downloads", lit(True)), run_bytes=25
    )
    archives.unpack(Folder.at(spark, tmp_path / "landing"))
    assert read_folder_contents(tmp_path / "landing") == {
        name: text.encode() for name, text in entries
    }
    assert collect_tuples(archives.broken(), "source_file") == [("b.zip",)]


def test_archives_can_be_scanned_in_place(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.zip": make_archive(
                ("a.csv", make_price_file(("AAA", "45470", 1))),
                ("about.txt", "SYMBOL\nB"),
            )
        },
    )
    assert collect_tuples(
        scan_bar_archives(spark, tmp_path).rows(), "source_file", "symbol"
    ) == [("a.csv", "AAA")]


def test_ingested_bars_include_source_archive_name(spark, warehouse, tmp_path):
    warehouse.bars.append(
        make_df(
            spark,
            BARS_SCHEMA,
            [make_bar("AAA", "2024-01-02", close=1.0), make_bar("OLD", "2024-01-02")],
        )
    )
    downloads = {
        "1.zip": make_archive(
            ("a.csv", make_price_file(("AAA", "2-Jan-24", 2))),
            ("b.csv", make_price_file(("BBB", "2-Jan-24", 3))),
        ),
        "2.zip": make_archive(
            ("b.csv", b"\xff"), ("c.csv", make_price_file(("CCC", "2-Jan-24", 4)))
        ),
    }
    ingested_df = ingest_archives(
        warehouse, write_files(tmp_path / "downloads", downloads), tmp_path / "landing"
    )
    assert collect_tuples(
        ingested_df, "symbol", "close", "archive_name", "source_file", "replaced"
    ) == [
        ("AAA", 2.0, "1.zip", "a.csv", True),
        ("CCC", 4.0, "2.zip", "c.csv", False),
    ]
    assert collect_tuples(warehouse.bars.read(), "symbol") == [
        ("AAA",),
        ("CCC",),
        ("OLD",),
    ]
