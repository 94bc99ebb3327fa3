"""Test ingestion of full file deliveries against plain Python reference implementations."""

import io
import re
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricemill.plans.downloads import unpack_archives
from pricemill.schemas import FILE_FIELDS
from pricemill.sources.announcement_files import scan_announcements
from pricemill.sources.price_files import scan_bars_csv
from tests.awkward_data import BYTE_ORDER_MARK
from tests.builders import collect_tuples, write_files


@pytest.fixture(params=["sample_data", "awkward_data"])
def delivery(request):
    """Provide a function that loads one of a dataset's file tables as a mapping of file name to content."""
    data_dir = request.getfixturevalue(request.param)
    return lambda table: dict(
        zip(*pq.read_table(Path(data_dir, f"{table}.parquet")).to_pydict().values())
    )


def parse_csv_line(line):
    """Split a CSV line into fields, or return None if it has an unclosed quote."""
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    if in_quotes:
        return None
    return [
        (
            field[1:-1].replace('""', '"')
            if re.fullmatch('".*"', field, re.DOTALL)
            else field
        )
        for field in fields
    ]


def parse_csv_content(content):
    return [
        parse_csv_line(line)
        for line in re.split("\r?\n", content.removeprefix(BYTE_ORDER_MARK))
        if line.strip(" \t")
    ]


def test_price_files_match_reference_parser(spark, delivery, tmp_path):
    files, expected = delivery("price_files"), []
    for name in sorted(name for name in files if name.lower().endswith(".csv")):
        lines = parse_csv_content(files[name])
        if not lines or None in lines or max(map(len, lines)) > len(lines[0]):
            continue
        header = [column.strip().lower() for column in lines[0]]
        for row_index, fields in enumerate(lines[1:]):
            first_value_by_column = dict(reversed(list(zip(header, fields))))
            expected.append(
                (
                    name,
                    row_index,
                    *(
                        first_value_by_column.get(column) or None
                        for column in FILE_FIELDS
                    ),
                )
            )
    assert (
        expected
        and collect_tuples(scan_bars_csv(spark, write_files(tmp_path, files)).rows())
        == expected
    )


def test_announcement_files_match_reference_parser(spark, delivery, tmp_path):
    files = delivery("announcement_files")
    expected = []
    for name in sorted(name for name in files if name.endswith(".csv")):
        for row_index, fields in enumerate(parse_csv_content(files[name])[1:]):
            is_bad = fields is None or len(fields) < 6
            expected.append(
                (
                    name,
                    row_index,
                    *(None if is_bad else fields[i] or None for i in (0, 3, 5)),
                    is_bad,
                )
            )
    assert (
        expected
        and collect_tuples(
            scan_announcements(spark, write_files(tmp_path, files)).drop("bad_line")
        )
        == expected
    )


def test_unpacked_archives_match_zipfile(warehouse, delivery, tmp_path):
    archives = delivery("price_archives")
    expected = {}
    for name in sorted(archives):
        if zipfile.is_zipfile(io.BytesIO(archives[name])):
            archive = zipfile.ZipFile(io.BytesIO(archives[name]))
            expected |= {
                entry: archive.read(entry)
                for entry in archive.namelist()
                if "/" not in entry
            }
    unpack_archives(
        warehouse, write_files(tmp_path / "downloads", archives), tmp_path / "landing"
    )
    assert (
        expected
        and {path.name: path.read_bytes() for path in (tmp_path / "landing").iterdir()}
        == expected
    )
