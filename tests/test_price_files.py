"""Tests for reading and cleaning price files. All files are synthetic, and many are deliberately malformed."""

import json

import pytest

from pricemill.operators.cleaning import clean_bars
from pricemill.sources.folders import FileSet
from pricemill.sources.price_files import PriceFiles, is_price_file, scan_bars_csv
from tests.awkward_data import BYTE_ORDER_MARK
from tests.builders import (
    HEADER,
    parse_date,
    make_price_file,
    collect_tuples,
    write_files,
)


def test_columns_are_mapped_by_each_file_header(spark, tmp_path):
    files = {
        "a.csv": BYTE_ORDER_MARK
        + '\r\n Close ,note,"symbol",CLOSE\r\n \t\r\n"1,5",x, aa ,9\r\n2\r\n',
        "b.CSV": 'SYMBOL,CLOSE\n"B ""1""",\n,3',
        "c.csv.tmp": "SYMBOL\nC\n",
    }
    raw_df = scan_bars_csv(spark, write_files(tmp_path, files)).rows()
    assert collect_tuples(
        raw_df, "source_file", "row_index", "symbol", "close", "isin"
    ) == [
        ("a.csv", 0, " aa ", "1,5", None),
        ("a.csv", 1, None, "2", None),
        ("b.CSV", 0, 'B "1"', None, None),
        ("b.CSV", 1, None, "3", None),
    ]


def test_file_names_with_special_characters_are_read(spark, tmp_path):
    file_names = [
        "_first.csv",
        ".dot.csv",
        "a b+%20.csv",
        "[x]{y,z}*?.csv",
        "12:30.csv",
        "é.csv",
    ]
    input_dir = write_files(
        tmp_path / "in box", dict.fromkeys(file_names, "SYMBOL\nA\n")
    )
    write_files(input_dir / "folder.csv", {"nested.csv": "SYMBOL\nB\n"})
    assert collect_tuples(scan_bars_csv(spark, input_dir).rows(), "source_file") == [
        (name,) for name in sorted(file_names)
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 10_000])
def test_parsing_is_independent_of_block_boundaries(spark, tmp_path, block_bytes):
    symbols = [f"É{'x' * (i % 11)}{i}" for i in range(30)]
    csv_text = "\n\n \nSYMBOL,CLOSE\r\n" + "".join(
        f"{symbol},1\r\n" + "\n" * (i % 3) for i, symbol in enumerate(symbols)
    )
    write_files(
        tmp_path,
        {"good.csv": BYTE_ORDER_MARK + csv_text, "late_fault.csv": csv_text + "A,1,2"},
    )
    files = PriceFiles(FileSet.matching(spark, tmp_path, is_price_file()), block_bytes)
    expected = [(i, symbol, "1") for i, symbol in enumerate(symbols)]
    assert collect_tuples(files.rows(), "row_index", "symbol", "close") == expected
    assert collect_tuples(files.quarantine_files(), "source_file", "cause") == [
        ("late_fault.csv", "TOO_MANY_FIELDS")
    ]


def test_unreadable_files_are_quarantined_in_full(spark, tmp_path):
    contents = {
        "blank.csv": BYTE_ORDER_MARK + " \n\t\r\n",
        "both.csv": 'SYMBOL\nA,B\n"C\n',
        "good.csv": make_price_file(("A", "45470", 1)),
        "header.csv": HEADER,
        "latin.csv": b"SYMBOL\nA\n\xe9\n",
        "zero.csv": "",
    }
    files = scan_bars_csv(spark, write_files(tmp_path, contents))
    quarantined = files.quarantine_files().collect()
    assert {row.source_file: row.cause for row in quarantined} == {
        "blank.csv": "EMPTY",
        "both.csv": "OPEN_QUOTE",
        "latin.csv": "NOT_UTF8",
        "zero.csv": "EMPTY",
    }
    assert all(
        row.row_index == -1 and row.error_reason.startswith("CSV_READ_ERROR: ")
        for row in quarantined
    )
    assert collect_tuples(files.rows(), "source_file") == [("good.csv",)]


def test_header_audit_reports_missing_and_extra_columns(spark, tmp_path):
    contents = {
        "a.csv": HEADER.lower()
        .replace("isin", " zeta ,,Alpha,ZETA")
        .replace("open,", ""),
        "b.csv": '"SYMBOL',
    }
    assert collect_tuples(
        scan_bars_csv(spark, write_files(tmp_path, contents)).audit_headers()
    ) == [
        ("a.csv", "OPEN,ISIN", "ALPHA,ZETA"),
        ("b.csv", HEADER, ""),
    ]


def test_scan_accepts_empty_directory_and_raises_on_missing_directory(spark, tmp_path):
    assert scan_bars_csv(spark, tmp_path).rows().isEmpty()
    with pytest.raises(FileNotFoundError):
        scan_bars_csv(spark, tmp_path / "absent")


def test_clean_bars_normalizes_deduplicates_and_rejects_rows(spark, tmp_path):
    lines = [
        HEADER,
        ' aaa ,eq,"1,000.50",1010,990,1005,1004,1000,"1,200",1206000,23-JUN-2021,30,zz1',
        "AAA,BL,1,1,1,1,1,1,1,1,23-Jun-21,1,ZZ1",
        "BBB,NA,-,21,19,20,20,20,1 000,20000,,5,ZZ2",
        ",EQ,1,1,1,1,1,1,1,1,23-JUN-2021,1,ZZ3",
        "CCC,,5,6,4,5,5,5,10,50,45470,2,ZZ4",
        "DDD,EQ,5,6,4,5,5,5,10,50,not a date,2,ZZ5",
    ]
    raw_df = scan_bars_csv(
        spark, write_files(tmp_path, {"20210623_prices.csv": "\n".join(lines)})
    ).rows()
    valid_df, rejects_df = clean_bars(raw_df)
    assert collect_tuples(
        valid_df,
        "symbol",
        "series",
        "open",
        "tottrdqty",
        "isin",
        "timestamp",
        "trade_date",
    ) == [
        ("AAA", "EQ", 1000.5, 1200, "ZZ1", "23-JUN-2021", parse_date("2021-06-23")),
        ("BBB", "NA", None, 1000, "ZZ2", "23-JUN-2021", parse_date("2021-06-23")),
        ("CCC", None, 5.0, 10, "ZZ4", "45470", parse_date("2024-06-27")),
    ]
    missing_key_row, invalid_date_row = rejects_df.orderBy("row_index").collect()
    assert (missing_key_row.row_index, missing_key_row.error_reason) == (
        3,
        "MISSING_PK",
    )
    assert (
        invalid_date_row.row_index,
        invalid_date_row.error_reason,
        invalid_date_row.raw_timestamp,
    ) == (5, "INVALID_DATE", "not a date")
    assert (
        json.loads(missing_key_row.raw_row_json).items()
        >= {"SYMBOL": None, "OPEN": 1.0, "ISIN": "ZZ3"}.items()
    )
