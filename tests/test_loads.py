"""Tests for incremental ingestion, bulk loads, and ledger and watermark tracking, using synthetic files."""

import logging

import pytest

from pricemill.operators.progress import summarize_ledger_files, get_next_fetch_range
from pricemill.plans.bulk_load import bulk_load, preview_bulk_load
from pricemill.plans.ingest import ingest_history, replay_rejects
from pricemill.schemas import FILE_LEDGER_SCHEMA, WATERMARKS_SCHEMA
from tests.builders import (
    HEADER,
    parse_date,
    make_df,
    make_price_file,
    collect_tuples,
    write_files,
)
from tests.interruptions import stop_while_writing


@pytest.fixture
def landing(tmp_path):
    files = {
        "20240102_a.csv": make_price_file(
            ("AAA", "", 1),
            ("BBB", "2-Jan-24", 2),
            ("BBB", "2-Jan-24", 3),
            ("", "bad", 4),
        ),
        "20240102_a_rev.CSV": make_price_file(("AAA", "2-Jan-24", 5)),
        "empty.csv": "",
        "header.csv": HEADER.removesuffix(",ISIN"),
    }
    return write_files(tmp_path / "landing", files)


def test_each_file_is_loaded_once(spark, warehouse, landing):
    write_files(landing, {"listed.csv": make_price_file(("LISTED", "2-Jan-24", 9))})
    warehouse.file_ledger.append(
        make_df(
            spark,
            FILE_LEDGER_SCHEMA,
            [{"source_file": " listed.csv "}, {"source_file": ""}],
        )
    )
    initial_ledger = warehouse.file_ledger.read()

    ingest_history(warehouse, landing)

    assert collect_tuples(warehouse.bars.read(), "symbol", "close") == [
        ("AAA", 5.0),
        ("BBB", 2.0),
    ]
    assert collect_tuples(warehouse.watermarks.read()) == [(parse_date("2024-01-02"),)]
    assert collect_tuples(
        summarize_ledger_files(
            warehouse.file_ledger.read(), initial_ledger, warehouse.rejects.read()
        )
    ) == [
        ("20240102_a.csv", True, 1),
        ("20240102_a_rev.CSV", True, 0),
        ("empty.csv", True, 1),
        ("header.csv", True, 0),
        ("listed.csv", False, 0),
    ]
    manifests = [table.manifest() for table in warehouse.tables.values()]
    assert ingest_history(warehouse, landing).isEmpty()
    assert [table.manifest() for table in warehouse.tables.values()] == manifests


def test_new_files_are_upserted_but_modified_files_require_overwrite(
    spark, warehouse, landing
):
    warehouse.file_ledger.append(
        make_df(spark, FILE_LEDGER_SCHEMA, [{"source_file": "gone.csv"}])
    )
    ingest_history(warehouse, landing)
    modified_csv = make_price_file(("CCC", "3-Jan-24", 7), ("DDD", "bad", 8))
    write_files(
        landing,
        {
            "0_late.csv": make_price_file(("BBB", "2-Jan-24", 6)),
            "20240102_a_rev.CSV": modified_csv,
        },
    )

    ingest_history(warehouse, landing)
    assert collect_tuples(warehouse.bars.read(), "symbol", "close") == [
        ("AAA", 5.0),
        ("BBB", 6.0),
    ]

    ingest_history(warehouse, landing, overwrite=True)
    assert collect_tuples(warehouse.bars.read(), "symbol", "close") == [
        ("AAA", 1.0),
        ("BBB", 2.0),
        ("CCC", 7.0),
    ]
    assert collect_tuples(warehouse.file_ledger.read(), "source_file") == sorted(
        (path.name,) for path in landing.iterdir()
    )
    assert collect_tuples(warehouse.watermarks.read()) == [
        (parse_date("2024-01-02"),),
        (parse_date("2024-01-03"),),
    ]
    assert warehouse.rejects.read().count() == 3


def test_file_name_with_leading_space_is_loaded_once(warehouse, tmp_path):
    files = {
        " a.csv": make_price_file(("AAA", "2-Jan-24", 1), ("", "", 1)),
        "b.csv": make_price_file(("AAA", "2-Jan-24", 2)),
    }
    landing = write_files(tmp_path / "landing", files)
    empty_ledger = warehouse.file_ledger.read()
    for _ in range(3):
        ingest_history(warehouse, landing)
        assert collect_tuples(warehouse.bars.read(), "close") == [(2.0,)]
    assert collect_tuples(warehouse.file_ledger.read(), "source_file") == [
        (" a.csv",),
        ("b.csv",),
    ]
    summary_df = summarize_ledger_files(
        warehouse.file_ledger.read(), empty_ledger, warehouse.rejects.read()
    )
    assert collect_tuples(summary_df) == [("a.csv", True, 1), ("b.csv", True, 0)]

    ingest_history(
        warehouse,
        write_files(landing, {"a.csv": make_price_file(("AAA", "2-Jan-24", 3))}),
    )
    assert collect_tuples(warehouse.bars.read(), "close") == [(3.0,)]


def test_replay_inserts_missing_bars_once_after_interruption(warehouse, tmp_path):
    files = {
        "20240103_a.csv": make_price_file(
            ("AAA", "2-Jan-24", 1),
            ("", "2-Jan-24", 2),
            ("", "bad", 3),
            ("AAA", "bad", 4),
        ),
        "undated.csv": make_price_file(("AAA", "bad", 5)),
    }
    ingest_history(warehouse, write_files(tmp_path / "landing", files))
    with stop_while_writing(warehouse.bars):
        replay_rejects(warehouse)
    assert collect_tuples(
        replay_rejects(warehouse), "close", "symbol", "trade_date", "status"
    ) == [
        (2.0, "AAA", parse_date("2024-01-02"), "ALREADY_STORED"),
        (3.0, "AAA", parse_date("2024-01-03"), "INSERTED"),
        (4.0, "AAA", parse_date("2024-01-03"), "DUPLICATE"),
        (5.0, "AAA", None, "UNREPAIRED"),
    ]
    assert collect_tuples(warehouse.bars.read(), "close") == [(1.0,), (3.0,)]


def test_loads_raise_on_missing_input(warehouse, tmp_path):
    for job in ingest_history, bulk_load:
        with pytest.raises(FileNotFoundError, match="no such folder"):
            job(warehouse, tmp_path / "absent")
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        bulk_load(warehouse, write_files(tmp_path / "other", {"a.CSV": HEADER}))


def test_bulk_load_does_not_deduplicate_or_repair_rows(
    spark, warehouse, landing, caplog
):
    with caplog.at_level(logging.INFO, "pricemill"):
        summary = collect_tuples(bulk_load(warehouse, landing))
    assert summary == [
        (None, "TOTAL", 2, 3),
        ("20240102_a.csv", "READ", 2, 2),
        ("empty.csv", "UNREADABLE", 0, 1),
        ("header.csv", "NO_ROWS", 0, 0),
    ]
    assert collect_tuples(preview_bulk_load(spark, landing)) == summary
    assert collect_tuples(warehouse.bars_history.read(), "symbol", "close_price") == [
        ("BBB", 2.0),
        ("BBB", 3.0),
    ]
    assert collect_tuples(
        warehouse.rejects.read().filter("row_index >= 0"), "row_index", "error_reason"
    ) == [
        (0, "INVALID_DATE"),
        (3, "MISSING_SYMBOL|INVALID_DATE"),
    ]
    assert "header.csv lacks the columns ISIN" in caplog.text
    assert "inserted 2 rows and rejected 3" in caplog.text


def test_bulk_load_records_failed_inserts_as_rejects(warehouse, landing, tmp_path):
    write_files(
        tmp_path / "warehouse",
        {"bars_history": "a file where the table's folder should be"},
    )
    assert collect_tuples(bulk_load(warehouse, landing))[0] == (None, "TOTAL", 0, 5)
    assert (
        warehouse.rejects.read()
        .filter("startswith(error_reason, 'DB_INSERT_ERROR: ')")
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("watermarks", "start", "expected"),
    [
        (["2024-01-01", "2024-01-08"], "2020-01-01", [("2024-01-08", 3)]),
        (["2024-01-10"], None, [("2024-01-10", 1)]),
        (["2024-01-11"], None, []),
        ([], "2024-01-09", [("2024-01-09", 2)]),
        ([], None, []),
    ],
)
def test_get_next_fetch_range(spark, watermarks, start, expected):
    watermarks_df = make_df(
        spark,
        WATERMARKS_SCHEMA,
        ({"last_crawled_date": parse_date(date)} for date in watermarks),
    )
    range_df = get_next_fetch_range(
        watermarks_df, parse_date("2024-01-10"), start and parse_date(start)
    )
    assert [
        (str(row.from_date), row.day_count) for row in range_df.collect()
    ] == expected
