"""Tests for warehouse tables: merges, partition-level rewrites, and write failures."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import raise_error

from pricemill.plans.export import export_bars_by_month
from pricemill.schemas import BARS_SCHEMA
from pricemill.sources.warehouse import Warehouse
from tests.builders import make_bar, parse_date, make_df, collect_tuples, write_files
from tests.interruptions import stop_while_writing

EXISTING_ROWS = [("A", 1.0), ("B", 2.0), ("OLD", 9.0)]


@pytest.fixture
def table(spark, warehouse):
    rows = [
        make_bar("A", "2024-02-01", close=1.0),
        make_bar("B", "2024-02-01", close=2.0),
        make_bar("OLD", "2024-01-31", close=9.0),
    ]
    warehouse.bars.append(make_df(spark, BARS_SCHEMA, rows))
    return warehouse.bars


@pytest.fixture
def incoming(spark):
    return make_df(
        spark,
        BARS_SCHEMA,
        [
            make_bar("B", "2024-02-01", close=None),
            make_bar("C", "2024-02-02", close=3.0),
        ],
    )


def collect_closes(df):
    return collect_tuples(df, "symbol", "close")


def test_new_table_is_empty_with_expected_schema(warehouse):
    assert warehouse.bars.read().schema == BARS_SCHEMA
    assert (
        warehouse.bars.read().isEmpty() and warehouse.bars.read_last_month().isEmpty()
    )


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(
    table, incoming
):
    snapshot_df = table.read()
    table.upsert(incoming)
    assert collect_closes(table.read()) == [
        ("A", 1.0),
        ("B", None),
        ("C", 3.0),
        ("OLD", 9.0),
    ]
    assert [uri.rpartition("=")[2] for uri in table.unused_folders()] == ["2024-02-01"]
    assert collect_closes(snapshot_df) == EXISTING_ROWS


def test_insert_missing_preserves_existing_rows(table, incoming):
    table.insert_missing(incoming)
    table.insert_missing(incoming)
    assert collect_closes(table.read()) == [
        ("A", 1.0),
        ("B", 2.0),
        ("C", 3.0),
        ("OLD", 9.0),
    ]


def test_appends_and_upserts_can_be_interleaved(spark, table, incoming):
    table.append(make_df(spark, BARS_SCHEMA, [make_bar("D", "2024-02-05", close=4.0)]))
    table.upsert(incoming)
    table.append(
        make_df(
            spark,
            BARS_SCHEMA,
            [
                make_bar("E", "2024-02-06", close=5.0),
                make_bar("F", "0987-06-05", close=6.0),
            ],
        )
    )
    expected = [
        ("A", 1.0),
        ("B", None),
        ("C", 3.0),
        ("D", 4.0),
        ("E", 5.0),
        ("F", 6.0),
        ("OLD", 9.0),
    ]
    assert collect_closes(table.read()) == expected
    assert sorted(table.manifest().parts) == ["0987-06-01", "2024-01-01", "2024-02-01"]
    assert collect_closes(table.read_last_month()) == expected[:5]
    table.compact()
    assert collect_closes(table.read()) == expected
    assert len(table.read().inputFiles()) == 3


def test_replace_drops_partitions_missing_from_input(table, incoming):
    table.replace(incoming)
    assert collect_closes(table.read()) == [("B", None), ("C", 3.0)]
    table.replace(incoming.limit(0))
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn(
                "close", raise_error("made-up failure").cast("double")
            )
        )
    assert collect_closes(table.read()) == EXISTING_ROWS


def test_interrupted_write_preserves_data_and_succeeds_on_retry(table, incoming):
    with stop_while_writing(table):
        table.upsert(incoming)
    assert collect_closes(table.read()) == EXISTING_ROWS
    table.upsert(incoming)
    assert collect_closes(table.read()) == [
        ("A", 1.0),
        ("B", None),
        ("C", 3.0),
        ("OLD", 9.0),
    ]


def test_merge_fails_on_concurrent_modification(table, incoming):
    def merge_with_concurrent_write(existing_df, incoming_df):
        table.insert_missing(incoming_df)
        return existing_df

    with pytest.raises(RuntimeError, match="another job"):
        table.merge(incoming, merge_with_concurrent_write)
    assert ("C", 3.0) in collect_closes(table.read())


def test_writes_do_not_modify_adopted_files(spark, table, incoming, tmp_path):
    table.read().write.parquet(str(tmp_path / "flat"))
    table.adopt(tmp_path / "flat")
    table.append(make_df(spark, BARS_SCHEMA, [make_bar("D", "2024-03-01", close=4.0)]))
    table.upsert(incoming)
    assert collect_closes(table.read()) == [
        ("A", 1.0),
        ("B", None),
        ("C", 3.0),
        ("D", 4.0),
        ("OLD", 9.0),
    ]
    assert sorted(table.manifest().parts) == ["2024-01-01", "2024-02-01", "2024-03-01"]
    assert collect_closes(spark.read.parquet(str(tmp_path / "flat"))) == EXISTING_ROWS


def test_export_is_idempotent(table, tmp_path):
    first_summary, second_summary = (
        collect_tuples(export_bars_by_month(table.read(), tmp_path / "export"))
        for _ in range(2)
    )
    assert first_summary == second_summary
    assert [(month, bar_count) for month, bar_count, *_ in first_summary] == [
        (parse_date("2024-01-01"), 1),
        (parse_date("2024-02-01"), 2),
    ]
    assert collect_tuples(
        table.spark.read.parquet(str(tmp_path / "export")), *BARS_SCHEMA.names
    ) == collect_tuples(table.read())


def test_export_is_append_only(spark, table, incoming, tmp_path):
    export_bars_by_month(table.read(), tmp_path / "export")
    table.insert_missing(incoming)
    export_bars_by_month(table.read(), tmp_path / "export")
    closes_after_insert = collect_closes(table.read())

    table.upsert(incoming)
    with pytest.raises(FileExistsError, match="have changed"):
        export_bars_by_month(table.read(), tmp_path / "export")
    assert (
        collect_closes(spark.read.parquet(str(tmp_path / "export")))
        == closes_after_insert
    )
    with pytest.raises(FileExistsError, match="something other"):
        export_bars_by_month(
            table.read(), write_files(tmp_path / "letters", {"a.txt": "x"})
        )


def test_date_filter_reads_only_matching_partition(table, tmp_path):
    # Corrupt the January partition so that any attempt to read it fails.
    for path in tmp_path.glob("warehouse/bars/data/*/trade_month=2024-01-01/*.parquet"):
        path.write_bytes(b"not Parquet")
    assert (
        collect_closes(table.read().filter("trade_date = DATE '2024-02-01'"))
        == EXISTING_ROWS[:2]
    )
    assert (
        collect_closes(
            table.read_between(parse_date("2024-02-20"), parse_date("2024-03-01"))
        )
        == EXISTING_ROWS[:2]
    )


@pytest.mark.parametrize("first_write", ["append", "compact"])
def test_first_write_partitions_adopted_rows_by_month(
    table, incoming, tmp_path, first_write
):
    table.read().write.parquet(str(tmp_path / "flat"))
    table.adopt(tmp_path / "flat")
    if first_write == "append":
        table.append(incoming.limit(0))
    else:
        table.compact()
    assert (
        sorted(table.manifest().parts) == ["2024-01-01", "2024-02-01"]
        and collect_closes(table.read()) == EXISTING_ROWS
    )


def test_reclaim_deletes_only_superseded_folders_written_by_same_run(
    spark, warehouse, table, incoming
):
    second_run_warehouse = Warehouse(spark, warehouse.root.uri)
    second_run_warehouse.bars.upsert(incoming)
    first_run_unused_folders = table.unused_folders()
    second_run_warehouse.bars.upsert(incoming)
    for _ in range(2):
        second_run_warehouse.reclaim()
        assert table.unused_folders() == first_run_unused_folders
    warehouse.reclaim()
    assert not table.unused_folders()
    assert collect_closes(table.read()) == [
        ("A", 1.0),
        ("B", None),
        ("C", 3.0),
        ("OLD", 9.0),
    ]


def test_price_and_announcement_rejects_can_be_written_concurrently(spark, warehouse):
    rejects_df = spark.sql(
        "SELECT 'a.csv' AS source_file, 0L AS row_index, 'BAD' AS error_reason"
    )
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                warehouse.write_rejects,
                [rejects_df] * 2,
                [warehouse.rejects, warehouse.announcement_rejects],
            )
        )
    assert warehouse.read_rejects().count() == 2
