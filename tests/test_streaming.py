"""Tests for streaming jobs: late and duplicate input, restarts, and batch replay after a crash."""

import os

import pytest
from pyspark.sql.functions import col

from pricemill.plans.corporate_actions import apply_corporate_actions
from pricemill.plans.ingest import ingest_history
from pricemill.plans.universe import load_member_list
from pricemill.queries import cleaning, jobs
from pricemill.schemas import (
    APPROVALS_SCHEMA,
    BARS_SCHEMA,
    PRICE_ROWS_SCHEMA,
    UNIVERSE_RAW_SCHEMA,
)
from pricemill.sources.datasets import read_table
from pricemill.sources.folders import Folder
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.corporate_actions import stream_corporate_actions
from pricemill.streaming.extremes_board import (
    read_extremes_board,
    stream_latest_extremes,
)
from pricemill.streaming.feeds import StreamConfig, watch_files, read_parquet_stream
from pricemill.streaming.ingest import (
    stream_clean_bars,
    stream_ingest,
    stream_load_monitor,
)
from pricemill.streaming.universe import stream_universe
from pricemill.streaming.weekly_bars import read_weekly_bars, stream_weekly_bars
from tests.builders import (
    make_announcement_file,
    make_bar,
    parse_date,
    make_df,
    make_price_file,
    collect_tuples,
    write_files,
)
from tests.comparison import assert_matches_sql
from tests.interruptions import snapshot_tables, stop_while_writing


@pytest.fixture
def schedule(tmp_path):
    return StreamConfig(tmp_path / "progress")


@pytest.fixture
def feed(spark, warehouse, schedule, tmp_path):
    """Return a function that appends input rows and runs a stream from its checkpoint until it has caught up."""

    def append_and_run(stream_fn, df):
        df.write.parquet(str(tmp_path / "inbox"), mode="append")
        stream_fn(
            warehouse,
            read_parquet_stream(spark, tmp_path / "inbox", df.schema),
            schedule,
        )

    return append_and_run


def test_streaming_ingest_matches_batch_ingest(spark, warehouse, schedule, tmp_path):
    initial_files = {
        "a 1%.csv": make_price_file(("AAA", "2-Jan-24", 1), ("", "", 1)),
        "b.csv": "",
    }
    landing_dir = write_files(tmp_path / "in box", initial_files)
    stream_ingest(warehouse, landing_dir, schedule)

    late_files = {
        "c.CSV": make_price_file(("AAA", "2-Jan-24", 2), ("AAA", "2-Jan-95", 3)),
        "_d.csv": make_price_file(("B", "1", 4)),
    }
    write_files(
        landing_dir, {**late_files, "e.txt": make_price_file(("NOTE", "2-Jan-24", 5))}
    )
    with stop_while_writing(warehouse.file_ledger):
        stream_ingest(warehouse, landing_dir, schedule)
    stream_ingest(warehouse, landing_dir, schedule)

    write_files(landing_dir, {"_alone.csv": make_price_file(("C", "1", 6))})
    stream_ingest(warehouse, landing_dir, schedule)

    batch_warehouse = Warehouse(spark, tmp_path / "batch")
    ingest_history(batch_warehouse, landing_dir)
    table_names = ("bars", "rejects", "file_ledger", "watermarks")
    assert snapshot_tables(warehouse, *table_names) == snapshot_tables(
        batch_warehouse, *table_names
    )
    assert collect_tuples(warehouse.bars.read(), "close") == [
        (2.0,),
        (3.0,),
        (4.0,),
        (6.0,),
    ]


@pytest.mark.parametrize(
    "names",
    [["a*.csv", "a.csv", "ab.csv"], ["x[1].csv"], ["y.csv", "y[1].csv", "{a,b}.csv"]],
)
def test_files_with_glob_characters_are_listed_once(spark, schedule, tmp_path, names):
    folder = Folder.at(
        spark, write_files(tmp_path / "inbox", dict.fromkeys(names, "x"))
    )
    listed_files = []
    watch_files(
        spark,
        folder,
        lambda files_df: listed_files.extend(
            row.source_file for row in files_df.collect()
        ),
        schedule,
    )
    assert sorted(listed_files) == names


def test_large_batch_uses_fewer_tasks_than_files(spark, schedule, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    files = {f"{i}.csv": "x" for i in range(100 + parallelism)}
    folder = Folder.at(spark, write_files(tmp_path / "inbox", files))
    batch_sizes = []
    original_conf = spark.conf.getAll
    query = watch_files(
        spark, folder, lambda files_df: batch_sizes.append(files_df.count()), schedule
    )

    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = filter(
        None,
        (
            tracker.getStageInfo(stage_id)
            for job in job_infos
            for stage_id in job.stageIds
        ),
    )
    assert max(stage.numTasks for stage in stages) < len(files)
    assert batch_sizes == [len(files)] and spark.conf.getAll == original_conf


@pytest.mark.parametrize("max_files", [1, 2, None])
def test_prices_are_independent_of_mtimes_hidden_file_names_and_batch_size(
    warehouse, schedule, tmp_path, max_files
):
    closes_by_file = {
        "A.csv": ("X", 1),
        "B.csv": ("X", 2),
        "_c.csv": ("X", 3),
        "c.csv": ("Y", 3),
        "d.csv": ("Y", 4),
    }
    files = {
        name: make_price_file((symbol, "2-Jan-24", close))
        for name, (symbol, close) in closes_by_file.items()
    }
    landing_dir = write_files(tmp_path / "landing", files)
    for name, mtime in zip(files, (1, 2, 3, 3, 1)):
        os.utime(landing_dir / name, (mtime, mtime))
    with stop_while_writing(warehouse.file_ledger):
        stream_ingest(warehouse, landing_dir, schedule, max_files)
    stream_ingest(warehouse, landing_dir, schedule, max_files)
    assert collect_tuples(warehouse.bars.read(), "symbol", "close") == [
        ("X", 3.0),
        ("Y", 4.0),
    ]


@pytest.mark.parametrize("max_files", [1, 2, None])
def test_first_announcement_by_file_name_sets_adjustment_factor(
    spark, warehouse, schedule, tmp_path, max_files
):
    warehouse.universe_raw.append(
        make_df(spark, UNIVERSE_RAW_SCHEMA, [make_bar("A", "2024-01-01", close=100.0)])
    )
    approvals_df = make_df(
        spark,
        APPROVALS_SCHEMA,
        [{"symbol": "A", "exec_date": parse_date("2024-01-02"), "answer": "y"}],
    )
    announcements = {"A.csv": "Meeting", "B.csv": "Bonus 1:1", "_c.csv": "Bonus 9:1"}
    files = {
        name: make_announcement_file(("A", text, "02-Jan-2024"))
        for name, text in announcements.items()
    }
    landing_dir = write_files(tmp_path / "inbox", files)
    with stop_while_writing(warehouse.action_log):
        stream_corporate_actions(
            warehouse, landing_dir, approvals_df, schedule, max_files
        )
    stream_corporate_actions(warehouse, landing_dir, approvals_df, schedule, max_files)
    assert collect_tuples(warehouse.action_log.read(), "adjustment_factor") == [(0.5,)]
    assert collect_tuples(warehouse.universe.read(), "close") == [(50.0,)]


def test_running_stream_processes_files_in_arrival_order(warehouse, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"z.csv": make_price_file(("AAA", "2-Jan-24", 1))}
    )
    query = stream_ingest(
        warehouse,
        landing_dir,
        StreamConfig(tmp_path / "progress", every="1 second"),
        max_files=1,
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"a.csv": make_price_file(("AAA", "2-Jan-24", 2))})
        # Backdate and hard-link the file so it appears atomically with an old modification time.
        os.utime(tmp_path / "a.csv", (1e9, 1e9))
        os.link(tmp_path / "a.csv", landing_dir / "a.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(warehouse.bars.read(), "close") == [(2.0,)]


def test_clean_bars_are_independent_of_arrival_order_and_duplicates(
    spark, warehouse, feed, awkward_data
):
    prices_df = read_table(spark, awkward_data, "price_rows")
    feed(stream_clean_bars, prices_df.filter(col("row_index") % 2 == 1))
    with stop_while_writing(warehouse.sourced_bars):
        feed(stream_clean_bars, prices_df.union(prices_df))
    feed(stream_clean_bars, prices_df.filter(col("row_index") % 3 == 1))
    assert_matches_sql(
        warehouse.sourced_bars.read(), cleaning.BARS_WITH_SOURCE_SQL, awkward_data
    )
    assert_matches_sql(
        warehouse.rejects.read().drop("execution_timestamp"),
        jobs.REJECTED_ROWS_SQL,
        awkward_data,
    )


def test_load_monitor_counts_are_correct_after_batch_replay(spark, warehouse, feed):
    def make_prices_df(source_file, *dates):
        return make_df(
            spark,
            PRICE_ROWS_SCHEMA,
            (
                {"source_file": source_file, "symbol": "A", "timestamp": date}
                for date in dates
            ),
        )

    feed(
        stream_load_monitor, make_prices_df("20240110_a.csv", "10-Jan-24", None, "bad")
    )
    assert collect_tuples(warehouse.load_monitor.read()) == [
        ("20240110_a.csv", 3, 1, 1, 0, None)
    ]
    with stop_while_writing(warehouse.load_monitor):
        feed(
            stream_load_monitor,
            make_prices_df("20240110_a.csv", "9-Jan-24", "1-Jan-24", "11-Jan-24"),
        )
    feed(stream_load_monitor, make_prices_df("undated.csv", "1-Jan-24", None))
    assert collect_tuples(warehouse.load_monitor.read()) == [
        ("20240110_a.csv", 6, 1, 1, 2, 9),
        ("undated.csv", 2, 1, 0, 0, None),
    ]


def test_universe_stream_inserts_only_missing_member_bars(spark, warehouse, feed):
    load_member_list(warehouse, ["AAA"])
    warehouse.universe_raw.append(
        make_df(spark, UNIVERSE_RAW_SCHEMA, [make_bar("AAA", "2024-01-02", close=1.0)])
    )
    late_bar = make_bar("AAA", "1995-01-02", close=3.0)
    incoming_df = make_df(
        spark,
        BARS_SCHEMA,
        [
            make_bar("AAA", "2024-01-02", close=2.0),
            late_bar,
            late_bar,
            make_bar("B", "2024-01-02"),
        ],
    )
    for _ in range(2):
        feed(stream_universe, incoming_df)
        assert collect_tuples(warehouse.universe_raw.read(), "symbol", "close") == [
            ("AAA", 1.0),
            ("AAA", 3.0),
        ]


def test_extremes_board_uses_trailing_year_per_symbol(spark, warehouse, feed):
    def feed_and_read_board(*bars):
        feed(stream_latest_extremes, make_df(spark, BARS_SCHEMA, bars))
        return {
            row.symbol: tuple(row)[1:]
            for row in read_extremes_board(warehouse).collect()
        }

    jan_1 = parse_date("2023-01-01")
    jan_2 = parse_date("2023-01-02")
    dec_31 = parse_date("2023-12-31")
    expected_blank_row = (jan_1, None, None, None, None, None, False)
    assert feed_and_read_board(make_bar("BLANK", jan_1)) == {
        "BLANK": expected_blank_row
    }
    feed_and_read_board(make_bar("AAA", dec_31, high=10.0, close=9.9))
    with stop_while_writing(warehouse.extremes_board):
        feed_and_read_board(
            make_bar("AAA", jan_1, high=20.0, close=1.0),
            make_bar("AAA", "2022-12-31", high=99.0),
        )
    assert feed_and_read_board(make_bar("AAA", jan_2, high=10.0))["AAA"] == (
        dec_31,
        9.9,
        20.0,
        jan_1,
        10.0,
        jan_2,
        False,
    )
    assert feed_and_read_board(make_bar("AAA", "2024-01-01", close=9.6)) == {
        "AAA": (parse_date("2024-01-01"), 9.6, 10.0, jan_2, 10.0, jan_2, True),
        "BLANK": expected_blank_row,
    }


def test_weekly_bars_include_late_data_and_ignore_duplicates(spark, warehouse, feed):
    wednesday_bar = make_bar(
        "AAA", "2024-01-31", open=3.0, high=5.0, low=2.0, close=4.0, tottrdqty=2**62
    )
    sunday_bar = make_bar("AAA", "2024-02-04", open=7.0, high=9.0, tottrdqty=2**62)
    feed(
        stream_weekly_bars,
        make_df(spark, BARS_SCHEMA, [wednesday_bar, sunday_bar, sunday_bar]),
    )
    assert collect_tuples(read_weekly_bars(warehouse)) == [
        ("AAA", parse_date("2024-01-29"), 3.0, 9.0, 2.0, 4.0, None, 2)
    ]

    monday_bar = make_bar(
        "AAA", "2024-01-29", open=1.0, low=-1.0, close=8.0, tottrdqty=-1
    )
    feed(
        stream_weekly_bars,
        make_df(
            spark,
            BARS_SCHEMA,
            [monday_bar, wednesday_bar, make_bar("AAA", "2024-02-05")],
        ),
    )
    assert collect_tuples(read_weekly_bars(warehouse)) == [
        ("AAA", parse_date("2024-01-29"), 1.0, 9.0, -1.0, 4.0, 2**63 - 1, 3),
        ("AAA", parse_date("2024-02-05"), None, None, None, None, None, 1),
    ]


def test_adjusted_prices_match_action_log_after_crash_recovery(
    spark, warehouse, schedule, tmp_path
):
    bars_df = make_df(
        spark,
        UNIVERSE_RAW_SCHEMA,
        (make_bar(symbol, "2024-01-01", close=100.0, high=100.0) for symbol in "ABC"),
    )
    approvals_df = make_df(
        spark,
        APPROVALS_SCHEMA,
        (
            {"symbol": s, "exec_date": parse_date("2024-01-02"), "answer": "y"}
            for s in "AB"
        ),
    )
    batch_warehouse = Warehouse(spark, tmp_path / "batch")
    for target_warehouse in warehouse, batch_warehouse:
        target_warehouse.universe_raw.append(bars_df)

    landing_dir = write_files(
        tmp_path / "inbox",
        {"a.csv": make_announcement_file(("A", "Bonus 1:1", "02-Jan-2024"))},
    )
    stream_corporate_actions(warehouse, landing_dir, approvals_df, schedule)
    revised_csv = make_announcement_file(
        ("A", "Bonus 9:1", "02-Jan-2024"), ("B", "Bonus 3:1", "02-Jan-2024")
    )
    write_files(landing_dir, {"b.csv": revised_csv + "cut,off"})
    with stop_while_writing(warehouse.universe):
        stream_corporate_actions(warehouse, landing_dir, approvals_df, schedule)
    stream_corporate_actions(warehouse, landing_dir, approvals_df, schedule)

    assert collect_tuples(warehouse.universe.read(), "symbol", "close") == [
        ("A", 50.0),
        ("B", 25.0),
        ("C", 100.0),
    ]

    manifest_after_recovery = warehouse.universe.manifest()
    write_files(landing_dir, {"c.csv": revised_csv})
    stream_corporate_actions(warehouse, landing_dir, approvals_df, schedule)
    assert warehouse.universe.manifest() == manifest_after_recovery

    apply_corporate_actions(batch_warehouse, landing_dir, approvals_df)
    table_names = ("action_log", "universe", "announcement_rejects")
    assert snapshot_tables(warehouse, *table_names) == snapshot_tables(
        batch_warehouse, *table_names
    )
