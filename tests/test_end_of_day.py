"""End-to-end tests of the end-of-day pipeline on synthetic input files, through the Python API and the CLI."""

import pytest

from pricemill.cli import main
from pricemill.operators import joins
from pricemill.plans.end_of_day import end_of_day_run
from pricemill.plans.indicators import refresh_changed_indicators, update_indicators
from pricemill.plans.universe import build_universe, rebuild_universe
from pricemill.schemas import ACTION_LOG_SCHEMA, APPROVALS_SCHEMA, BARS_SCHEMA
from pricemill.sources.tables import Table
from pricemill.sources.warehouse import Warehouse
from tests.builders import (
    make_announcement_file,
    make_archive,
    make_bar,
    parse_date,
    make_df,
    make_log_entry,
    make_price_file,
    collect_tuples,
    write_files,
)
from tests.interruptions import snapshot_tables, stop_while_writing
from tests.test_scaling import get_query_plan

TABLES_IN_WRITE_ORDER = (
    "rejects",
    "unpacked_files",
    "archive_ledger",
    "bars",
    "watermarks",
    "file_ledger",
    "members",
    "universe_raw",
    "action_log",
    "universe",
)


def write_input_files(base_dir):
    second_day_csv = make_price_file(
        ("AAA", "3-Jan-24", 96), ("BBB", "3-Jan-24", 5), ("", "3-Jan-24", 1)
    )
    rights_issue_csv = make_announcement_file(
        ("AAA", "Rights 1:1 @ Rs 80", "03-Jan-2024")
    )
    return {
        "downloads": write_files(
            base_dir / "downloads",
            {"a.zip": make_archive(("b.csv", second_day_csv)), "cut.zip": b"PK"},
        ),
        "landing": write_files(
            base_dir / "landing",
            {"a.csv": make_price_file(("AAA", "2-Jan-24", 100)), "b.csv": "stale"},
        ),
        "announcements": write_files(
            base_dir / "announcements", {"a.csv": rights_issue_csv}
        ),
    }


def run(warehouse, input_dirs):
    approvals_df = make_df(
        warehouse.spark,
        APPROVALS_SCHEMA,
        [{"symbol": "AAA", "exec_date": parse_date("2024-01-03"), "answer": "y"}],
    )
    end_of_day_run(
        warehouse,
        **input_dirs,
        approvals=approvals_df,
        members=["AAA", "AAA", "UNLISTED"],
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("uninterrupted")
    warehouse = Warehouse(spark, base_dir / "warehouse")
    run(warehouse, write_input_files(base_dir))
    return warehouse


def test_highs_and_lows_use_adjusted_prices(finished):
    assert collect_tuples(
        finished.universe.read(), "symbol", "close", "week_high_52", "week_low_52"
    ) == [
        ("AAA", 90.0, 90.0, 90.0),
        ("AAA", 96.0, 96.0, 90.0),
    ]
    assert collect_tuples(finished.rejects.read(), "source_file", "row_index") == [
        ("b.csv", 2),
        ("cut.zip", -1),
    ]


def test_run_interrupted_at_every_write_matches_uninterrupted_run(
    finished, warehouse, tmp_path
):
    input_dirs = write_input_files(tmp_path)
    for name in TABLES_IN_WRITE_ORDER:
        with stop_while_writing(warehouse.tables[name]):
            run(warehouse, input_dirs)
    for _ in range(2):
        run(warehouse, input_dirs)
        assert snapshot_tables(warehouse, *TABLES_IN_WRITE_ORDER) == snapshot_tables(
            finished, *TABLES_IN_WRITE_ORDER
        )


def test_run_rewrites_only_changed_month_partitions(spark, warehouse, tmp_path):
    warehouse.bars.append(
        make_df(
            spark, BARS_SCHEMA, [make_bar("AAA", "2023-12-01", close=50.0, high=200.0)]
        )
    )
    input_dirs = write_input_files(tmp_path)
    run(warehouse, input_dirs)
    paths_before = set(tmp_path.glob("warehouse/**"))
    partitions_before = warehouse.universe.manifest().parts
    run(warehouse, input_dirs)
    assert set(tmp_path.glob("warehouse/**")) == paths_before

    write_files(
        input_dirs["landing"], {"c.csv": make_price_file(("AAA", "4-Jan-24", 97))}
    )
    for name in "universe_raw", "universe":
        with stop_while_writing(warehouse.tables[name]):
            run(warehouse, input_dirs)
    run(warehouse, input_dirs)
    partitions_after = warehouse.universe.manifest().parts
    incremental_snapshot = snapshot_tables(warehouse, "universe")
    assert [
        month
        for month in partitions_after
        if partitions_after[month] != partitions_before[month]
    ] == ["2024-01-01"]
    update_indicators(warehouse)
    assert (
        snapshot_tables(warehouse, "universe") == incremental_snapshot
        and len(incremental_snapshot["universe"]) == 4
    )


def test_refresh_picks_up_new_members_new_actions_and_revised_log(spark, warehouse):
    def refresh_and_collect_prices(*members):
        build_universe(warehouse, members)
        refresh_changed_indicators(warehouse)
        return [
            row[2:]
            for row in collect_tuples(
                warehouse.universe.read(),
                "symbol",
                "trade_date",
                "close",
                "week_high_52",
            )
        ]

    dates = ("2020-01-02", "2024-01-02")
    warehouse.bars.append(
        make_df(
            spark,
            BARS_SCHEMA,
            (make_bar(s, d, close=100.0, high=100.0) for s in "AB" for d in dates),
        )
    )
    assert refresh_and_collect_prices("A") == [(100, 100)] * 2
    warehouse.bars.append(
        make_df(
            spark, BARS_SCHEMA, [make_bar("A", "2024-06-03", close=50.0, high=50.0)]
        )
    )
    assert refresh_and_collect_prices() == [(100, 100), (100, 100), (50, 100)]
    warehouse.action_log.append(
        make_df(spark, ACTION_LOG_SCHEMA, [make_log_entry("A", "2024-02-01", 0.5)])
    )
    assert refresh_and_collect_prices("B") == [(50, 50)] * 3 + [(100, 100)] * 2
    warehouse.action_log.replace(
        make_df(spark, ACTION_LOG_SCHEMA, [make_log_entry("B", "2024-02-01", 0.1)])
    )
    assert refresh_and_collect_prices() == [
        (100, 100),
        (100, 100),
        (50, 100),
        (10, 10),
        (10, 10),
    ]


def test_action_on_long_history_is_written_without_shuffle_join(
    spark, warehouse, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    dates = [
        *(f"2020-01-{day:02}" for day in range(1, 31)),
        "2020-03-02",
        "2020-05-04",
        "2024-01-02",
    ]
    prices = {date: None if date == "2020-03-02" else 100.0 for date in dates}
    bars = (
        make_bar(symbol, date, close=price)
        for symbol in "AB"
        for date, price in prices.items()
    )
    warehouse.bars.append(make_df(spark, BARS_SCHEMA, bars))
    build_universe(warehouse, ["A", "B"])
    update_indicators(warehouse)
    partitions_before = warehouse.universe.manifest().parts
    query_plans = []
    original_write = Table._write

    warehouse.action_log.append(
        make_df(spark, ACTION_LOG_SCHEMA, [make_log_entry("A", "2020-06-01", 0.5)])
    )
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: query_plans.append(get_query_plan(df))
        or original_write(table, df),
    )
    assert (
        collect_tuples(refresh_changed_indicators(warehouse), "symbol", "change_type")
        == [("A", "UPDATED")] * 31
    )
    assert (
        len(query_plans) == 1
        and "BroadcastHashJoin" in query_plans[0]
        and "SortMergeJoin" not in query_plans[0]
    )

    partitions_after = warehouse.universe.manifest().parts
    incremental_snapshot = snapshot_tables(warehouse, "universe")
    assert sorted(
        month
        for month in partitions_after
        if partitions_after[month] != partitions_before[month]
    ) == ["2020-01-01", "2020-05-01"]
    update_indicators(warehouse)
    assert snapshot_tables(warehouse, "universe") == incremental_snapshot


def test_corrections_propagate_to_universe_only_on_rebuild(spark, warehouse):
    warehouse.bars.upsert(
        make_df(
            spark,
            BARS_SCHEMA,
            [make_bar("AAA", "2024-01-02", close=1.0), make_bar("aaa", "2024-01-02")],
        )
    )
    build_universe(warehouse, ["AAA"])
    corrected = make_bar("AAA", "2024-01-02", close=2.0)
    backfilled = make_bar("AAA", "2023-05-02", close=3.0)
    warehouse.bars.upsert(make_df(spark, BARS_SCHEMA, [corrected, backfilled]))
    build_universe(warehouse)
    assert collect_tuples(warehouse.universe_raw.read(), "close") == [(1.0,), (3.0,)]
    rebuild_universe(warehouse)
    assert collect_tuples(warehouse.universe.read(), "close") == [(2.0,), (3.0,)]


def test_command_line(spark, finished, tmp_path, capsys):
    def run_cli(*args):
        main(["--root", str(tmp_path / "warehouse"), *map(str, args)])
        return capsys.readouterr().out

    approvals_dir = write_files(
        tmp_path / "answers", {"a.csv": "symbol,exec_date,answer\nAAA,2024-01-03,y\n"}
    )
    input_dirs = write_input_files(tmp_path)
    run_cli("add-members", "AAA", "UNLISTED")
    run_cli("end-of-day", *input_dirs.values(), "--approvals", approvals_dir)
    cli_warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert snapshot_tables(cli_warehouse, *TABLES_IN_WRITE_ORDER) == snapshot_tables(
        finished, *TABLES_IN_WRITE_ORDER
    )

    assert "ALREADY_APPLIED" in run_cli("plan-actions", input_dirs["announcements"])
    assert "Rights" in run_cli(
        "sql", "SELECT action_type FROM action_log JOIN members USING (symbol)"
    )
    run_cli("--output", tmp_path / "screen", "near-high")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "screen"))) == [
        ("AAA", 96.0, 96.0, 100.0)
    ]

    write_files(
        input_dirs["landing"], {"c.csv": make_price_file(("AAA", "4-Jan-24", 97))}
    )
    run_cli(
        "--reclaim",
        "watch-prices",
        input_dirs["landing"],
        "--checkpoint",
        tmp_path / "progress",
    )
    assert "|2024-01-04|2024-01-05|2 " in run_cli(
        "fetch-range", "--today", "2024-01-05"
    )
