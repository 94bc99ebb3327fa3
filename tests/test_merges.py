"""Tests for shuffles in bar table merges, and that large and small merges give the same results. All bars are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name

from pricemill.operators import joins
from pricemill.plans.ingest import ingest_history, replay_rejects
from pricemill.plans.universe import build_universe
from pricemill.schemas import BARS_SCHEMA
from pricemill.session import PARTITION_SIZE_KEY
from tests.builders import (
    make_bar,
    parse_date,
    make_df,
    make_price_file,
    collect_tuples,
    write_files,
)
from tests.interruptions import stop_while_writing
from tests.test_scaling import get_query_plan


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture(params=["few keys", "many keys"])
def either_size(request):
    if request.param == "many keys":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_large_upsert_shuffles_and_sorts_once(
    spark, warehouse, no_broadcasts, written_plans
):
    warehouse.bars.append(
        make_df(
            spark,
            BARS_SCHEMA,
            [
                make_bar("A", "2024-01-02", close=1.0),
                make_bar("B", "2024-01-02", close=2.0),
            ],
        )
    )
    warehouse.bars.upsert(
        make_df(
            spark,
            BARS_SCHEMA,
            [
                make_bar("B", "2024-01-02", close=3.0),
                make_bar("C", "2024-02-01", close=4.0),
            ],
        )
    )
    assert collect_tuples(warehouse.bars.read(), "symbol", "close") == [
        ("A", 1.0),
        ("B", 3.0),
        ("C", 4.0),
    ]
    assert (written_plans[-1].count("Exchange"), written_plans[-1].count("Sort ")) == (
        1,
        1,
    )


def test_upsert_preserves_null_keys_and_unmatched_duplicates(
    spark, warehouse, either_size, tmp_path
):
    first_date = parse_date("2024-01-02")
    later_date = parse_date("2024-03-01")
    existing_rows = [
        *[
            make_bar("KEPT", first_date, close=1.0),
            make_bar("REPLACED", first_date, close=2.0),
        ]
        * 2,
        make_bar("REPLACED", later_date, close=3.0),
        make_bar(None, first_date, close=4.0),
        {"symbol": "UNDATED", "close": 5.0},
    ]
    make_df(spark, BARS_SCHEMA, existing_rows).write.parquet(str(tmp_path / "flat"))
    warehouse.bars.adopt(tmp_path / "flat")
    initial_manifest = warehouse.bars.manifest()
    warehouse.bars.upsert(make_df(spark, BARS_SCHEMA, []))
    assert warehouse.bars.manifest() == initial_manifest

    incoming_rows = [
        make_bar("REPLACED", first_date),
        make_bar(None, first_date, close=6.0),
        *[make_bar("TWICE", first_date, close=7.0)] * 2,
    ]
    warehouse.bars.upsert(make_df(spark, BARS_SCHEMA, incoming_rows))
    assert collect_tuples(warehouse.bars.read(), "symbol", "trade_date", "close") == [
        (None, first_date, 4.0),
        (None, first_date, 6.0),
        *[("KEPT", first_date, 1.0)] * 2,
        ("REPLACED", first_date, None),
        ("REPLACED", later_date, 3.0),
        *[("TWICE", first_date, 7.0)] * 2,
        ("UNDATED", None, 5.0),
    ]


def test_large_upsert_splits_skewed_date_across_tasks_and_limits_file_count(
    spark, warehouse, no_broadcasts, configure, written_plans
):
    skewed_rows = [make_bar(f"S{i}", "2024-06-03") for i in range(3000)]
    sparse_rows = [
        make_bar(f"S{i}", f"2023-{month:02d}-01")
        for i in range(50)
        for month in range(1, 13)
    ]
    warehouse.bars.append(make_df(spark, BARS_SCHEMA, skewed_rows[:1000]))
    configure(PARTITION_SIZE_KEY, "64k")
    warehouse.bars.upsert(make_df(spark, BARS_SCHEMA, skewed_rows + sparse_rows))
    files_df = warehouse.bars.read().select(input_file_name().alias("file"))
    rows_per_file = [count for _, count in files_df.groupBy("file").count().collect()]
    assert (
        sum(rows_per_file) == 3600
        and max(rows_per_file) < 1000
        and len(rows_per_file) < 2 * 13
    )
    assert (written_plans[-1].count("Exchange"), written_plans[-1].count("Sort ")) == (
        1,
        1,
    )


def test_restarted_load_does_not_rewrite_merged_bars(warehouse, tmp_path):
    files = {
        "a.csv": make_price_file(
            ("AAA", "2-Jan-24", 1), ("AAA", "1-Feb-24", 2), ("", "bad", 3)
        )
    }
    landing = write_files(tmp_path / "landing", files)
    with stop_while_writing(warehouse.file_ledger):
        ingest_history(warehouse, landing)
    merged_manifest = warehouse.bars.manifest()
    assert collect_tuples(ingest_history(warehouse, landing), "close") == [
        (1.0,),
        (2.0,),
    ]
    assert warehouse.bars.manifest() == merged_manifest
    assert collect_tuples(warehouse.file_ledger.read(), "source_file") == [("a.csv",)]


def test_only_unchanged_month_partitions_are_skipped(spark, warehouse, either_size):
    common_rows = [
        make_bar("SAME", "2024-01-02", close=1.0),
        make_bar("SAME", "2024-02-01", close=1.0),
        make_bar(None, "2024-04-01"),
        make_bar("TWICE", "2024-05-01"),
        make_bar("SAME", "2024-12-02", close=float("nan")),
    ]
    existing_rows = [
        make_bar("MOVED", "0987-06-05", open=1.0),
        make_bar("NUDGED", "2024-02-01", close=0.3),
        make_bar("TWICE", "2024-05-01"),
    ]
    incoming_rows = [
        make_bar("MOVED", "0987-06-05", high=1.0),
        make_bar("NUDGED", "2024-02-01", close=0.1 + 0.2),
    ]
    warehouse.bars.append(
        make_df(
            spark,
            BARS_SCHEMA,
            [*common_rows, *existing_rows, make_bar("OTHER", "2024-01-02")],
        )
    )
    changed_months_df = warehouse.bars.without_unchanged_months(
        make_df(
            spark,
            BARS_SCHEMA,
            [*common_rows, *incoming_rows, make_bar("NEW", "2024-06-03")],
        )
    )
    assert collect_tuples(changed_months_df, "symbol") == [
        (None,),
        ("MOVED",),
        ("NEW",),
        ("NUDGED",),
        ("SAME",),
        ("TWICE",),
    ]
    assert warehouse.bars.without_unchanged_months(
        make_df(spark, BARS_SCHEMA, [])
    ).isEmpty()


def test_replay_does_not_rescan_bars_when_writing(warehouse, tmp_path, written_plans):
    files = {
        "20240103_a.csv": make_price_file(
            ("AAA", "2-Jan-24", 1), ("AAA", "bad", 2), ("AAA", "bad", 2)
        ),
        "undated.csv": make_price_file(("", "", 3)),
    }
    ingest_history(warehouse, write_files(tmp_path / "landing", files))
    written_plans.clear()
    assert collect_tuples(replay_rejects(warehouse), "status") == [
        ("DUPLICATE",),
        ("INSERTED",),
        ("UNREPAIRED",),
    ]
    assert collect_tuples(warehouse.bars.read(), "close") == [(1.0,), (2.0,)]
    assert written_plans and not any("FileScan" in plan for plan in written_plans)


def test_interrupted_replay_rows_are_deduplicated_with_later_rejects(
    warehouse, tmp_path
):
    first_batch = {
        "20240103_b.csv": make_price_file(
            ("AAA", "bad", 1), ("BBB", "bad", 2), ("CCC", "bad", 3)
        )
    }
    second_batch = {
        "20240103_a.csv": make_price_file(("AAA", "bad", 4)),
        "20240103_c.csv": make_price_file(("BBB", "bad", 5)),
    }
    ingest_history(warehouse, write_files(tmp_path / "landing", first_batch))
    with stop_while_writing(warehouse.bars):
        replay_rejects(warehouse)
    ingest_history(warehouse, write_files(tmp_path / "landing", second_batch))
    replay_rejects(warehouse)
    assert collect_tuples(warehouse.bars.read(), "symbol", "close") == [
        ("AAA", 1.0),
        ("BBB", 5.0),
        ("CCC", 3.0),
    ]


def test_append_if_unchanged_raises_on_stale_manifest(spark, warehouse):
    stale_manifest = warehouse.bars.manifest()
    bars_df = make_df(spark, BARS_SCHEMA, [make_bar("A", "2024-01-02")])
    warehouse.bars.append(bars_df)
    with pytest.raises(RuntimeError, match="another job"):
        warehouse.bars.append_if_unchanged(bars_df, stale_manifest)
    assert warehouse.bars.read().count() == 1


def test_large_universe_backfill_shuffles_only_member_bars(
    spark, warehouse, no_broadcasts, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    bars = [
        make_bar(symbol, f"2024-01-{day:02d}", close=1.0)
        for symbol in ("MEMBER", "OTHER", None)
        for day in range(1, 31)
    ]
    warehouse.bars.append(make_df(spark, BARS_SCHEMA, [*bars, bars[1]]))
    warehouse.universe_raw.append(
        make_df(spark, BARS_SCHEMA, [make_bar("MEMBER", "2024-01-01", close=2.0)])
    )
    build_universe(warehouse, ["MEMBER", "MEMBER", None])
    assert collect_tuples(warehouse.universe_raw.read(), "symbol", "close") == [
        *[("MEMBER", 1.0)] * 30,
        ("MEMBER", 2.0),
    ]
    assert (
        "BroadcastHashJoin"
        in written_plans[-1].partition("Exchange hashpartitioning(symbol")[2]
    )
