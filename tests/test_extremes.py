"""Test rolling highs and lows and the jobs that maintain them."""

import pytest

from pricemill.operators.extremes import add_rolling_extremes
from pricemill.operators.screens import get_latest_snapshot
from pricemill.plans import indicators
from pricemill.plans.universe import build_universe
from pricemill.queries import analytics, jobs, prices
from pricemill.queries.sql_text import override_tables
from pricemill.schemas import (
    UNIVERSE_SCHEMA,
    UNIVERSE_RAW_SCHEMA,
    get_indicator_columns,
)
from pricemill.sources.datasets import read_table
from tests.builders import make_bar, parse_date, make_df, collect_tuples
from tests.comparison import assert_matches_sql


def test_four_week_rolling_extremes(spark):
    prices_by_day = {
        "01-01": (10, 9),
        "01-15": (12, 5),
        "01-29": (11, 10),
        "01-30": (12, 11),
        "01-31": (None, None),
    }
    prices_by_day |= {"04-01": (8, 7), "06-01": (None, 6)}
    rows = (
        make_bar("AAA", f"2024-{month_day}", high=high, low=low)
        for month_day, (high, low) in prices_by_day.items()
    )
    bars_df = make_df(spark, UNIVERSE_RAW_SCHEMA, rows)

    def make_date(month_day):
        return parse_date(f"2024-{month_day}")

    assert collect_tuples(
        add_rolling_extremes(bars_df, 4), "trade_date", *get_indicator_columns(4)
    ) == [
        (make_date("01-01"), 10, make_date("01-01"), 10, make_date("01-01")),
        (make_date("01-15"), 12, make_date("01-15"), 10, make_date("01-01")),
        (make_date("01-29"), 12, make_date("01-15"), 10, make_date("01-01")),
        (make_date("01-30"), 12, make_date("01-15"), 11, make_date("01-29")),
        (make_date("01-31"), 12, make_date("01-15"), 11, make_date("01-29")),
        (make_date("04-01"), 8, make_date("04-01"), 8, make_date("04-01")),
        (make_date("06-01"), None, None, None, None),
    ]
    lows_from_low_col = collect_tuples(
        add_rolling_extremes(bars_df, 4, low_col="low"), "trade_date", "week_low_4"
    )
    assert [low for _, low in lows_from_low_col] == [9, 5, 5, 5, 5, 7, 6]


def test_rejects_unsupported_window_length(warehouse):
    for job in indicators.refresh_extremes, indicators.fill_missing_extremes:
        with pytest.raises(ValueError, match="weeks"):
            job(warehouse, 13)


@pytest.mark.parametrize("batch_rows", [1, 37])
def test_state_is_preserved_across_arrow_batches(
    spark, configure, awkward_data, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert_matches_sql(
        prices.rolling_extremes(spark, awkward_data),
        prices.MARKET_EXTREMES_SQL,
        awkward_data,
    )
    ema_df = analytics.exponential_averages(spark, awkward_data)
    assert_matches_sql(ema_df, analytics.EXPONENTIAL_AVERAGES_SQL, awkward_data)


def test_fill_skips_complete_rows_and_refresh_overwrites_them(spark, warehouse):
    stale_indicators = {
        "week_high_4": 1.0,
        "week_high_4_date": parse_date("2020-01-01"),
        "week_low_4": 1.0,
        "week_high_52": 77.0,
    }
    rows = [
        make_bar(
            "AAA",
            "2024-01-31",
            high=5.0,
            **stale_indicators,
            week_low_4_date=parse_date("2020-01-01"),
        ),
        make_bar("AAA", "2024-02-01", high=6.0, **stale_indicators),
    ]
    warehouse.universe.append(make_df(spark, UNIVERSE_SCHEMA, rows))

    def read_stored_extremes():
        return collect_tuples(
            warehouse.universe.read(),
            "high",
            "week_high_4",
            "week_low_4",
            "week_high_52",
        )

    for _ in range(2):
        indicators.fill_missing_extremes(warehouse, 4)
        assert read_stored_extremes() == [(5, 1, 1, 77), (6, 6, 5, 77)]
    indicators.refresh_extremes(warehouse, 4)
    assert read_stored_extremes() == [(5, 5, 5, 77), (6, 6, 5, 77)]


def test_incremental_refresh_matches_full_recompute(spark, warehouse, awkward_data):
    warehouse.import_tables(awkward_data, "bars", "universe_raw", "action_log")
    indicators.update_indicators(warehouse)
    snapshot_df = get_latest_snapshot(warehouse.universe.read_last_month())
    assert_matches_sql(snapshot_df, prices.LATEST_SNAPSHOT_SQL, awkward_data)

    build_universe(warehouse, read_table(spark, awkward_data, "member_lists"))
    assert not indicators.refresh_changed_indicators(warehouse).isEmpty()
    assert indicators.refresh_changed_indicators(warehouse).isEmpty()
    full_recompute_sql = override_tables(
        prices.ADJUSTED_UNIVERSE_SQL, universe_raw=jobs.EXTENDED_UNIVERSE_SQL
    )
    assert_matches_sql(warehouse.universe.read(), full_recompute_sql, awkward_data)
