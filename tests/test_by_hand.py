"""Test audits and analytics on small synthetic inputs with hand-computed results, covering boundaries and ties."""

import datetime
import math

import pytest

from pricemill.queries import analytics, audits, cleaning, prices
from pricemill.schemas import PRICE_FIELDS
from tests.awkward_data import write_dataset
from tests.builders import make_bar, parse_date, make_log_entry, collect_tuples


def date_at_offset(offset):
    """Return the date `offset` days after Monday, 1 January 2024."""
    return parse_date("2024-01-01") + datetime.timedelta(offset)


def make_bars_from_closes(symbol, closes_by_offset):
    return [
        make_bar(symbol, date_at_offset(offset), close=close, high=close)
        for offset, close in closes_by_offset.items()
    ]


def make_announcements(*entries):
    return [
        {
            "source_file": "a.csv",
            "row_index": i,
            "symbol": symbol,
            "ex_date": f"{date_at_offset(offset):%d-%b-%Y}",
            "purpose": purpose,
        }
        for i, (symbol, offset, purpose) in enumerate(entries)
    ]


def make_raw_row(source_file, row_index, symbol, **fields):
    return {
        "source_file": source_file,
        "row_index": row_index,
        "symbol": symbol,
        "timestamp": "01-Jan-2024",
        **fields,
    }


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its sorted rows with doubles rounded."""

    def run_query(query, *columns, **tables):
        rows = collect_tuples(query(spark, write_dataset(tmp_path, **tables)), *columns)
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def test_bar_quality_audit(ask):
    valid_fields = dict.fromkeys(PRICE_FIELDS, 5.0) | {"tottrdqty": 0}
    overrides = [
        {},
        {"last": None, "open": 6.0},
        {"low": 0.0},
        {"high": 4.0},
        {"totaltrades": -1},
        {"prevclose": 5.01},
    ]
    bars = [
        make_bar("A", date_at_offset(9 * i), **valid_fields | override)
        for i, override in enumerate(overrides)
    ]
    assert ask(audits.bar_quality_audit, "trade_date", "issue", bars=bars) == [
        (date_at_offset(9), "MISSING_PRICE"),
        (date_at_offset(9), "OUTSIDE_RANGE"),
        (date_at_offset(18), "NON_POSITIVE_PRICE"),
        (date_at_offset(27), "HIGH_BELOW_LOW"),
        (date_at_offset(27), "OUTSIDE_RANGE"),
        (date_at_offset(36), "NEGATIVE_VOLUME"),
        (date_at_offset(45), "PREVCLOSE_MISMATCH"),
    ]


def test_trading_gaps(ask):
    bars = make_bars_from_closes(
        "ALL", dict.fromkeys([0, 1, 2, 5, 6, 7, 8], 1.0)
    ) + make_bars_from_closes("A", {1: 1.0, 6: None, 7: 1.0})
    assert ask(audits.trading_gaps, bars=bars) == [
        ("A", date_at_offset(2), date_at_offset(5), 2)
    ]


def test_session_coverage(ask):
    bars = [
        make_bar(f"S{i}", date_at_offset(offset))
        for offset, count in {0: 4, 1: 2, 5: 1, 7: 1, 8: 1}.items()
        for i in range(count)
    ]
    assert ask(audits.session_coverage, bars=bars) == [
        (date_at_offset(0), 4, 0, "OK"),
        (date_at_offset(1), 2, 4, "OK"),
        *((date_at_offset(offset), 0, 4, "MISSING") for offset in (2, 3, 4)),
        (date_at_offset(5), 1, 4, "THIN"),
        (date_at_offset(7), 1, 4, "THIN"),
        (date_at_offset(8), 1, 2, "OK"),
    ]


def test_universe_drift(ask):
    bars = make_bars_from_closes(
        "A", {0: None, 1: 1.0, 2: 1.0}
    ) + make_bars_from_closes("a", {0: 1.0})
    universe_bars = make_bars_from_closes(
        "A", {0: None, 1: None}
    ) + make_bars_from_closes("a", {0: 1.0})
    assert ask(
        audits.universe_drift,
        bars=bars,
        universe_raw=universe_bars,
        member_lists=[{"symbol": "A"}] * 2 + [{}],
    ) == [
        ("A", date_at_offset(1), "CHANGED", "high,close"),
        ("A", date_at_offset(2), "MISSING", None),
        ("a", date_at_offset(0), "EXTRA", None),
    ]


def test_unexplained_price_jumps(ask):
    bars = make_bars_from_closes(
        "EDGE", {0: 100.0, 1: 140.0, 2: 98.0}
    ) + make_bars_from_closes("A", {0: 100.0, 1: 0.0, 3: 34.0})
    action_log = [
        make_log_entry("A", date_at_offset(0), 0.1),
        make_log_entry("A", date_at_offset(3), 0.5),
    ]
    announcements = make_announcements(
        *(("A", offset, "Meeting") for offset in (0, 1, 3, 3, 4))
    )
    result = ask(
        audits.unexplained_price_jumps,
        universe_raw=bars,
        action_log=action_log,
        announcements=announcements,
    )
    assert result == [("A", date_at_offset(3), date_at_offset(0), 0.68, 1, 3)]


def test_adjustment_continuity(ask):
    bars = make_bars_from_closes("A", {0: 100.0, 1: 0.0, 2: 25.0, 4: 25.0, 6: 25.0})
    action_log = [
        make_log_entry("A", date_at_offset(offset), factor)
        for offset, factor in {0: 9, 1: 0.5, 2: 0.5, 3: 0.86, 5: 0.84, 7: 9}.items()
    ]
    assert [
        row[3:]
        for row in ask(
            audits.adjustment_continuity, universe_raw=bars, action_log=action_log
        )
    ] == [
        (None, date_at_offset(0), None, None, None),
        (date_at_offset(0), date_at_offset(2), 0.25, 0.25, False),
        (date_at_offset(0), date_at_offset(2), 0.25, 0.25, False),
        (date_at_offset(2), date_at_offset(4), 1.0, 0.86, False),
        (date_at_offset(4), date_at_offset(6), 1.0, 0.84, True),
        (date_at_offset(6), None, None, None, None),
    ]


def test_symbol_lineage(ask):
    listings = [
        ("OLD", 0, "X"),
        ("MID", 1, "X"),
        ("MID", 2, "Y"),
        ("NEW", 2, "Y"),
        ("P", 0, ""),
        ("Q", 0, ""),
    ]
    assert ask(
        audits.symbol_lineage,
        bars=[
            make_bar(symbol, date_at_offset(offset), isin=isin)
            for symbol, offset, isin in listings
        ],
    ) == [
        ("MID", date_at_offset(1), date_at_offset(2), "MID", 3),
        ("NEW", date_at_offset(2), date_at_offset(2), "MID", 3),
        ("OLD", date_at_offset(0), date_at_offset(0), "MID", 3),
        ("P", date_at_offset(0), date_at_offset(0), "P", 1),
        ("Q", date_at_offset(0), date_at_offset(0), "Q", 1),
    ]


def test_company_histories_keep_all_bars_with_placeholder_isin(ask):
    bars = [
        make_bar(symbol, date_at_offset(offset), isin="NA")
        for symbol, offset in [("A", 0), ("A", 1), ("B", 1), ("C", 1), ("C", 2)]
    ]
    columns = "symbol", "traded_as", "trade_date", "overlaps", "is_preferred"
    assert ask(audits.company_histories, *columns, bars=bars) == [
        ("C", "A", date_at_offset(0), False, True),
        ("C", "A", date_at_offset(1), True, False),
        ("C", "B", date_at_offset(1), True, False),
        ("C", "C", date_at_offset(1), True, True),
        ("C", "C", date_at_offset(2), False, True),
    ]


def test_revised_action_terms(ask):
    announcements = make_announcements(
        *(("A", 1, f"Bonus {ratio}") for ratio in ("9:1", "3:1", "1:1")),
        ("B", 1, "Bonus 9:1"),
    )
    result = ask(
        audits.revised_action_terms,
        announcements=announcements,
        action_log=[make_log_entry("A", date_at_offset(1), 0.5)],
    )
    assert result == [("A", date_at_offset(1), "Bonus", 0.5, 2, 0.25, "a.csv", 1)]


def test_approval_issues(ask):
    answers_by_symbol = {
        "A": ["n", "yes"],
        "B": [" Y", "n"],
        "C": ["N", "", None],
        "D": [None],
        "E": ["y", "no"],
        "TYPO": ["y"],
    }
    approvals = [
        {"symbol": s, "exec_date": date_at_offset(1), "answer": answer}
        for s in answers_by_symbol
        for answer in answers_by_symbol[s]
    ]
    announcements = make_announcements(
        *((symbol, 1, "Bonus 1:1") for symbol in "ABCDE")
    )
    assert ask(
        audits.approval_issues,
        "symbol",
        "issue",
        approvals=approvals,
        announcements=announcements,
    ) == [
        ("A", "UNCLEAR"),
        ("B", "CONFLICT"),
        ("D", "UNCLEAR"),
        ("E", "UNCLEAR"),
        ("TYPO", "NO_SUCH_ACTION"),
    ]


def test_adjusted_returns(ask):
    bars = make_bars_from_closes("A", {0: 100.0, 1: None, 2: 0.0, 3: 60.0})
    action_log = [make_log_entry("A", date_at_offset(3), 0.5)]
    result = ask(analytics.adjusted_returns, universe_raw=bars, action_log=action_log)
    assert result == [
        ("A", date_at_offset(0), 50.0, None, None),
        ("A", date_at_offset(3), 60.0, date_at_offset(0), 1.2),
    ]


def test_total_returns(ask):
    dividends = [
        (0, "Payout Rs 9"),
        (1, "Dividend - Rs 4"),
        (1, "Payout Re. 4.0"),
        (2, "Divdend Rs 6"),
        (9, "Payout Rs 9"),
    ]
    announcements = make_announcements(
        *(("A", offset, purpose) for offset, purpose in dividends)
    )
    bars = make_bars_from_closes("A", {0: 100.0, 2: 50.0, 3: 100.0})
    action_log = [make_log_entry("A", date_at_offset(2), 0.5)]
    assert ask(
        analytics.total_returns,
        universe_raw=bars,
        action_log=action_log,
        announcements=announcements,
    ) == [
        ("A", date_at_offset(0), 50.0, 0.0, None, 1.0),
        ("A", date_at_offset(2), 50.0, 5.0, 1.1, 1.1),
        ("A", date_at_offset(3), 100.0, 0.0, 2.0, 2.2),
    ]


def test_monthly_adjusted_bars(ask):
    bars = [
        make_bar("A", date_at_offset(0), high=8.0, low=-2.0, close=6.0, tottrdqty=1),
        make_bar("A", date_at_offset(1), open=4.0, high=3.0, close=5.0, tottrdqty=2),
        make_bar("A", date_at_offset(30), open=9.0),
        make_bar("A", date_at_offset(31)),
    ]
    assert ask(
        analytics.monthly_adjusted_bars,
        universe_raw=bars,
        action_log=[make_log_entry("A", date_at_offset(1), 0.5)],
    ) == [
        ("A", date_at_offset(0), 4.0, 4.0, -1.0, 5.0, 3, None, 3),
        ("A", date_at_offset(31), None, None, None, None, None, None, 1),
    ]


def test_high_low_breadth(ask):
    bars = (
        make_bars_from_closes("UP", {1: 1.0, 29: 2.0})
        + make_bars_from_closes("DOWN", {0: 100.0, 29: 95.0})
        + make_bars_from_closes("FLAT", {1: 1.0, 29: 1.0})
    )
    four_and_twelve_week_rows = ask(analytics.high_low_breadth, universe_raw=bars)[
        -4:-2
    ]
    assert four_and_twelve_week_rows == [
        (date_at_offset(29), 4, 3, 1, 0, 3),
        (date_at_offset(29), 12, 3, 1, 1, 2),
    ]


def test_near_high_forward_returns(ask):
    at_threshold = make_bar("EDGE", date_at_offset(0), high=100.0, close=95.0)
    bars = [
        at_threshold,
        *make_bars_from_closes("A", {0: 10.0, 28: 12.0, 29: 99.0}),
        *make_bars_from_closes("B", {0: 1.0, 1: 0.0, 2: None}),
    ]
    assert ask(
        analytics.near_high_forward_returns,
        universe_raw=bars + make_bars_from_closes("C", {1: 1.0, 2: 3.0}),
    ) == [
        (date_at_offset(0), False, 1, 0, None),
        (date_at_offset(0), True, 2, 1, 1.2),
        (date_at_offset(1), True, 1, 1, 3.0),
    ]


def test_momentum_ranks(ask):
    closes = {
        "A": {2: 1.0, 3: 9.0, 30: 2.0},
        "B": {0: 2.0, 30: 4.0},
        "C": {2: 1.0, 30: 1.0},
        "GONE": {0: 1.0, 29: 9.0},
    }
    assert ask(
        analytics.momentum_ranks,
        universe_raw=[
            row for s in closes for row in make_bars_from_closes(s, closes[s])
        ],
    ) == [
        ("A", date_at_offset(30), 4, date_at_offset(2), 2.0, 1),
        ("B", date_at_offset(30), 4, date_at_offset(0), 2.0, 1),
        ("C", date_at_offset(30), 4, date_at_offset(2), 1.0, 3),
    ]


def test_rolling_volatility(ask):
    annualized_volatility = math.log(2) * math.sqrt(252)
    assert ask(
        analytics.rolling_volatility,
        universe_raw=make_bars_from_closes("A", {0: 3.0, 1: 6.0, 84: 3.0, 85: 3.0}),
    ) == [
        ("A", date_at_offset(0), 3.0, 0, None),
        ("A", date_at_offset(1), 4.5, 1, None),
        (
            "A",
            date_at_offset(84),
            4.0,
            2,
            round(annualized_volatility * math.sqrt(2), 9),
        ),
        ("A", date_at_offset(85), 4.0, 3, round(annualized_volatility, 9)),
    ]


def test_max_drawdown(ask):
    bars = make_bars_from_closes(
        "A", dict(enumerate([8.0, 8.0, 4.0, 4.0, 0.0, 7.9, 8.0, 9.0]))
    ) + make_bars_from_closes("UP", {0: 1.0, 1: 2.0})
    result = ask(analytics.max_drawdown, universe_raw=bars)
    assert result == [
        ("A", date_at_offset(0), date_at_offset(2), 0.5, date_at_offset(6)),
        ("UP", date_at_offset(0), date_at_offset(0), 1.0, None),
    ]


def test_equal_weight_index(ask):
    bars = (
        make_bars_from_closes("A", {0: 1.0, 1: 2.0, 2: 1.0})
        + make_bars_from_closes("B", {0: 100.0, 2: 250.0})
        + make_bars_from_closes("NEW", {2: 5.0})
    )
    result = ask(analytics.equal_weight_index, universe_raw=bars)
    assert result == [
        (date_at_offset(0), 0, 1.0, 1000.0),
        (date_at_offset(1), 1, 2.0, 2000.0),
        (date_at_offset(2), 2, 1.5, 3000.0),
    ]


def test_market_betas(ask):
    # On the days that A triples, the index of A and FLAT doubles. SHORT is one return below the required minimum.
    bars = make_bars_from_closes(
        "A", {i: 3.0 ** (i // 2) for i in range(21)}
    ) + make_bars_from_closes("FLAT", dict.fromkeys(range(21), 1.0))
    assert ask(
        analytics.market_betas,
        universe_raw=bars
        + make_bars_from_closes("SHORT", dict.fromkeys(range(30, 50), 1.0)),
    ) == [
        ("A", 20, round(math.log(3) / math.log(2), 9), 1.0),
        ("FLAT", 20, 0.0, None),
    ]


def test_exponential_averages(ask):
    result = ask(
        analytics.exponential_averages,
        universe_raw=make_bars_from_closes("A", {0: 1.0, 1: None, 40: 352.0}),
    )
    assert result == [
        ("A", date_at_offset(0), 1.0, 1.0, 1.0),
        ("A", date_at_offset(40), 352.0, 55.0, 27.0),
    ]


def test_liquidity_leaders(ask):
    tied_bars = [
        make_bar(f"S{i:02d}", date_at_offset(0), tottrdval=1.0) for i in range(50)
    ]
    top_turnover_bars = [
        make_bar("Z", date_at_offset(i), tottrdval=value)
        for i, value in enumerate([1.0, 2.0, 0.0, -9.0, None])
    ]
    result = ask(
        analytics.liquidity_leaders,
        bars=tied_bars + top_turnover_bars,
        member_lists=[{"symbol": "Z"}] * 2,
    )
    assert len(result) == 50 and result[-2:] == [
        (date_at_offset(0), "S48", 50, 1.0, 1, False),
        (date_at_offset(0), "Z", 1, 3.0, 2, True),
    ]


def test_price_corrections(ask):
    incoming = [
        make_raw_row("a.csv", 0, " a", close="1,000", high="7"),
        make_raw_row("a.csv", 1, "NEW", close="1"),
    ]
    result = ask(
        cleaning.price_corrections,
        price_rows=incoming,
        bars=[make_bar("A", date_at_offset(0), close=1000.0, low=2.0)],
    )
    assert result == [
        ("A", date_at_offset(0), "high", None, 7.0),
        ("A", date_at_offset(0), "low", 2.0, None),
    ]


def test_duplicate_key_report(ask):
    rows = [
        make_raw_row("Z.csv", 0, "A", series="eq", close="1"),
        make_raw_row("a.csv", 5, "a", series="EQ", close="1.0"),
    ]
    rows += [
        make_raw_row("a.csv", 4, "A"),
        make_raw_row("a.csv", 6, "ALONE"),
        make_raw_row("a.csv", 7, None),
        make_raw_row("a.csv", 8, None),
    ]
    assert ask(cleaning.duplicate_key_report, price_rows=rows) == [
        ("A", date_at_offset(0), 3, 2, 1, 1, "a.csv", 4, None)
    ]


def test_preview_staging(ask):
    rows = [
        make_raw_row("a.csv", 5 + i, symbol)
        for i, symbol in enumerate([None, "LOSES", *"FEDCBA"])
    ]
    result = ask(
        cleaning.preview_staging,
        "row_index",
        "symbol",
        price_rows=[make_raw_row("b.csv", 0, "LOSES"), *rows],
    )
    assert result == list(zip(range(7, 12), "FEDCB"))


def test_action_timeline(ask):
    action_log = [
        make_log_entry("A", date_at_offset(0), -1.0),
        make_log_entry("A", date_at_offset(5), 0.5, "Rights"),
        make_log_entry("A", date_at_offset(5), 0.2),
    ]
    assert ask(
        prices.action_timeline,
        action_log=[*action_log, make_log_entry("a", date_at_offset(9), 0.0)],
    ) == [
        ("A", date_at_offset(0), "Bonus", -1.0, 1, None, -0.1),
        ("A", date_at_offset(5), "Bonus", 0.2, 2, date_at_offset(0), 0.1),
        ("A", date_at_offset(5), "Rights", 0.5, 3, date_at_offset(0), 0.1),
        ("a", date_at_offset(9), "Bonus", 0.0, 1, None, 0.0),
    ]


def test_prices_as_of(ask):
    cutoff = prices.RESTATEMENT_TIMESTAMP
    after_cutoff = cutoff + datetime.timedelta(microseconds=1)
    action_log = [
        make_log_entry("A", date_at_offset(2), 0.5, applied_timestamp=cutoff),
        make_log_entry("A", date_at_offset(3), 0.1, applied_timestamp=after_cutoff),
    ]
    bars = make_bars_from_closes("A", {0: 100.0, 1: None, 2: 100.0, 3: 100.0})
    assert ask(prices.prices_as_of, universe_raw=bars, action_log=action_log) == [
        ("A", date_at_offset(0), 50.0, 5.0, 1),
        ("A", date_at_offset(1), None, None, 1),
        ("A", date_at_offset(2), 100.0, 10.0, 1),
        ("A", date_at_offset(3), 100.0, 100.0, 0),
    ]
