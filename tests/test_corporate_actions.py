"""Test corporate actions from announcement parsing through price adjustment. All announcements are synthetic."""

import datetime

import pytest

from pricemill.operators.adjustment import adjust_prices, get_prices_as_of
from pricemill.operators.announcements import (
    clean_announcements,
    combine_actions,
    explode_rights_legs,
)
from pricemill.plans.corporate_actions import (
    apply_corporate_actions,
    log_actions,
    log_announced_actions,
    plan_corporate_actions,
)
from pricemill.schemas import (
    ACTION_LOG_SCHEMA,
    ANNOUNCEMENTS_SCHEMA,
    APPROVALS_SCHEMA,
    UNIVERSE_RAW_SCHEMA,
)
from pricemill.sources.announcement_files import scan_announcements
from tests.builders import (
    make_announcement_file,
    make_bar,
    parse_date,
    make_df,
    make_log_entry,
    collect_tuples,
    write_files,
)

# Expected action type and adjustment factor, given a prior close of 200.
EXPECTED_ACTIONS = {
    "FACE VALUE SPLIT FROM RS.10 TO RS.2": ("Face Split", 1 / 5),
    "BONUS 1:2": ("Bonus", 2 / 3),
    "RIGHTS 1:5 @PREMIUM RS.100": ("Rights", 11 / 12),
    "RIGHTS-EQ 1:5 @ RS 300": ("Rights", 13 / 12),
    "RIGHTS ISSUE 1:5 @ RS 100 AND 1:10 @ RS 150": ("Blended Rights", 47 / 52),
    "RIGHTS 1:5 @ RS 100 AND 1:10 @ RS 150": ("Rights", 11 / 12),
    "BONUS 1:1/FACE VALUE SPLIT FROM RS 2 TO RE 1": ("Face Split & Bonus", 1 / 4),
    "BONUS DEBENTURES 1:1": ("Bonus", 1 / 2),
    "DIVIDEND RS 5/FACE VALUE SPLIT FROM RS 10 TO RS 2": ("Face Split", 2 / 5),
    "BONUS 1:1/RIGHTS 1:5 AT PAR": ("Bonus", 1 / 2),
}
EXPECTED_SKIP_REASONS = {
    "RIGHTS ISSUE 1:5 @ RS.100": "UNPARSED",
    "BONUS ISSUE 1:1": "UNPARSED",
    "RIGHTS ISSUE 1:0 @ RS 100": "NO_EFFECT",
    "FACE VALUE SPLIT FROM RS 10 TO RS 10": "NO_EFFECT",
    "BONUS 1:1/RIGHTS 1:5 @ RS 0": "BAD_FACTOR",
    "BONUS 1:0": "BAD_FACTOR",
    f"BONUS 1:{'9' * 400}": "BAD_FACTOR",
}


def make_cleaned_announcements(spark, purposes):
    rows = (
        {
            "source_file": "a.csv",
            "row_index": i,
            "symbol": "AAA",
            "purpose": purpose,
            "ex_date": "03-Jan-2024",
        }
        for i, purpose in enumerate(purposes)
    )
    return clean_announcements(make_df(spark, ANNOUNCEMENTS_SCHEMA, rows))


@pytest.fixture(scope="module")
def assessed(spark):
    bars_df = make_df(
        spark,
        UNIVERSE_RAW_SCHEMA,
        [
            make_bar("AAA", "2024-01-02", close=200.0),
            make_bar("AAA", "2024-01-03", close=1.0),
        ],
    )
    rows = combine_actions(
        make_cleaned_announcements(
            spark, [*EXPECTED_ACTIONS, *EXPECTED_SKIP_REASONS, "YEARLY MEETING"]
        ),
        bars_df,
    ).collect()
    return {row.purpose: row for row in rows}


@pytest.mark.parametrize("purpose", EXPECTED_ACTIONS)
def test_adjustment_factors(assessed, purpose):
    action_type, factor = EXPECTED_ACTIONS[purpose]
    row = assessed[purpose]
    assert (row.action_type, row.adjustment_factor, row.skip_reason) == (
        action_type,
        pytest.approx(factor),
        None,
    )


def test_non_adjusting_announcements_have_skip_reasons(assessed):
    assert {
        purpose: row.skip_reason
        for purpose, row in assessed.items()
        if purpose not in EXPECTED_ACTIONS
    } == EXPECTED_SKIP_REASONS


def test_details_and_warnings(assessed):
    assert (
        assessed["BONUS 1:1/FACE VALUE SPLIT FROM RS 2 TO RE 1"].action_details
        == "Face Split: 2.0:1.0, Bonus: 1:1"
    )
    assert assessed["RIGHTS ISSUE 1:5 @ RS 100 AND 1:10 @ RS 150"].action_details == (
        "Blended Rights: 1:5 at 100.0, 1:10 at 150.0 (based on close price 200.0)"
    )
    assert assessed["RIGHTS 1:5 @ RS 100 AND 1:10 @ RS 150"].warnings == [
        "EXTRA_AMOUNT",
        "LEGS_IGNORED",
    ]
    assert assessed["BONUS 1:1/RIGHTS 1:5 AT PAR"].warnings == ["PARTLY_PARSED"]


def test_parses_rights_leg_after_many_partial_matches(spark):
    purpose = (
        "Rights Offer "
        + "1:2 @ par, " * 2000
        + f"{'9' * 1500}:{'9' * 1500}"
        + "\n3:4 @ Rs 5"
    )
    assert collect_tuples(
        explode_rights_legs(make_cleaned_announcements(spark, [purpose])),
        "new_shares",
        "old_shares",
        "offer_price",
    ) == [(3, 4, 5)]


def test_factors_compound_and_apply_only_before_ex_date(spark):
    bars = [
        make_bar("AAA", "2024-01-01", close=1000.0, prevclose=990.0, tottrdqty=5),
        make_bar("AAA", "2024-01-02", close=200.0, prevclose=1000.0, tottrdqty=6),
        make_bar("AAA", "2024-01-03", close=100.0, prevclose=200.0, tottrdqty=7),
        make_bar("BBB", "2024-01-01", close=3.0, tottrdqty=8),
    ]
    action_log = [
        make_log_entry("AAA", "2024-01-02", 0.2, "Face Split"),
        make_log_entry("AAA", "2024-01-03", 0.5),
    ]
    adjusted_df = adjust_prices(
        make_df(spark, UNIVERSE_RAW_SCHEMA, bars),
        make_df(spark, ACTION_LOG_SCHEMA, action_log),
    )
    expected = [(5, 100, 99), (6, 100, 500), (7, 100, 200), (8, 3, None)]
    assert collect_tuples(adjusted_df, "tottrdqty", "close", "prevclose") == expected


def test_prices_as_of_rejects_naive_timestamp(warehouse):
    with pytest.raises(ValueError, match="time zone"):
        get_prices_as_of(
            warehouse.universe_raw.read(),
            warehouse.action_log.read(),
            datetime.datetime(2024, 1, 1),
        )


def test_malformed_line_does_not_affect_other_lines(spark, tmp_path):
    lines = [
        '"unclosed header',
        'A,x,x,"Bonus 1:1, Soon",x, d ',
        'B,x,x,"Bonus,x,d',
        "C,x,x,p,x",
        ",x,x,,x,",
    ]
    write_files(
        tmp_path, {"a.csv": "\r\n".join(lines), "b.CSV": "\n".join(lines), "c.csv": ""}
    )
    assert collect_tuples(
        scan_announcements(spark, tmp_path),
        "row_index",
        "symbol",
        "purpose",
        "ex_date",
        "is_bad",
    ) == [
        (0, "A", "Bonus 1:1, Soon", " d ", False),
        (1, None, None, None, True),
        (2, None, None, None, True),
        (3, None, None, None, False),
    ]


def test_each_approved_action_is_applied_once(spark, warehouse, tmp_path):
    bars = [
        make_bar("AAA", "2024-01-01", close=100.0, high=100.0),
        make_bar("AAA", "2024-01-04", close=55.0, high=55.0),
    ]
    warehouse.universe_raw.append(make_df(spark, UNIVERSE_RAW_SCHEMA, bars))
    announcements_csv = make_announcement_file(
        ("aaa", "Bonus 1:1", "02-Jan-2024"),
        ("AAA", "Bonus 3:1", "02-Jan-2024"),
        ("AAA", "Bonus 1:1", "01-Jan-2024"),
        ("AAA", "Bonus 1:4", "03-Jan-2024"),
        ("AAA", "Bonus 1:0", "04-Jan-2024"),
    )
    announcements_dir = write_files(
        tmp_path / "announcements", {"a.csv": announcements_csv + "cut,off"}
    )
    answers_by_date = {"2024-01-01": "y", "2024-01-02": " Y ", "2024-01-03": "yes"}
    approval_rows = (
        {"symbol": "AAA", "exec_date": parse_date(date), "answer": answer}
        for date, answer in answers_by_date.items()
    )
    approvals_df = make_df(spark, APPROVALS_SCHEMA, approval_rows)

    plan_df = plan_corporate_actions(warehouse, announcements_dir, approvals_df)
    assert collect_tuples(plan_df, "row_index", "status") == [
        (0, "APPLY"),
        (1, "REPEAT"),
        (2, "NO_HISTORY"),
        (3, "NOT_APPROVED"),
    ]
    assert warehouse.action_log.read().isEmpty()

    apply_corporate_actions(warehouse, announcements_dir, approvals_df)
    (entry,) = warehouse.action_log.read().collect()
    log_actions(warehouse, plan_df)
    second_plan_df = apply_corporate_actions(warehouse, announcements_dir, approvals_df)

    assert (
        entry.log_id
        and entry.applied_timestamp
        and warehouse.action_log.read().collect() == [entry]
    )
    assert collect_tuples(second_plan_df, "row_index", "status")[:2] == [
        (0, "ALREADY_APPLIED"),
        (1, "ALREADY_APPLIED"),
    ]
    assert collect_tuples(warehouse.universe.read(), "close", "week_high_4") == [
        (50.0, 50.0),
        (55.0, 55.0),
    ]
    assert collect_tuples(warehouse.universe_raw.read(), "close") == [(55.0,), (100.0,)]
    assert collect_tuples(warehouse.read_rejects(), "row_index", "error_reason") == [
        (4, "BAD_FACTOR"),
        (5, "BAD_LINE"),
    ]


def test_replans_when_approvals_files_or_bars_change(spark, warehouse, tmp_path):
    def run_and_get_logged_symbols(file_name, *symbols, answer="y"):
        if file_name:
            content = make_announcement_file(
                *((symbol, "Bonus 1:1", "02-Jan-2024") for symbol in symbols)
            )
            write_files(tmp_path / "inbox", {file_name: content})
        approval_rows = (
            {"symbol": symbol, "exec_date": parse_date("2024-01-02"), "answer": answer}
            for symbol in "ABC"
        )
        log_announced_actions(
            warehouse,
            tmp_path / "inbox",
            make_df(spark, APPROVALS_SCHEMA, approval_rows),
        )
        return "".join(
            symbol
            for (symbol,) in collect_tuples(warehouse.action_log.read(), "symbol")
        )

    warehouse.universe_raw.append(
        make_df(
            spark,
            UNIVERSE_RAW_SCHEMA,
            [make_bar("A", "2024-01-01"), make_bar("B", "2024-01-01")],
        )
    )
    assert run_and_get_logged_symbols("a.csv", "A", "C", answer="n") == ""
    assert run_and_get_logged_symbols(None) == "A"
    assert run_and_get_logged_symbols("b.csv", "B") == "AB"
    warehouse.universe_raw.append(
        make_df(spark, UNIVERSE_RAW_SCHEMA, [make_bar("C", "2024-01-01")])
    )
    assert run_and_get_logged_symbols(None) == "ABC"
