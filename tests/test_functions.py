"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

import csv
import io

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from pricemill.functions import dates, numbers, text
from pricemill.schemas import DOUBLE, TEXT, build_schema
from tests.builders import parse_date, make_df


def evaluate(spark, column_fn, values, value_type=TEXT):
    df = make_df(
        spark, build_schema(value=value_type), ({"value": value} for value in values)
    )
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parses_trade_dates(spark):
    expected = {
        "01-APR-2016": parse_date("2016-04-01"),
        "2-Jun-25": parse_date("2025-06-02"),
        "31-Dec-68": parse_date("2068-12-31"),
        "1-Jan-69": parse_date("1969-01-01"),
        "29-feb-96 9:05:00": parse_date("1996-02-29"),
        "01-Apr-2016 15:30:00": parse_date("2016-04-01"),
        "03/04/2021": parse_date("2021-04-03"),
        "04/13/2021": parse_date("2021-04-13"),
        "3.4.2021": parse_date("2021-04-03"),
        "3-SEPTEMBER-2021": parse_date("2021-09-03"),
        "45470": parse_date("2024-06-27"),
        "045470.00": parse_date("2024-06-27"),
        "60000": parse_date("2064-04-08"),
    }
    invalid = [
        "60001",
        "0",
        "20210623",
        "9" * 400,
        "45470.5",
        "31-FEB-2020",
        "1-Jan-0000",
        "1-Jan-2024 24:00:00",
        None,
    ]
    assert evaluate(
        spark, dates.read_trade_date, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_trade_date_formats_can_be_overridden(spark):
    parsed = evaluate(
        spark,
        lambda value: dates.read_trade_date(value, ["M/d/yyyy"]),
        ["03/04/2021", "3-Apr-2021"],
    )
    assert parsed == {"03/04/2021": parse_date("2021-03-04"), "3-Apr-2021": None}


def test_parses_file_name_dates(spark):
    expected = {
        "20210623_a.csv": parse_date("2021-06-23"),
        "20210231_a.csv": None,
        "20210623.csv": None,
        "x20210623_": None,
    }
    assert evaluate(spark, dates.file_name_date, expected) == expected


def test_counts_preserve_precision_and_round_half_away_from_zero(spark):
    expected = {
        "1,200": 1200,
        "2.5": 3,
        "-2.5": -3,
        "0.49": 0,
        "1.5e3": 1500,
        "1e-999999999": 0,
        "9007199254740993": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.5": None,
        "1e999999999": None,
        "12d": None,
    }
    assert (
        evaluate(spark, lambda value: numbers.parse_counts(array(value))[0], expected)
        == expected
    )


def test_plain_decimals_have_no_exponent(spark):
    values = [0.0, 10.0, -2.5, 0.1 + 0.2, 0.00025, 12345678.0, 12345678.25, 1e21, 1e-30]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    assert evaluate(spark, numbers.plain_decimal, [*values, None], DOUBLE) == {
        **expected,
        None: None,
    }


def test_plain_decimals_use_shortest_representation_at_extreme_magnitudes(spark):
    values = [
        2e23,
        -8.41e21,
        2.82879384806159e17,
        1e7,
        9999999.5,
        0.001,
        -0.0009,
        5e-324,
        1.7976931348623157e308,
    ]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    assert evaluate(spark, numbers.plain_decimal, [*values, np.inf], DOUBLE) == {
        **expected,
        np.inf: "Infinity",
    }


def test_strip_trims_all_unicode_whitespace(spark):
    padded = f"{text.WHITE_SPACE}a\xa0b{text.WHITE_SPACE}"
    assert evaluate(spark, text.strip, [padded, "à"]) == {padded: "a\xa0b", "à": "à"}


def test_split_fields_removes_only_enclosing_quotes(spark):
    expected = {
        ' "a,b",c': [' "a,b"', "c"],
        'a""b,"",': ['a""b', "", ""],
        '"""a"""': ['"a"'],
    }
    assert evaluate(spark, text.split_fields, expected) == expected


def test_split_fields_handles_very_long_fields(spark):
    field = 'x"",' * 50_000
    assert list(evaluate(spark, text.split_fields, [f'"{field}",y']).values()) == [
        [field.replace('""', '"'), "y"]
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('aé, "\\\t'), min_size=1, max_size=5), min_size=10, max_size=40
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, text.split_fields, lines) == dict(zip(lines, records))
