"""Generators for a small synthetic dataset full of edge cases and deliberately malformed records."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricemill.schemas import FILE_FIELDS, NUMBER_FIELDS, PRICE_FIELDS
from pricemill.sources.datasets import DATASET_SCHEMAS
from tests.builders import make_archive, make_bar, make_log_entry

FIRST_DAY = datetime.date(2023, 11, 1)
NUM_DAYS = 480
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

SYMBOLS = ["AAA", "BBB", "B&B", "CC-C", "ÉCLAT", "NA", "aaa", " AAA", "THIN", "FLAT"]
SYMBOL_TEXTS = [
    *SYMBOLS,
    "éclat\xa0",
    "\tbbb\N{EM SPACE}",
    "NULL",
    "nan",
    " NaN ",
    "",
    None,
]
NUMBER_TEXTS = [
    "10",
    "10.0",
    "12.5",
    "-12.5",
    "0",
    "-0.0",
    ".5",
    "5.",
    "+7",
    "1e2",
    "1.5E-3",
    "1,200",
    "1 200.50",
    "\xa03\t",
    "0.49",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "1e999",
    "inf",
    "NaN",
    "-",
    "1d",
    "0x1p3",
    "Rs.5",
    "1.2.3",
    "1\xa0000",
    "12\n,",
    "",
    None,
]
DATE_TEXTS = [
    "05-JAN-2024",
    "5-jan-24",
    " 05-Jan-2024 9:5:7\t",
    "05-Jan-24 15:30:00",
    "05-Jan-2024 24:00:00",
    "5/1/2024",
    "1/13/2024",
    "13/13/2024",
    "5-1-2024",
    "05.01.2024",
    "2024-1-8",
    "8 Jan 2024",
    "8-January-2024",
    "8-Janu-2024",
    "45296",
    "45299.00",
    "45296.5",
    "0",
    "60000",
    "60001",
    "20240105",
    "31-FEB-2024",
    "29-Feb-00",
    "1-Jan-69",
    "31-Dec-68",
    "005-JAN-2024",
    "2024-01-05T00:00",
    "pending",
    "nan",
    "  ",
    "",
    None,
]
FILE_NAMES = [
    "20240105_a.csv",
    "20240105_a_rev.csv",
    "20240108_a (1).CSV",
    "20240231_a.csv",
    "20240109.csv",
    "Desk 100%.csv",
    "_early.csv",
    "é+[1]{a,b}*.csv",
    "a:b.csv",
    "20240110_a.csv.tmp",
]
MALFORMED_FILES = [
    "",
    BYTE_ORDER_MARK + " \r\n\t\n",
    "SYMBOL,TIMESTAMP",
    'SYMBOL,"TIME\nA,1',
    "SYMBOL\nA\nA,1",
    "<p>Busy</p>\nx",
]
LEDGER_LINES = [" 20240105_a.csv\t", "desk 100%.csv", "gone.csv", "gone.csv", ""]
EDGE_CASE_EX_DATES = [' "1-nov-2023" ', "31-Feb-2024", "1-Nov-23", "-", None]
PURPOSE_PARTS = [
    "Face Value Split From Rs.10 To Rs 2.50",
    "face value split re 1/- to\xa0rs 5/-",
    "Face Value Split Rs 0 To Rs 1",
    "Face Value Split Rs 5 To Rs 5",
    "Face Value Split Rs 5 To Rs 0",
    "Face Value Split Proposed",
    "Bonus 1:2",
    "Bonus\xa001 : 010",
    "Bonus Debentures 1:1",
    "Bonus 0:0",
    "Bonus 1:0",
    "Bonus Issue 1:1",
    "Rights 1:5 @Premium Rs.4",
    "Rights-Eq 02:7 @ Rs 300",
    "Rights 1:5 @ Rs 0",
    "Rights 0:0 @ Rs 5",
    "Rights 1:5 At Par",
    "Voting Rights",
    "Rights Offer 1:8 @ Rs 4 And 01:12 @ Rs 5.50",
    "Rights Offer 1:0 @ Rs 4",
    "Rights Offer 1:8\n@ Rs 4, 2:3 @ @ Rs\n6",
    "Rights Offer 1:8 @ Rs.4",
    "Dividend Rs 3",
    "Yearly Meeting",
    "Shareholders 7",
]


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables as a Parquet dataset. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    bars = _generate_bars(rng)
    stale_values = {"close": None, "isin": "OLD"}
    universe_bars = [
        row if rng.random() < 0.9 else row | stale_values
        for row in bars
        if rng.random() < 0.8
    ]
    ex_dates = [
        FIRST_DAY + datetime.timedelta(offset)
        for offset in (-5, 0, 40, 41, 200, 333, NUM_DAYS + 9)
    ]
    price_rows = _generate_price_rows(rng)
    announcements = _generate_announcements(rng, ex_dates)
    price_files = [
        {"source_file": name, "content": _generate_price_file(rng, price_rows)}
        for name in FILE_NAMES
    ]
    price_files += [
        {"source_file": f"odd{i}.csv", "content": text}
        for i, text in enumerate(MALFORMED_FILES)
    ]
    return write_dataset(
        folder,
        bars=bars,
        universe_raw=[row for row in universe_bars if row["symbol"] != "NA"]
        + [make_bar("GONE", FIRST_DAY, close=1.0)],
        member_lists=[
            {
                "symbol": symbol,
                "supplied_on": rng.choice([FIRST_DAY, ex_dates[3], None]),
            }
            for symbol in [*SYMBOLS[:7], *SYMBOLS[:3], "bbb", None]
        ],
        action_log=_generate_action_log(rng, ex_dates),
        approvals=[
            {
                "symbol": rng.choice([*SYMBOLS, None]),
                "exec_date": rng.choice([*ex_dates, None]),
                "answer": answer,
            }
            for answer in ["y", "Y", " y\xa0", "n", "yes", "", None] * 20
        ],
        announcements=announcements,
        announcement_files=[
            {
                "source_file": name,
                "content": _generate_announcement_file(rng, announcements),
            }
            for name in FILE_NAMES
        ]
        + [{"source_file": "empty.csv", "content": ""}],
        price_rows=price_rows,
        price_files=price_files,
        price_archives=_generate_archives(rng, price_rows),
        file_ledger=[{"source_file": line} for line in LEDGER_LINES],
        watermarks=[{"last_crawled_date": FIRST_DAY}],
    )


def _generate_bars(rng: random.Random) -> list[dict]:
    bars = []
    for i, symbol in enumerate(SYMBOLS):
        prices = (
            [8.0]
            if symbol == "FLAT"
            else [9.5, 10.0, 10.0, 10.1, 10.4, 12.5, 20.0] * 3 + [0.0, -1.0, None]
        )
        isins = [f"ZZ{i // 2}", f"ZZ{(i + 1) // 2}" if i < 4 else "", None]
        for offset in range(NUM_DAYS):
            is_suspended = symbol == "BBB" and 30 < offset < 420
            if (
                offset % 30 != 7
                and not is_suspended
                and rng.random() < (0.02 if symbol == "THIN" else 0.6)
            ):
                values = {
                    **{name: rng.choice(prices) for name in PRICE_FIELDS},
                    "series": rng.choice(["EQ", "NA", None]),
                    "tottrdqty": rng.choice([10, 1200, 0, -3, 2**62, None]),
                    "tottrdval": rng.choice([100.0, 2500.5, 0.0, -1.0, None]),
                    "totaltrades": rng.choice([1, 10, None]),
                    "isin": rng.choice(isins),
                }
                bars.append(
                    make_bar(symbol, FIRST_DAY + datetime.timedelta(offset), **values)
                )
    return bars


def _generate_price_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "source_file": rng.choice(FILE_NAMES),
            "row_index": row_index,
            **{name: rng.choice(SYMBOL_TEXTS) for name in ("symbol", "series", "isin")},
            **{name: rng.choice(NUMBER_TEXTS) for name in NUMBER_FIELDS},
            "timestamp": rng.choice(DATE_TEXTS),
        }
        for row_index in range(900)
    ]


def _generate_announcements(
    rng: random.Random, ex_dates: list[datetime.date]
) -> list[dict]:
    raw_ex_dates = [f"{date:%d-%b-%Y}" for date in ex_dates] * 4 + EDGE_CASE_EX_DATES
    return [
        {
            "source_file": rng.choice(FILE_NAMES),
            "row_index": row_index,
            "symbol": rng.choice([*SYMBOL_TEXTS, '" bbb "']),
            "purpose": " / ".join(
                rng.sample(PURPOSE_PARTS, rng.choice([0, 1, 1, 1, 2, 3]))
            )
            or None,
            "ex_date": rng.choice(raw_ex_dates),
            "review_label": rng.choice(["split", "bonus", "other", None]),
        }
        for row_index in range(900)
    ]


def _generate_action_log(
    rng: random.Random, ex_dates: list[datetime.date]
) -> list[dict]:
    timestamps = [
        datetime.datetime(2024, 8, 1, tzinfo=datetime.UTC)
        + datetime.timedelta(seconds=s)
        for s in (-1, 0, 1)
    ]
    actions = [
        make_log_entry(
            symbol,
            date,
            rng.choice([0.5, 0.8, 1 / 3, 2.0]),
            action_type,
            applied_timestamp=rng.choice(timestamps),
        )
        for symbol in SYMBOLS[:6]
        for date in ex_dates
        for action_type in ("Bonus", "Face Split", "Face Split & Bonus")
        if rng.random() < 0.2
    ]
    return [
        *actions,
        make_log_entry("aaa", ex_dates[2], 0.0),
        make_log_entry(" AAA", ex_dates[4], -1.0),
    ]


def _render_csv(rng: random.Random, rows: list[list[str | None]]) -> str:
    def format_field(field: str | None) -> str:
        text = (field or "").replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or rng.random() < 0.1
            else text
        )

    line_endings = ["\n", "\n", "\r\n", "\n \t\n"]
    prefix = rng.choice(["", BYTE_ORDER_MARK, "\n"])
    return prefix + "".join(
        ",".join(map(format_field, row)) + rng.choice(line_endings) for row in rows
    )


def _generate_price_file(rng: random.Random, price_rows: list[dict]) -> str:
    columns = [*rng.sample(FILE_FIELDS, rng.choice([12, 13])), "note", "", "close"]
    header = [rng.choice([name, name.upper(), f" {name} "]) for name in columns]
    csv_rows = [
        [row.get(name) for name in columns[: rng.choice([16, 16, 13, 9])]]
        for row in rng.sample(price_rows, 80)
    ]
    return _render_csv(rng, [header, *csv_rows])


def _generate_announcement_file(rng: random.Random, announcements: list[dict]) -> str:
    csv_rows = [
        [row["symbol"], "x", "x", row["purpose"], "x", row["ex_date"], "x"][
            : rng.choice([7, 7, 7, 6, 5])
        ]
        for row in rng.sample(announcements, 80)
    ]
    return _render_csv(rng, csv_rows) + 'AAA,x,x,"Bonus 1:1,x,11-Dec-2023'


def _generate_archives(rng: random.Random, price_rows: list[dict]) -> list[dict]:
    archives = [
        make_archive(
            *(
                (name, _generate_price_file(rng, price_rows))
                for name in rng.choices(FILE_NAMES, k=3)
            )
        )
        for _ in range(4)
    ]
    archives += [
        archives[0][:-30],
        b"",
        make_archive(),
        make_archive(("old/a.csv", "x"), ("latin.csv", b"SYMBOL\n\xe9")),
    ]
    return [
        {"archive_name": f"download {i}.zip", "content": content}
        for i, content in enumerate(archives)
    ]
