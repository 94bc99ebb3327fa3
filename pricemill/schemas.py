"""Column groups, keys and schemas of the input and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
DATE = DateType()

BAR_KEY = ["symbol", "trade_date"]
ROW_KEY = ["source_file", "row_index"]
ACTION_KEY = ["symbol", "exec_date", "action_type"]

# The fields of a daily price file, in their usual order.
FILE_FIELDS = [
    "symbol",
    "series",
    "open",
    "high",
    "low",
    "close",
    "last",
    "prevclose",
    "tottrdqty",
    "tottrdval",
    "timestamp",
    "totaltrades",
    "isin",
]
CODE_FIELDS = ["symbol", "series", "isin"]
TEXT_FIELDS = [*CODE_FIELDS, "timestamp"]
PRICE_FIELDS = ["open", "high", "low", "close", "last", "prevclose"]
VOLUME_FIELDS = ["tottrdqty", "tottrdval", "totaltrades"]
COUNT_FIELDS = ["tottrdqty", "totaltrades"]
NUMBER_FIELDS = PRICE_FIELDS + VOLUME_FIELDS

# Maps each column of the append-only history table to its source column in the bars table.
HISTORY_COLUMN_MAPPING = {
    "symbol": "symbol",
    "series": "series",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "last_price": "last",
    "prev_close": "prevclose",
    "total_traded_qty": "tottrdqty",
    "total_traded_val": "tottrdval",
    "trade_date": "trade_date",
    "total_trades": "totaltrades",
    "isin": "isin",
}

# Lookback windows, in weeks, for the rolling high and low indicators.
HORIZON_WEEKS = (4, 12, 24, 52)


def get_indicator_columns(weeks: int) -> list[str]:
    """Return the high, high date, low and low date column names for a horizon. Raises if it is unsupported."""
    if weeks not in HORIZON_WEEKS:
        raise ValueError(f"weeks must be one of {HORIZON_WEEKS}, not {weeks!r}")
    return [
        f"week_{side}_{weeks}{suffix}"
        for side in ("high", "low")
        for suffix in ("", "_date")
    ]


def get_indicator_types(*horizons: int) -> dict[str, DataType]:
    """Map each indicator column of the given horizons to its data type."""
    column_names = [name for weeks in horizons for name in get_indicator_columns(weeks)]
    return {name: DATE if name.endswith("_date") else DOUBLE for name in column_names}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INDICATOR_COLUMNS = list(get_indicator_types(*HORIZON_WEEKS))

_ROW_KEY_TYPES = {"source_file": TEXT, "row_index": LONG}
_BAR_TYPES = {
    **dict.fromkeys(FILE_FIELDS, TEXT),
    **dict.fromkeys(NUMBER_FIELDS, DOUBLE),
    **dict.fromkeys(COUNT_FIELDS, LONG),
    "trade_date": DATE,
}
_MEMBER_BAR_TYPES = {
    name: data_type for name, data_type in _BAR_TYPES.items() if name != "timestamp"
}
_ACTION_TYPES = {
    "symbol": TEXT,
    "exec_date": DATE,
    "action_type": TEXT,
    "action_details": TEXT,
    "adjustment_factor": DOUBLE,
}

ACTION_COLUMNS = list(_ACTION_TYPES)

# Input tables
PRICE_ROWS_SCHEMA = build_schema(**_ROW_KEY_TYPES, **dict.fromkeys(FILE_FIELDS, TEXT))
TEXT_FILES_SCHEMA = build_schema(source_file=TEXT, content=TEXT)
ARCHIVES_SCHEMA = build_schema(archive_name=TEXT, content=BinaryType())
MEMBER_LISTS_SCHEMA = build_schema(symbol=TEXT, supplied_on=DATE)
ANNOUNCEMENTS_SCHEMA = build_schema(
    **_ROW_KEY_TYPES, symbol=TEXT, purpose=TEXT, ex_date=TEXT, review_label=TEXT
)
APPROVALS_SCHEMA = build_schema(symbol=TEXT, exec_date=DATE, answer=TEXT)

# Tables maintained by the batch jobs
BARS_SCHEMA = build_schema(**_BAR_TYPES)
BARS_HISTORY_SCHEMA = build_schema(
    **{name: _BAR_TYPES[source] for name, source in HISTORY_COLUMN_MAPPING.items()}
)
FILE_LISTING_SCHEMA = build_schema(source_file=TEXT, size_bytes=LONG, modified_ns=LONG)
ARCHIVE_LEDGER_SCHEMA = StructType([*FILE_LISTING_SCHEMA, *build_schema(landing=TEXT)])
UNPACKED_FILES_SCHEMA = build_schema(
    source_file=TEXT, archive_name=TEXT, size_bytes=LONG, sha256=TEXT
)
LANDED_FILES_SCHEMA = StructType([*UNPACKED_FILES_SCHEMA, *build_schema(landing=TEXT)])
HEADER_WARNINGS_SCHEMA = build_schema(
    source_file=TEXT, missing_columns=TEXT, extra_columns=TEXT
)
# Entries written by a load hold the exact file name. Entries from other sources may be padded.
FILE_LEDGER_SCHEMA = build_schema(source_file=TEXT, is_exact=BooleanType())
WATERMARKS_SCHEMA = build_schema(last_crawled_date=DATE)
REJECTS_SCHEMA = build_schema(
    **_ROW_KEY_TYPES,
    error_reason=TEXT,
    raw_timestamp=TEXT,
    raw_row_json=TEXT,
    execution_timestamp=TimestampType(),
)
REJECT_OUTCOMES_SCHEMA = build_schema(**_ROW_KEY_TYPES, **_BAR_TYPES, status=TEXT)
MEMBERS_SCHEMA = build_schema(symbol=TEXT)
UNIVERSE_RAW_SCHEMA = build_schema(**_MEMBER_BAR_TYPES)
UNIVERSE_SCHEMA = build_schema(
    **_MEMBER_BAR_TYPES, **get_indicator_types(*HORIZON_WEEKS)
)
ACTION_PLAN_SCHEMA = build_schema(
    **_ROW_KEY_TYPES, **_ACTION_TYPES, status=TEXT, warnings=ArrayType(TEXT)
)
ACTION_LOG_SCHEMA = build_schema(
    log_id=TEXT, **_ACTION_TYPES, applied_timestamp=TimestampType()
)

# Tables maintained by the streaming jobs
BARS_WITH_SOURCE_SCHEMA = build_schema(**_BAR_TYPES, **_ROW_KEY_TYPES)
LOAD_MONITOR_SCHEMA = build_schema(
    source_file=TEXT,
    row_count=LONG,
    rejected_rows=LONG,
    filled_dates=LONG,
    late_rows=LONG,
    max_days_late=INT,
)
EXTREMES_BOARD_SCHEMA = build_schema(
    symbol=TEXT,
    trade_date=DATE,
    close=DOUBLE,
    highs=ArrayType(build_schema(high=DOUBLE, date=DATE)),
)
WEEKLY_BARS_SCHEMA = build_schema(
    symbol=TEXT,
    week_start=DATE,
    open=DOUBLE,
    open_date=DATE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    close_date=DATE,
    exact_quantity=DecimalType(38, 0),
    weekday_bits=INT,
)
