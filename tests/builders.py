"""Helpers for building small test DataFrames, files and archives. All symbols and prices are synthetic."""

import datetime
import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricemill import schemas

HEADER = ",".join(schemas.FILE_FIELDS).upper()
LOGGED_AT = datetime.datetime(2024, 6, 1, tzinfo=datetime.UTC)

parse_date = datetime.date.fromisoformat


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def make_bar(symbol: str, date: str | datetime.date, **values: object) -> dict:
    return {"symbol": symbol, "trade_date": parse_date(str(date)), **values}


def make_log_entry(
    symbol: str,
    date: str | datetime.date,
    factor: float,
    action_type: str = "Bonus",
    **values: object,
) -> dict:
    return {
        "log_id": f"{symbol}/{date}/{action_type}",
        "symbol": symbol,
        "exec_date": parse_date(str(date)),
        "action_type": action_type,
        "action_details": action_type,
        "adjustment_factor": factor,
        "applied_timestamp": LOGGED_AT,
        **values,
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_price_file(*bars: tuple[str, str, float]) -> str:
    """Build the CSV content of a price file from (symbol, date string, price) tuples."""
    lines = [
        f"{symbol},EQ,{f'{price},' * 6}10,100,{date},1,ZZ1"
        for symbol, date, price in bars
    ]
    return "\n".join([HEADER, *lines]) + "\n"


def make_announcement_file(*announcements: tuple[str, str, str]) -> str:
    """Build the CSV content of an announcement file from (symbol, purpose, ex-date string) tuples."""
    lines = [
        f'"{symbol}",x,x,"{purpose}",x,"{date}",x'
        for symbol, purpose, date in announcements
    ]
    return "\n".join(["SYMBOL,A,B,PURPOSE,C,EX_DATE,D", *lines]) + "\n"


def make_archive(
    *entries: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, data in entries:
            archive.writestr(name, data)
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder
