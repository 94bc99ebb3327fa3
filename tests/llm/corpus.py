"""Helpers for building small synthetic corpora. All words are generated from random syllables."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_table

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "kept",
    "spans",
    "label",
    "origin",
    "position",
    "salt",
    "join_salt",
    "digest",
    "a.b",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words. About 30% come from a small vocabulary of short words; the rest rarely repeat."""
    return [
        (
            rng.choice(_SYLLABLES[:12])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and append ``CONFLICTING_COLUMNS``. Omitted trailing values are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def assert_preserves_input_columns(result: DataFrame, docs: DataFrame) -> None:
    """Assert that the result starts with the input columns and that the conflicting columns are unchanged."""
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert all(
        row[name] == name for row in result.collect() for name in CONFLICTING_COLUMNS
    )


def assert_columns_match_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in "documents", "pages":
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(result.select(expected.schema.names), expected)
