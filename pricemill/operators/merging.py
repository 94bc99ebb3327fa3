"""Upserts and change detection between incoming and stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from pricemill.functions.columns import any_of
from pricemill.operators.joins import broadcast_if_small, prefilter_by_keys
from pricemill.schemas import BAR_KEY, NUMBER_FIELDS
from pricemill.session import estimate_partition_count


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    partition_by: Column | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``key``. Incoming nulls overwrite stored values; null keys never match.

    ``partition_by`` is an expression derived from the key, such as its month. If given, both sides are
    range-partitioned together by that expression and the key. This single shuffle co-locates equal keys
    and leaves the result ready for a write partitioned by that expression.
    """
    if partition_by is None:
        incoming_keys = broadcast_if_small(incoming.select(*key))
        return (
            stored.join(incoming_keys, list(key), "left_anti")
            .select(stored.columns)
            .unionByName(incoming)
        )
    unioned = stored.withColumn("is_incoming", lit(False)).unionByName(
        incoming.withColumn("is_incoming", lit(True))
    )
    sort_cols = [partition_by, *key]
    return (
        unioned.repartitionByRange(estimate_partition_count(unioned), *sort_cols)
        .sortWithinPartitions(sort_cols)
        .withColumn(
            "has_incoming", F.max("is_incoming").over(Window.partitionBy(sort_cols))
        )
        .filter(col("is_incoming") | ~col("has_incoming") | any_of(map(isnull, key)))
        .select(stored.columns)
    )


def find_new_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``, i.e. those an insert-if-absent would add."""
    return incoming.join(stored, list(key), "left_anti").select(incoming.columns)


def flag_new_rows(df: DataFrame, previous: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``is_new``, which is true if the row's key is not in ``previous``. Keys in ``previous`` must be unique."""
    existing_keys = previous.select(*key, lit(False).alias("is_new"))
    return df.join(existing_keys, list(key), "left").select(
        *df.columns, col("is_new").isNull().alias("is_new")
    )


def add_change_type(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Add ``change_type`` to every row of ``new``: INSERTED, UPDATED, or null if unchanged from ``old``."""
    values = struct(*compare_cols)
    old_values = col("old_values")
    change_type = when(old_values.isNull(), "INSERTED").when(
        ~values.eqNullSafe(old_values), "UPDATED"
    )
    joined = new.join(old.select(*key, values.alias("old_values")), list(key), "left")
    return joined.select(*new.columns, change_type.alias("change_type"))


def find_changed_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``new`` that are missing from ``old`` (INSERTED) or differ in ``compare_cols`` (UPDATED)."""
    return add_change_type(old, new, key, compare_cols).filter(
        "change_type IS NOT NULL"
    )


def find_changed_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys that an upsert could change: those that are new, updated or duplicated.

    Rows are compared by a 128-bit digest to avoid shuffling their values.
    """
    digest = unhex(md5(to_json(struct(*stored.columns)))).alias("digest")
    old, new = (
        df.select(*key, digest)
        for df in (prefilter_by_keys(stored, incoming.select(*key)), incoming)
    )
    flagged = add_change_type(old, new, key, ["digest"]).withColumn(
        "copies", count("*").over(Window.partitionBy(*key))
    )
    return flagged.filter("change_type IS NOT NULL OR copies > 1").select(*key)


def find_price_corrections(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per stored numeric value that upserting the incoming bars would change."""
    diff_exprs = [
        f"if(s.{name} <=> i.{name}, NULL, named_struct("
        f"'field', '{name}', 'stored_value', double(s.{name}), 'incoming_value', double(i.{name})))"
        for name in NUMBER_FIELDS
    ]
    joined = stored.alias("s").join(incoming.alias("i"), BAR_KEY)
    return joined.selectExpr(
        *BAR_KEY, f"inline(array({', '.join(diff_exprs)}))"
    ).filter("field IS NOT NULL")
