"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    last,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from pricemill.schemas import ROW_KEY

SALT_BUCKETS = 256
BROADCAST_BYTES = 16 * 2**20
# Per-row hash table overhead, excluding the row's values.
ROW_OVERHEAD_BYTES = 64


def compute_salt(*id_cols: Column | str) -> Column:
    """Return a salt bucket, deterministic across retries, that distributes a hot key's rows across tasks."""
    return pmod(xxhash64(*id_cols), lit(SALT_BUCKETS))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits in ``BROADCAST_BYTES``, estimating its size from the values cast to strings.

    This triggers a scan, so ``rows`` should be cheap to read.
    """
    row_bytes = octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, otherwise leave it to be shuffled. It should be cheap to read."""
    return broadcast(df) if fits_broadcast(df) else df


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt: Column,
    how: str = "left",
) -> DataFrame:
    """Perform a left or inner join, distributing each key's rows across tasks by ``salt``.

    Each ``lookup_df`` row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted = rows.withColumn("join_salt", salt)
    replicated_lookup = (
        salted.select(*key, "join_salt").distinct().join(lookup_df, list(key))
    )
    return salted.join(replicated_lookup, [*key, "join_salt"], how).drop("join_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt: Column,
    how: str = "left",
) -> DataFrame:
    """Join skewed ``rows`` to a cheap-to-read ``lookup_df``, broadcasting it if small and salting otherwise."""
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(key), how)
    return salted_join(rows, lookup_df, key, salt, how)


def semi_join_on_column(
    rows: DataFrame, filter_df: DataFrame, column: str
) -> DataFrame:
    """Keep the rows whose ``column`` value appears in ``filter_df``. A small value set avoids shuffling ``rows``."""
    return rows.join(
        broadcast_if_small(filter_df.select(column).distinct()), column, "left_semi"
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to those matching ``keys`` before a shuffle. No-op if ``keys`` is too large to broadcast."""
    return (
        rows.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else rows
    )


def prior_close(announcements: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join: add the date and close of the symbol's last bar strictly before ``exec_date``.

    To avoid joining announcements to full price histories, their distinct ex-dates are unioned with the
    bars and a running window finds the preceding bar for each. The salt is part of the join key, so the
    result for a hot ex-date is joined back across many tasks, while a rare one is not replicated.
    """
    key = ["symbol", "exec_date", "salt"]
    salted = announcements.withColumn("salt", compute_salt(*ROW_KEY))
    closes = bars.selectExpr(
        "symbol",
        "trade_date AS exec_date",
        "named_struct('prior_date', trade_date, 'prior_close', close) AS bar",
    )
    timeline = (
        salted.select(key).distinct().unionByName(closes, allowMissingColumns=True)
    )
    # Bars have a null salt, so they sort after the ex-date rows of the same day.
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("exec_date", asc_nulls_last("salt"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prior_bars = timeline.select(
        *key, last("bar", ignorenulls=True).over(running_window).alias("prior")
    )
    return salted.join(prior_bars.filter("salt IS NOT NULL"), key, "left").select(
        *announcements.columns, "prior.*"
    )
