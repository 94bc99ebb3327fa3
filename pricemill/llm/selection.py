"""Semi and anti joins that filter wide document rows by keys computed on a narrow projection.

No text is shuffled as long as the keys are small enough to broadcast. The keys are evaluated twice
(for the size check and for the join), so they should be cheap to read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from pricemill.operators.joins import fits_broadcast


def row_key(*content_cols: Column | str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``content_cols``, to disambiguate null or duplicate ids."""
    return struct("doc_id", xxhash64(*content_cols).alias("content")).alias("key")


def semi_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df``, with all columns, whose ``key`` is in the ``key`` column of ``keys``."""
    return _filter_by_keys(df, key, keys, "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df``, with all columns, whose ``key`` is not in the ``key`` column of ``keys``."""
    return _filter_by_keys(df, key, keys, "left_anti")


def _filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select("key")
    # Use a hash join to avoid sorting the wide text rows.
    strategy = "broadcast" if fits_broadcast(keys) else "shuffle_hash"
    keyed = df.select(struct("*").alias("row"), key.alias("key"))
    return keyed.join(keys.hint(strategy), "key", how).select("row.*")
