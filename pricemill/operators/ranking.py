"""Top-N selection and exact ranking for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from pricemill.operators.joins import compute_salt
from pricemill.session import materialize


def top_n_per_group(
    df: DataFrame, window: WindowSpec, n: int, rank_col: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows of each window partition, with their 1-based row number as ``rank_col`` if given.

    Spark applies a small limit within each task before the shuffle, so no task sorts an entire group.
    """
    row_number_col = rank_col or "place"
    top_rows = df.withColumn(row_number_col, row_number().over(window)).filter(
        col(row_number_col) <= n
    )
    return top_rows if rank_col else top_rows.drop(row_number_col)


def rank_descending(
    df: DataFrame, value_col: str, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col``: one plus the number of rows in the same ``within`` group with a greater ``value_col``.

    A ranking window would sort each group in a single task. Instead, the counts of distinct values are
    range-partitioned, each partition is ranked independently, and cumulative partition totals provide the
    offsets. ``value_col`` must not contain nulls. ``df`` is scanned twice, so materialize it if it is expensive.
    """
    salted_key = [*within, value_col, "salt"]
    salted = df.withColumn("salt", compute_salt(*df.columns))
    # Range boundaries are resampled on each evaluation, so materialize to fix the partition IDs before reuse.
    value_counts = materialize(
        salted.groupBy(salted_key)
        .agg(count("*").alias("copies"))
        .repartitionByRange(*within, desc(value_col))
        .withColumn("range_no", spark_partition_id())
    )
    offsets = (
        value_counts.groupBy(*within, "range_no")
        .agg(F.sum("copies").alias("total"))
        .withColumn(
            "offset",
            F.sum("total").over(Window.partitionBy(*within).orderBy("range_no"))
            - col("total"),
        )
    )
    cumulative_window = Window.partitionBy(*within, "range_no").orderBy(desc(value_col))
    ties_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank = (
        1
        + col("offset")
        + F.sum("copies").over(cumulative_window)
        - F.sum("copies").over(ties_window)
    )
    ranks = value_counts.join(offsets, [*within, "range_no"]).select(
        *salted_key, rank.alias(rank_col)
    )
    return salted.join(ranks, salted_key).select(*df.columns, rank_col)
