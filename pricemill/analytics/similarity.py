"""Nearest-neighbour search for members with similar returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, datediff, expr, log, struct

from pricemill.operators.neighbours import VECTORS_SCHEMA, find_nearest_peers
from pricemill.operators.screens import DAYS_IN_52_WEEKS

MIN_RETURNS = 20


def find_similar_members(
    returns: DataFrame, last_date: Column, num_peers: int = 5
) -> DataFrame:
    """Find each symbol's approximate ``num_peers`` nearest neighbours by log returns in the year to ``last_date``.

    Uses cosine similarity, treating a missing daily return as 0. Symbols with too few returns, or
    only zero returns, are excluded.
    """
    recent_returns = returns.select(
        "symbol",
        datediff(last_date, "trade_date").alias("age"),
        log("gross_return").alias("log_return"),
    ).filter(f"age BETWEEN 0 AND {DAYS_IN_52_WEEKS} AND log_return IS NOT NULL")
    # The collected list is bounded: at most one entry per day of the year.
    series = recent_returns.groupBy("symbol").agg(
        collect_list(struct("age", "log_return")).alias("series"),
        expr("any(log_return != 0) AS has_moved"),
    )
    eligible = series.filter(f"has_moved AND size(series) >= {MIN_RETURNS}")
    return find_nearest_peers(
        eligible.mapInArrow(_to_unit_vectors, VECTORS_SCHEMA), num_peers
    ).found


def _to_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        row_indices = np.arange(len(batch)).repeat(batch["series"].value_lengths())
        day_offsets, log_returns = (
            field.to_numpy() for field in batch["series"].flatten().flatten()
        )
        vectors = np.zeros((len(batch), DAYS_IN_52_WEEKS + 1))
        vectors[row_indices, day_offsets] = log_returns
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        yield pa.record_batch({"symbol": batch["symbol"], "vector": list(vectors)})
