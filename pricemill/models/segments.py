"""Cluster symbols into segments with similar liquidity and daily price range."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop, struct, when

from pricemill.session import materialize

logger = logging.getLogger(__name__)

FEATURES = ("liquidity", "day_range")
MIN_BARS = 20
SYMBOLS_PER_TASK = 500_000


class Segments(NamedTuple):
    """Each symbol with its ``cluster_id``, and each cluster's size and centroid."""

    symbols: DataFrame
    summary: list[Row]


def cluster_symbols(bars: DataFrame, num_clusters: int = 6) -> Segments:
    """Cluster symbols with k-means on their standardised mean log turnover and mean log high-low ratio."""
    symbol_features = materialize(
        bars.filter("tottrdval > 0 AND low > 0 AND high >= low")
        .groupBy("symbol")
        .agg(
            avg(log("tottrdval")).alias("liquidity"),
            avg(log(col("high") / col("low"))).alias("day_range"),
            F.count("*").alias("bar_count"),
        )
        .filter(col("bar_count") >= MIN_BARS)
        .drop("bar_count")
    )
    symbols = _assign_clusters(symbol_features, num_clusters)
    centroid_cols = (avg(name).alias(name) for name in FEATURES)
    summary = sorted(
        symbols.groupBy("cluster_id")
        .agg(F.count("*").alias("size"), *centroid_cols)
        .collect()
    )
    for segment in summary:
        logger.info(
            "segment %d has %d symbols around liquidity %.3f and day range %.5f",
            *segment,
        )
    return Segments(symbols, summary)


def _assign_clusters(symbol_features: DataFrame, num_clusters: int) -> DataFrame:
    moments = (
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURES
    )
    count, *feature_stats = symbol_features.agg(F.count("*"), *moments).first()
    if not count:
        return symbol_features.withColumn("cluster_id", lit(0))
    scaled_features = array(
        *(_standardise(name, *stats) for name, stats in zip(FEATURES, feature_stats))
    )
    # Seeded k-means initialisation samples per partition, so repartition and sort by symbol to keep it deterministic.
    dataset = (
        symbol_features.repartition(2 + count // SYMBOLS_PER_TASK, "symbol")
        .sortWithinPartitions("symbol")
        .withColumn("features", array_to_vector(scaled_features))
    )
    model = KMeans(
        k=num_clusters,
        seed=1,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="cluster_id",
    ).fit(dataset)
    return model.transform(dataset).drop("features")


def _standardise(col_name: str, mean: float, stddev: float | None) -> Column:
    return (col(col_name) - mean) / stddev if stddev else lit(0.0)
