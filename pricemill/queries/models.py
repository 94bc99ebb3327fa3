"""Queries that train a model on a dataset and return its predictions. Test metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from pricemill.models import (
    announcement_labels,
    bad_bars,
    missed_actions,
    new_highs,
    segments,
    turnover,
)
from pricemill.queries.prices import read_bars_and_log
from pricemill.session import new_scratch_path
from pricemill.sources.datasets import read_table


def classify_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for each announcement and save the model to the shared scratch directory."""
    announcements = read_table(spark, data_dir, "announcements")
    return announcement_labels.classify_announcements(
        announcements, new_scratch_path(spark, "wording-model")
    ).rows


def forecast_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual turnover for each bar in the last eight weeks."""
    return turnover.forecast_turnover(read_table(spark, data_dir, "bars")).rows


def predict_new_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a new 52-week high and the actual outcome for recent member bars."""
    return new_highs.predict_new_highs(*read_bars_and_log(spark, data_dir)).rows


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regularly traded symbols into segments by liquidity and daily price range."""
    return segments.cluster_symbols(read_table(spark, data_dir, "bars")).symbols


def detect_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored bars by how likely they are to be data errors."""
    return bad_bars.detect_bad_bars(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "action_log")
    )


def infer_missed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and adjustment factor of corporate actions whose text matches no parsing pattern."""
    announcements = read_table(spark, data_dir, "announcements")
    return missed_actions.infer_missed_actions(
        announcements, *read_bars_and_log(spark, data_dir)
    )
