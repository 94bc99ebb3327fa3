"""Evaluate a model on held-out data against a naive baseline."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

logger = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """The mean of a metric for the model and the baseline. Both are None if the test set is empty."""

    metric: str
    test_rows: int
    model: float | None
    baseline: float | None


class Predictions(NamedTuple):
    """A model's predictions and their evaluation."""

    rows: DataFrame
    evaluation: Evaluation


def evaluate(
    metric: str, test_df: DataFrame, model_score: Column, baseline_score: Column
) -> Evaluation:
    """Average the per-row model and baseline scores over the test set, and log the result."""
    evaluation = Evaluation(
        metric, *test_df.agg(count("*"), avg(model_score), avg(baseline_score)).first()
    )
    logger.info("%s on %d test rows: model %s, baseline %s", *evaluation)
    return evaluation
