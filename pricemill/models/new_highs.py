"""Predict the probability that a member symbol exceeds its 52-week high within four weeks."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    expr,
    lit,
    log,
    sqrt,
    try_divide,
)

from pricemill.functions.numbers import clamp
from pricemill.functions.windows import symbol_history_window
from pricemill.models.evaluation import Predictions, evaluate
from pricemill.operators.adjustment import adjust_prices
from pricemill.operators.extremes import add_rolling_extremes
from pricemill.operators.screens import DAYS_IN_52_WEEKS, latest_date_subquery
from pricemill.schemas import BAR_KEY
from pricemill.session import materialize

DAYS_AHEAD = 28
# Ages are in days before the latest date. To avoid leakage, all training label windows end before the test period.
MAX_TEST_AGE_DAYS = 181
MIN_TRAINING_AGE_DAYS = MAX_TEST_AGE_DAYS + DAYS_AHEAD + 1


def predict_new_highs(bars: DataFrame, audit_log: DataFrame) -> Predictions:
    """Fit a logistic regression on older bars and predict new-high probabilities for the last six months.

    The baseline always predicts the base rate: the fraction of training bars that made a new high.
    """
    forward_high = F.max("high").over(
        symbol_history_window().rangeBetween(1, DAYS_AHEAD)
    )
    adjusted = adjust_prices(
        bars.select(*BAR_KEY, "high", "close"), audit_log
    ).withColumn("high_ahead", forward_high)
    dataset = materialize(
        add_rolling_extremes(adjusted, (4, 52))
        .withColumn("made_new_high", expr("coalesce(high_ahead > week_high_52, false)"))
        .filter("close > 0 AND week_high_52 > 0")
        .select(
            *BAR_KEY,
            "made_new_high",
            _build_features(),
            datediff(latest_date_subquery(bars), "trade_date").alias("age")
        )
    ).withColumns(
        {
            "label": col("made_new_high").cast("double"),
            "features": array_to_vector(col("features")),
        }
    )
    training = dataset.filter(col("age") >= MIN_TRAINING_AGE_DAYS)
    test = dataset.filter(col("age").between(DAYS_AHEAD, MAX_TEST_AGE_DAYS))

    base_rate = training.agg(coalesce(avg("label"), lit(0.0))).first()[0]
    if 0 < base_rate < 1:
        model = LogisticRegression(
            regParam=0.01, maxIter=30, tol=1e-5, probabilityCol="chances"
        ).fit(training)
        test = model.transform(test).withColumn(
            "probability", vector_to_array(col("chances"))[1]
        )
    else:
        test = test.withColumn("probability", lit(base_rate))

    errors = (
        (prediction - col("label")) ** 2
        for prediction in (col("probability"), lit(base_rate))
    )
    evaluation = evaluate("squared error of new-high probability", test, *errors)
    return Predictions(
        test.select(*BAR_KEY, "made_new_high", "probability"), evaluation
    )


def _build_features() -> Column:
    """Build features from the close relative to rolling highs and lows, clamped to limit the impact of bad prices."""

    def log_ratio(numerator: str, denominator: str, min_value: float = 0.0) -> Column:
        return clamp(log(try_divide(numerator, denominator)), min_value, 2.0)

    distance_to_high = log_ratio("week_high_52", "close")
    recent_range = log_ratio("week_high_4", "week_low_4", min_value=0.02)
    return array(
        distance_to_high,
        sqrt(distance_to_high),
        clamp(distance_to_high / recent_range, 0, 5),
        log(recent_range),
        log_ratio("week_high_4", "close"),
        sqrt(datediff("trade_date", "week_high_52_date") / DAYS_IN_52_WEEKS),
    ).alias("features")
