"""Forecast each symbol's next turnover, as a reference for detecting unusual activity."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, exp, lag, lit, log, row_number

from pricemill.functions.numbers import clamp
from pricemill.functions.windows import symbol_history_window
from pricemill.models.evaluation import Predictions, evaluate
from pricemill.operators.screens import latest_date_subquery
from pricemill.schemas import BAR_KEY
from pricemill.session import materialize

# Number of preceding bars in the moving average of log turnover that defines a symbol's level.
BASELINE_WINDOW_BARS = 20
# Feature window sizes, in bars. Each feature is the trailing mean over its window minus the symbol's level.
FEATURE_BARS = (1, 2, 5, 60)


def forecast_turnover(bars: DataFrame, test_days: int = 56) -> Predictions:
    """Train on all but the last ``test_days`` and make a one-step-ahead forecast for each remaining bar.

    A single regression covers all symbols because it models log turnover relative to each symbol's own level.
    The baseline predicts the previous bar's turnover.
    """
    dataset = materialize(
        _build_features(bars).withColumn(
            "is_test", col("trade_date") > latest_date_subquery(bars, test_days)
        )
    )
    log_forecast = col("level") + _fit_deviation_model(dataset.filter("NOT is_test"))
    test = dataset.filter("is_test").select(
        *BAR_KEY,
        "actual_turnover",
        "previous_turnover",
        exp(clamp(log_forecast, -700, 700)).alias("predicted_turnover"),
    )

    def squared_log_error(prediction_col: str) -> Column:
        return (log(prediction_col) - log("actual_turnover")) ** 2

    errors = squared_log_error("predicted_turnover"), squared_log_error(
        "previous_turnover"
    )
    return Predictions(test, evaluate("squared error of log turnover", test, *errors))


def _build_features(bars: DataFrame) -> DataFrame:
    window = symbol_history_window()

    def trailing_mean(num_bars: int) -> Column:
        return avg("log_turnover").over(window.rowsBetween(-num_bars, -1))

    level = trailing_mean(BASELINE_WINDOW_BARS)
    return (
        bars.filter("tottrdval > 0")
        .withColumn("log_turnover", log("tottrdval"))
        .select(
            *BAR_KEY,
            col("tottrdval").alias("actual_turnover"),
            lag("tottrdval").over(window).alias("previous_turnover"),
            row_number().over(window).alias("bar_no"),
            level.alias("level"),
            (col("log_turnover") - level).alias("label"),
            array(
                *(trailing_mean(num_bars) - level for num_bars in FEATURE_BARS)
            ).alias("features"),
        )
        .filter(col("bar_no") > BASELINE_WINDOW_BARS)
    )


def _fit_deviation_model(training: DataFrame) -> Column:
    """Fit a linear regression and return the predicted deviation from ``level``, or 0 if ``training`` is empty."""
    if training.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        training.select("label", array_to_vector(col("features")).alias("features"))
    )
    weighted_features = (
        float(weight) * col("features")[i]
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(weighted_features, lit(model.intercept))
