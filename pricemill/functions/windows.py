"""Window specifications for price bars."""

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import unix_date


def symbol_history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date. Range bounds are in calendar days.

    A symbol has at most one bar per day, so partition size is bounded by the number of days.
    """
    return Window.partitionBy("symbol").orderBy(unix_date("trade_date"))
