"""Select and adjust the universe, which consists of the bars of index members."""

from pyspark.sql import DataFrame

from pricemill.operators.adjustment import adjust_prices
from pricemill.operators.extremes import add_rolling_extremes
from pricemill.schemas import UNIVERSE_RAW_SCHEMA


def get_member_symbols(member_lists: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in the member lists, without normalising them."""
    return member_lists.select("symbol").dropna().distinct()


def select_universe(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Filter bars to index members and drop the raw date string. ``bars`` may be a streaming DataFrame.

    Spark broadcasts the members if their measured size is small enough, and otherwise uses a shuffle join.
    """
    return bars.join(get_member_symbols(members), "symbol", "left_semi").select(
        UNIVERSE_RAW_SCHEMA.names
    )


def derive_universe(bars: DataFrame, action_log: DataFrame) -> DataFrame:
    """Adjust raw bars for corporate actions, then add rolling highs and lows for every horizon."""
    return add_rolling_extremes(adjust_prices(bars, action_log))
