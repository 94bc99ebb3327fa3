"""Reconciliation of the insert-only universe table against the stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, isnull, struct, when

from pricemill.operators.universe import select_universe
from pricemill.schemas import BAR_KEY, UNIVERSE_RAW_SCHEMA


def detect_universe_drift(
    universe: DataFrame, bars: DataFrame, members: DataFrame
) -> DataFrame:
    """Diff the unadjusted universe against the members' bars, labelling differing keys MISSING, EXTRA or CHANGED."""
    value_cols = [name for name in UNIVERSE_RAW_SCHEMA.names if name not in BAR_KEY]
    expected = select_universe(bars, members).select(
        *BAR_KEY, struct(*value_cols).alias("expected")
    )
    stored = universe.select(*BAR_KEY, struct(*value_cols).alias("stored"))
    status = (
        when(isnull("stored"), "MISSING")
        .when(isnull("expected"), "EXTRA")
        .otherwise("CHANGED")
    )
    changed_cols = concat_ws(
        ",",
        *(
            expr(f"if(expected.{name} <=> stored.{name}, NULL, '{name}')")
            for name in value_cols
        ),
    )
    return (
        expected.join(stored, BAR_KEY, "full")
        .filter("NOT expected <=> stored")
        .select(
            *BAR_KEY,
            status.alias("status"),
            when(status == "CHANGED", changed_cols).alias("changed_columns"),
        )
    )
