"""Repair rejected price rows using their ISIN or source file name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    max_by,
    struct,
    when,
)

from pricemill.functions.dates import file_name_date, read_trade_date
from pricemill.operators.cleaning import latest_file_row_agg
from pricemill.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    semi_join_on_column,
    compute_salt,
)
from pricemill.operators.merging import flag_new_rows
from pricemill.schemas import (
    BAR_KEY,
    BARS_SCHEMA,
    FILE_FIELDS,
    REJECT_OUTCOMES_SCHEMA,
    ROW_KEY,
    build_schema,
)
from pricemill.session import materialize


def parse_rejected_price_rows(rejects: DataFrame) -> DataFrame:
    """Return the row key and cleaned fields from the latest reject record of each row with a missing or invalid key."""
    row_schema = build_schema(
        **{name.upper(): BARS_SCHEMA[name].dataType for name in FILE_FIELDS}
    )
    return (
        rejects.filter(col("error_reason").isin("MISSING_PK", "INVALID_DATE"))
        .groupBy(ROW_KEY)
        .agg(
            from_json(max_by("raw_row_json", "execution_timestamp"), row_schema).alias(
                "row"
            )
        )
        .select(*ROW_KEY, "row.*")
        .toDF(*ROW_KEY, *FILE_FIELDS)
    )


def repair_rows(rejected_rows: DataFrame, bars: DataFrame) -> DataFrame:
    """Fill in the missing keys of rejected rows and assign each row the first matching ``status``.

    A missing symbol is looked up in ``bars`` by ISIN, provided the ISIN maps to exactly one symbol. A missing
    or unparseable date is taken from the file name prefix.

    - UNREPAIRED: the symbol or the date is still unknown.
    - ALREADY_STORED: ``bars`` already contains that symbol and date.
    - DUPLICATE: another repaired row with that symbol and date takes precedence, as in a regular load.
    - INSERTED: the row supplies a missing bar.
    """
    rejected_rows = materialize(rejected_rows)
    salt = compute_salt(*ROW_KEY)
    symbol_lookup = materialize(
        semi_join_on_column(bars, rejected_rows.filter("symbol IS NULL"), "isin")
        .groupBy("isin")
        .agg(expr("if(min(symbol) = max(symbol), min(symbol), NULL) AS owner"))
    )
    trade_date = coalesce(
        read_trade_date(col("timestamp")), file_name_date("source_file")
    )
    key_columns = {"symbol": coalesce("symbol", "owner"), "trade_date": trade_date}
    repaired = materialize(
        broadcast_or_salted_join(
            rejected_rows, symbol_lookup, ["isin"], salt
        ).withColumns(key_columns)
    )

    latest_per_key = materialize(
        repaired.dropna(subset=BAR_KEY)
        .groupBy(BAR_KEY)
        .agg(latest_file_row_agg(*ROW_KEY).alias("winner"))
    )
    existing_bars = bars.join(
        broadcast_if_small(latest_per_key.select(BAR_KEY)), BAR_KEY, "left_semi"
    )
    status = (
        when(isnull("winner"), "UNREPAIRED")
        .when(~col("is_new"), "ALREADY_STORED")
        .when(struct(*ROW_KEY) != col("winner"), "DUPLICATE")
        .otherwise("INSERTED")
    )
    flagged = broadcast_or_salted_join(
        repaired,
        materialize(flag_new_rows(latest_per_key, existing_bars, BAR_KEY)),
        BAR_KEY,
        salt,
    )
    return flagged.withColumn("status", status).select(REJECT_OUTCOMES_SCHEMA.names)
