"""Sizing up the valid, cleaned rows of a delivery before their duplicates are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from pricemill.functions.dates import month_start
from pricemill.operators.cleaning import latest_file_row_agg
from pricemill.operators.joins import broadcast_or_salted_join, compute_salt
from pricemill.schemas import BAR_KEY, ROW_KEY
from pricemill.session import materialize

# 2**14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def report_duplicate_keys(valid: DataFrame) -> DataFrame:
    """Each symbol and day with several rows: how much they differ, and which of them the load keeps.

    Every distinct count copies the rows that it looks at, so the keys with one row are left out first.
    """
    rows = materialize(valid.select(*BAR_KEY, *ROW_KEY, "series", "close"))
    repeated = materialize(
        rows.groupBy(BAR_KEY).count().filter("count > 1").drop("count")
    )
    keys = (
        broadcast_or_salted_join(
            rows, repeated, BAR_KEY, compute_salt(*ROW_KEY), "inner"
        )
        .groupBy(BAR_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            count_distinct("series").alias("series_count"),
            count_distinct("close").alias("close_count"),
            latest_file_row_agg(*ROW_KEY, "series").alias("kept"),
        )
    )
    return keys.selectExpr(
        "* EXCEPT (kept)",
        "kept.source_file AS kept_file",
        "kept.row_index AS kept_row_index",
        "kept.series AS kept_series",
    )


def approx_distinct_instruments(valid: DataFrame) -> DataFrame:
    """Estimates of the distinct symbols, security codes and bars of each month and of ALL.

    The rows are read once: the overall estimates merge the months' sketches.
    """
    counted = {
        "symbol_count": "symbol",
        "isin_count": "isin",
        "bar_count": xxhash64(*BAR_KEY),
    }
    months = valid.groupBy(month_start("trade_date").alias("month")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(value, HLL_LG_CONFIG_K).alias(name)
            for name, value in counted.items()
        ),
    )
    nothing = valid.sparkSession.sql("SELECT 'ALL' AS period, 0L AS row_count")
    return (
        months.withColumn(
            "period", expr("explode(array(left(string(month), 7), 'ALL'))")
        )
        .unionByName(nothing, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in counted
            ),
        )
    )
