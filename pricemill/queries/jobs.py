"""Dry runs of the batch jobs. Each runs against its own copy of the dataset's state and returns the result."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from pricemill.functions.dates import month_start
from pricemill.operators import cleaning, progress
from pricemill.operators.merging import flag_new_rows
from pricemill.plans import corporate_actions, export, indicators, ingest, universe
from pricemill.queries.actions import APPROVED_ACTIONS_SQL, plan_actions
from pricemill.queries.cleaning import (
    VALIDATED_ROWS_SQL,
    CLEAN_BARS_SQL,
    read_price_rows,
)
from pricemill.queries.prices import (
    ADJUSTED_BARS_SQL,
    ADJUSTED_UNIVERSE_SQL,
    MEMBER_BARS_SQL,
    MISSING_MEMBER_BARS_SQL,
)
from pricemill.queries.sql_text import override_tables
from pricemill.schemas import (
    ACTION_COLUMNS,
    ACTION_KEY,
    BAR_KEY,
    FILE_FIELDS,
    INDICATOR_COLUMNS,
)
from pricemill.session import new_scratch_path
from pricemill.sources.datasets import read_table
from pricemill.sources.warehouse import Warehouse

# Datasets are static snapshots, so the fetch range is computed as of a fixed date by default.
FETCH_DATE = datetime.date(2025, 5, 2)


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bulk delivery, upsert it into the bars table and return the updated table."""
    warehouse = Warehouse.working_copy(spark, data_dir, "bars")
    ingest.upsert_bars(warehouse, read_price_rows(spark, data_dir))
    return warehouse.bars.read()


UPSERTED_BARS_SQL = f"""
WITH incoming AS MATERIALIZED ({CLEAN_BARS_SQL})
SELECT * FROM incoming UNION ALL SELECT bars.* FROM bars ANTI JOIN incoming USING (symbol, trade_date)
"""


def write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delivery rows with a missing or invalid key to the rejects table and return them."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    warehouse.write_rejects(
        cleaning.clean_bars(read_price_rows(spark, data_dir)).rejects
    )
    return warehouse.rejects.read().drop("execution_timestamp")


_ROW_JSON_SQL = "json_object({})".format(
    ", ".join(f"'{name.upper()}', \"{name}\"" for name in FILE_FIELDS)
)

REJECTED_ROWS_SQL = f"""
SELECT source_file, row_index, error_reason, "timestamp" AS raw_timestamp, {_ROW_JSON_SQL}::VARCHAR AS raw_row_json
FROM ({VALIDATED_ROWS_SQL}) WHERE error_reason IS NOT NULL
"""


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk delivery, try to repair and replay its rejected rows, and return the status of each."""
    warehouse = Warehouse.working_copy(spark, data_dir, "bars")
    ingest.upsert_bars(warehouse, read_price_rows(spark, data_dir))
    return ingest.replay_rejects(warehouse)


REJECT_OUTCOMES_SQL = f"""
WITH stored AS MATERIALIZED ({UPSERTED_BARS_SQL}), owners AS (
    SELECT isin, min(symbol) AS "owner" FROM stored GROUP BY isin HAVING count(DISTINCT symbol) = 1
), repaired AS (
    SELECT source_file, row_index, coalesce(symbol, "owner") AS symbol,
           coalesce(trade_date, name_date) AS trade_date, "close"
    FROM ({VALIDATED_ROWS_SQL}) LEFT JOIN owners USING (isin) WHERE error_reason IS NOT NULL
)
SELECT r.*, CASE WHEN r.symbol IS NULL OR r.trade_date IS NULL THEN 'UNREPAIRED'
                 WHEN s.symbol IS NOT NULL THEN 'ALREADY_STORED'
                 WHEN row_number() OVER same_key > 1 THEN 'DUPLICATE' ELSE 'INSERTED' END AS status
FROM repaired r LEFT JOIN stored s ON s.symbol = r.symbol AND s.trade_date = r.trade_date
WINDOW same_key AS (PARTITION BY r.symbol, r.trade_date ORDER BY source_file DESC, row_index)
"""


def record_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the latest stored trade date as a watermark and return all watermarks, flagging new rows."""
    warehouse = Warehouse.working_copy(spark, data_dir, "bars", "watermarks")
    existing_watermarks = warehouse.watermarks.read()
    ingest.record_watermark(warehouse)
    return flag_new_rows(
        warehouse.watermarks.read(), existing_watermarks, ["last_crawled_date"]
    )


WATERMARKS_SQL = """
SELECT last_crawled_date, bool_and(from_bars) AS is_new
FROM (SELECT *, false AS from_bars FROM watermarks UNION ALL SELECT max(trade_date), true FROM bars)
WHERE last_crawled_date IS NOT NULL GROUP BY 1
"""


def next_fetch_range(
    spark: SparkSession, data_dir: str, today: datetime.date = FETCH_DATE
) -> DataFrame:
    """Return the next date range to download, from the latest watermark through ``today``."""
    return progress.get_next_fetch_range(
        read_table(spark, data_dir, "watermarks"), today
    )


FETCH_RANGE_SQL = f"""
SELECT *, (to_date - from_date + 1)::INTEGER AS day_count
FROM (SELECT max(last_crawled_date) AS from_date, DATE '{FETCH_DATE}' AS to_date FROM watermarks)
WHERE from_date <= to_date
"""


def export_bars_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored bars as a table partitioned by month and return the manifest."""
    return export.export_bars_by_month(
        read_table(spark, data_dir, "bars"), new_scratch_path(spark, "export")
    )


MONTH_MANIFEST_SQL = """
SELECT date_trunc('month', trade_date)::DATE AS trade_month, count(*) AS bar_count,
       count(DISTINCT symbol) AS symbol_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) - count("close") AS null_closes
FROM bars GROUP BY 1
"""


def load_member_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest member list into all earlier lists and return the members, flagging new rows."""
    member_lists = read_table(spark, data_dir, "member_lists")
    is_latest = coalesce(
        col("supplied_on") == member_lists.select(F.max("supplied_on")).scalar(),
        lit(False),
    )
    warehouse = Warehouse.working_copy(spark, data_dir)
    universe.load_member_list(warehouse, member_lists.filter(~is_latest))
    existing_members = warehouse.members.read()
    universe.load_member_list(warehouse, member_lists.filter(is_latest))
    return flag_new_rows(warehouse.members.read(), existing_members, ["symbol"])


MEMBERS_SQL = """
SELECT symbol, bool_and(coalesce(supplied_on = (SELECT max(supplied_on) FROM member_lists), false)) AS is_new
FROM member_lists WHERE symbol IS NOT NULL GROUP BY symbol
"""


def build_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing member bars into the unadjusted universe and return the updated table."""
    warehouse = Warehouse.working_copy(spark, data_dir, "universe_raw", "bars")
    universe.build_universe(warehouse, read_table(spark, data_dir, "member_lists"))
    return warehouse.universe_raw.read()


EXTENDED_UNIVERSE_SQL = (
    f"SELECT * FROM universe_raw UNION ALL {MISSING_MEMBER_BARS_SQL}"
)


def update_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the adjusted universe with its 4, 12, 24 and 52-week highs and lows and return the table."""
    warehouse = Warehouse.working_copy(spark, data_dir, "universe_raw", "action_log")
    indicators.update_indicators(warehouse)
    return warehouse.universe.read()


def rebuild_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the adjusted universe and its indicators from the stored bars, including corrections."""
    warehouse = Warehouse.working_copy(spark, data_dir, "bars", "action_log")
    universe.rebuild_universe(warehouse, read_table(spark, data_dir, "member_lists"))
    return warehouse.universe.read()


REBUILT_UNIVERSE_SQL = override_tables(
    ADJUSTED_UNIVERSE_SQL, universe_raw=MEMBER_BARS_SQL
)


def refresh_changed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the universe, refresh its indicators incrementally and return the inserted or updated rows."""
    warehouse = Warehouse.working_copy(
        spark, data_dir, "universe_raw", "bars", "action_log"
    )
    indicators.update_indicators(warehouse)
    universe.build_universe(warehouse, read_table(spark, data_dir, "member_lists"))
    return indicators.refresh_changed_indicators(warehouse).select(
        *BAR_KEY, "change_type", *INDICATOR_COLUMNS
    )


_INDICATORS_SQL = f"SELECT symbol, trade_date, {', '.join(INDICATOR_COLUMNS)} FROM ({ADJUSTED_UNIVERSE_SQL})"

CHANGED_INDICATORS_SQL = f"""
SELECT c.symbol, c.trade_date, CASE WHEN u.symbol IS NULL THEN 'INSERTED' ELSE 'UPDATED' END AS change_type,
       c.* EXCLUDE (symbol, trade_date)
FROM (({override_tables(_INDICATORS_SQL, universe_raw=EXTENDED_UNIVERSE_SQL)}) EXCEPT ({_INDICATORS_SQL})) c
LEFT JOIN universe_raw u ON u.symbol = c.symbol AND u.trade_date = c.trade_date
"""


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily jobs, reclaim storage and return current and on-disk row counts per price table and month."""
    warehouse = Warehouse.working_copy(
        spark, data_dir, "bars", "universe_raw", "action_log"
    )
    indicators.update_indicators(warehouse)
    ingest.upsert_bars(warehouse, read_price_rows(spark, data_dir))
    universe.build_universe(warehouse, read_table(spark, data_dir, "member_lists"))
    indicators.update_indicators(warehouse)
    warehouse.reclaim()

    def read_stored_rows(table_name: str) -> DataFrame:
        table = warehouse.table(table_name)
        df = table.read().withColumn("is_current", lit(True))
        if unused_paths := table.unused_folders():
            df = df.union(
                spark.read.schema(table.schema)
                .parquet(*unused_paths)
                .withColumn("is_current", lit(False))
            )
        return df.select(
            lit(table_name).alias("table_name"), "trade_date", "close", "is_current"
        )

    return (
        reduce(
            DataFrame.union, map(read_stored_rows, ("bars", "universe_raw", "universe"))
        )
        .groupBy("table_name", month_start("trade_date").alias("trade_month"))
        .agg(
            count_if("is_current").alias("row_count"),
            expr("sum(close) FILTER (WHERE is_current) AS close_sum"),
            count("*").alias("stored_rows"),
        )
    )


_MONTH_TOTALS_SQL = f"""
SELECT table_name, date_trunc('month', trade_date)::DATE AS trade_month, count(*) AS row_count,
       sum("close") AS close_sum, count(*) AS stored_rows
FROM (
    SELECT 'bars' AS table_name, trade_date, "close" FROM bars
    UNION ALL SELECT 'universe_raw', trade_date, "close" FROM ({EXTENDED_UNIVERSE_SQL})
    UNION ALL SELECT 'universe', trade_date, "close"
    FROM ({override_tables(ADJUSTED_BARS_SQL, universe_raw=EXTENDED_UNIVERSE_SQL)})
) GROUP BY 1, 2
"""

TABLE_MONTHS_SQL = override_tables(_MONTH_TOTALS_SQL, bars=UPSERTED_BARS_SQL)


def log_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly approved actions to the action log and return the log, flagging new rows."""
    warehouse = Warehouse.working_copy(spark, data_dir, "action_log")
    existing_actions = warehouse.action_log.read()
    corporate_actions.log_actions(warehouse, plan_actions(spark, data_dir))
    return flag_new_rows(
        warehouse.action_log.read().select(ACTION_COLUMNS), existing_actions, ACTION_KEY
    )


EXTENDED_LOG_SQL = f"""
SELECT {", ".join(ACTION_COLUMNS)}, false AS is_new FROM action_log
UNION ALL SELECT {", ".join(ACTION_COLUMNS)}, true FROM ({APPROVED_ACTIONS_SQL})
"""
