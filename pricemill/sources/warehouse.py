"""The tables that the jobs maintain under a single root directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from pricemill import schemas
from pricemill.operators.joins import semi_join_on_column
from pricemill.operators.merging import find_new_rows
from pricemill.schemas import ACTION_KEY, BAR_KEY, ROW_KEY
from pricemill.session import materialize, create_empty_df, new_scratch_path
from pricemill.sources.datasets import read_table, get_table_path
from pricemill.sources.folders import Folder, Location
from pricemill.sources.tables import Table


class Warehouse:
    """All tables stored under ``root``. Each table is created on first write.

    ``bars``, ``universe_raw`` and ``action_log`` are the source of truth. ``universe`` is derived from
    the last two, so a retry can never apply an adjustment factor twice.
    """

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = Folder.at(spark, root)
        self.tables: dict[str, Table] = {}

        self.archive_ledger = self._declare(
            "archive_ledger",
            schemas.ARCHIVE_LEDGER_SCHEMA,
            schemas.ARCHIVE_LEDGER_SCHEMA.names,
        )
        self.unpacked_files = self._declare(
            "unpacked_files", schemas.LANDED_FILES_SCHEMA, ["landing", "source_file"]
        )
        self.bars = self._declare("bars", schemas.BARS_SCHEMA, BAR_KEY, "trade_date")
        self.bars_history = self._declare(
            "bars_history", schemas.BARS_HISTORY_SCHEMA, (), "trade_date"
        )
        self.header_warnings = self._declare(
            "header_warnings", schemas.HEADER_WARNINGS_SCHEMA, ["source_file"]
        )
        self.file_ledger = self._declare(
            "file_ledger", schemas.FILE_LEDGER_SCHEMA, ["source_file"]
        )
        self.watermarks = self._declare(
            "watermarks", schemas.WATERMARKS_SCHEMA, ["last_crawled_date"]
        )
        self.rejects = self._declare(
            "rejects",
            schemas.REJECTS_SCHEMA,
            [*ROW_KEY, "error_reason", "raw_row_json"],
        )
        self.announcement_rejects = self._declare(
            "announcement_rejects", schemas.REJECTS_SCHEMA, self.rejects.key
        )
        self.reject_outcomes = self._declare(
            "reject_outcomes", schemas.REJECT_OUTCOMES_SCHEMA, ROW_KEY
        )
        self.members = self._declare("members", schemas.MEMBERS_SCHEMA, ["symbol"])
        self.universe_raw = self._declare(
            "universe_raw", schemas.UNIVERSE_RAW_SCHEMA, BAR_KEY, "trade_date"
        )
        self.universe = self._declare(
            "universe", schemas.UNIVERSE_SCHEMA, BAR_KEY, "trade_date"
        )
        self.action_plan = self._declare(
            "action_plan", schemas.ACTION_PLAN_SCHEMA, ROW_KEY
        )
        self.action_log = self._declare(
            "action_log", schemas.ACTION_LOG_SCHEMA, ACTION_KEY
        )

        self.sourced_bars = self._declare(
            "sourced_bars", schemas.BARS_WITH_SOURCE_SCHEMA, BAR_KEY, "trade_date"
        )
        self.load_monitor = self._declare(
            "load_monitor", schemas.LOAD_MONITOR_SCHEMA, ["source_file"]
        )
        self.extremes_board = self._declare(
            "extremes_board", schemas.EXTREMES_BOARD_SCHEMA, ["symbol"]
        )
        self.weekly_bars = self._declare(
            "weekly_bars",
            schemas.WEEKLY_BARS_SCHEMA,
            ["symbol", "week_start"],
            "week_start",
        )

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> "Warehouse":
        """Create a warehouse in the shared scratch directory, initialized from the given tables of a dataset.

        Use it to try out jobs. They write only the data they change, and the source dataset is never modified.
        """
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        for name in table_names:
            warehouse.table(name).adopt(get_table_path(data_dir, name))
        return warehouse

    def table(self, name: str) -> Table:
        """Return the table with the given name."""
        if name not in self.tables:
            raise ValueError(f"no table {name!r}; there are {', '.join(self.tables)}")
        return self.tables[name]

    def import_tables(self, data_dir: str, *table_names: str) -> None:
        """Overwrite the given tables with copies of the dataset's tables of the same names."""
        for name in table_names:
            self.table(name).replace(read_table(self.spark, data_dir, name))

    def create_views(self) -> None:
        """Register each table's current snapshot as a temp view, and ``read_rejects`` as ``all_rejects``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
        self.read_rejects().createOrReplaceTempView("all_rejects")

    def versions(self, *table_names: str) -> dict[str, int]:
        """Return the current version of each given table."""
        return {name: self.table(name).manifest().version for name in table_names}

    def reclaim(self) -> None:
        """Delete the files that were written and later superseded by jobs run through this instance."""
        for table in self.tables.values():
            table.reclaim()

    def read_rejects(self) -> DataFrame:
        """Union the price and announcement rejects, which are stored separately so both loads can run concurrently."""
        return self.rejects.read().union(self.announcement_rejects.read())

    def write_rejects(self, rejects: DataFrame, table: Table | None = None) -> None:
        """Append rejected rows or files to ``table`` with the execution timestamp, skipping those already logged.

        ``table`` defaults to the price rejects. A file-level reject has no row data, so ``raw_timestamp``
        and ``raw_row_json`` are optional.
        """
        table = table or self.rejects
        new_rejects = create_empty_df(self.spark, schemas.REJECTS_SCHEMA).unionByName(
            rejects, allowMissingColumns=True
        )
        new_rejects = new_rejects.fillna({"raw_row_json": ""})
        if not table.is_empty():
            new_rejects = materialize(new_rejects)
            if new_rejects.isEmpty():
                return
            # The log grows without bound, so semi-join first to shuffle only the entries for these source files.
            new_rejects = find_new_rows(
                semi_join_on_column(table.read(), new_rejects, "source_file"),
                new_rejects,
                table.key,
            )
        table.append(new_rejects.withColumn("execution_timestamp", current_timestamp()))

    def _declare(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        date_column: str | None = None,
    ) -> Table:
        self.tables[name] = Table(
            self.spark, self.root / name, schema, key, date_column
        )
        return self.tables[name]
