"""Command-line interface for running jobs with ``python -m pricemill`` or ``spark-submit``."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricemill.operators import progress, screens
from pricemill.plans import (
    bulk_load,
    corporate_actions,
    downloads,
    end_of_day,
    export,
    indicators,
    ingest,
    universe,
)
from pricemill.schemas import APPROVALS_SCHEMA, HORIZON_WEEKS
from pricemill.session import build_session
from pricemill.sources.warehouse import Warehouse
from pricemill.streaming.corporate_actions import stream_corporate_actions
from pricemill.streaming.feeds import StreamConfig
from pricemill.streaming.ingest import stream_ingest

APPROVALS_HELP = "CSV file or folder with the header symbol,exec_date,answer"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, calling its job with the warehouse and the parsed options as keyword arguments."""
    options = vars(_build_parser().parse_args(argv))
    job, root, output, num_rows, reclaim = (
        options.pop(name) for name in ("job", "root", "output", "rows", "reclaim")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricemill").setLevel(logging.INFO)

    spark = build_session()
    if options.get("approvals"):
        options["approvals"] = spark.read.csv(
            options["approvals"], APPROVALS_SCHEMA, header=True, enforceSchema=False
        )
    if "checkpoint" in options:
        options["schedule"] = StreamConfig(
            options.pop("checkpoint"), options.pop("every")
        )

    warehouse = Warehouse(spark, root)
    result = job(warehouse, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(num_rows, truncate=False)
    if reclaim:
        warehouse.reclaim()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricemill", description="End-of-day share prices on Spark."
    )
    parser.add_argument("--root", required=True, help="folder of the stored tables")
    parser.add_argument(
        "--output", help="new folder for the command's whole result, as Parquet"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print when there is no --output",
    )
    parser.add_argument(
        "--reclaim",
        action="store_true",
        help="at the end, remove what this run wrote and superseded",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        description = job.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    def add_stream_command(
        name: str, job: Callable, source_arg: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, job, source_arg)
        subparser.add_argument(
            "--checkpoint",
            required=True,
            help="folder in which the stream keeps its progress",
        )
        subparser.add_argument(
            "--every",
            help="keep running and look for files this often, such as '5 minutes'",
        )
        subparser.add_argument("--max-files", type=int, help="most files in one batch")
        return subparser

    add_command("import", _import_tables, "data_dir").add_argument("tables", nargs="+")
    fetch_parser = add_command("fetch-range", _fetch_range)
    fetch_parser.add_argument(
        "--today", type=datetime.date.fromisoformat, default=datetime.date.today()
    )
    fetch_parser.add_argument(
        "--start",
        type=datetime.date.fromisoformat,
        help="first date to fetch if nothing is loaded",
    )
    add_command("unpack", downloads.unpack_archives, "downloads", "landing")
    add_command("pending", ingest.list_pending_files, "landing")
    add_command("quarantine", ingest.quarantine_files, "landing")
    add_command("ingest", ingest.ingest_history, "landing").add_argument(
        "--overwrite", action="store_true"
    )
    add_command("ingest-archives", downloads.ingest_archives, "downloads", "landing")
    add_command("replay-rejects", ingest.replay_rejects)
    add_command("bulk-load", bulk_load.bulk_load, "folder")
    add_command("add-members", universe.load_member_list).add_argument(
        "symbols", nargs="+"
    )
    add_command("build-universe", universe.build_universe)
    add_command("rebuild-universe", universe.rebuild_universe)
    add_command("check-announcements", corporate_actions.check_announcements, "folder")
    plan_parser = add_command(
        "plan-actions", corporate_actions.plan_corporate_actions, "folder"
    )
    plan_parser.add_argument("--approvals", help=APPROVALS_HELP)
    apply_parser = add_command(
        "apply-actions", corporate_actions.apply_corporate_actions, "folder"
    )
    add_command("update-indicators", indicators.update_indicators)
    add_command("refresh-changed", indicators.refresh_changed_indicators)
    add_command("refresh-extremes", indicators.refresh_extremes).add_argument(
        "weeks", type=int, choices=HORIZON_WEEKS
    )
    add_command("fill-extremes", indicators.fill_missing_extremes).add_argument(
        "weeks", type=int, choices=HORIZON_WEEKS
    )
    eod_parser = add_command(
        "end-of-day", end_of_day.end_of_day_run, "downloads", "landing", "announcements"
    )
    add_stream_command("watch-prices", stream_ingest, "landing")
    watch_parser = add_stream_command(
        "watch-announcements", stream_corporate_actions, "announcements"
    )
    for subparser in apply_parser, eod_parser, watch_parser:
        subparser.add_argument("--approvals", required=True, help=APPROVALS_HELP)
    add_command("snapshot", _snapshot)
    add_command("near-high", _near_high).add_argument(
        "--threshold", type=float, default=screens.NEAR_HIGH_THRESHOLD
    )
    add_command("sql", _sql, "query")
    add_command("export", _export, "target")
    add_command("compact", _compact, "table")
    return parser


def _import_tables(warehouse: Warehouse, data_dir: str, tables: Sequence[str]) -> None:
    """Initialise warehouse tables from a dataset's Parquet tables with the same names."""
    warehouse.import_tables(data_dir, *tables)


def _fetch_range(
    warehouse: Warehouse, today: datetime.date, start: datetime.date | None
) -> DataFrame:
    """Show the date range that still needs to be downloaded."""
    return progress.get_next_fetch_range(warehouse.watermarks.read(), today, start)


def _snapshot(warehouse: Warehouse) -> DataFrame:
    """Show each member's latest close with its 52-week high and low."""
    return screens.get_latest_snapshot(warehouse.universe.read_last_month())


def _near_high(warehouse: Warehouse, threshold: float) -> DataFrame:
    """Show the members that close near their 52-week high."""
    return screens.screen_near_high(_snapshot(warehouse), threshold)


def _sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query over the warehouse tables."""
    warehouse.create_views()
    return warehouse.spark.sql(query)


def _export(warehouse: Warehouse, target: str) -> DataFrame:
    """Export the stored bars as plain Parquet partitioned by month, and summarise the partitions."""
    return export.export_bars_by_month(warehouse.bars.read(), target)


def _compact(warehouse: Warehouse, table: str) -> DataFrame:
    """Compact a table's small appends and list the directories it no longer references."""
    warehouse.table(table).compact()
    unused_dirs = warehouse.table(table).unused_folders()
    return warehouse.spark.createDataFrame(
        [(uri,) for uri in unused_dirs], "folder string"
    )
