"""Run one of frostdock's jobs. Every job can be stopped at any point and started again."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from frostdock.periods import Month, Period, RunClock
from frostdock.plans.costing import jobs as costing
from frostdock.plans.loads import history, repair
from frostdock.plans.loads.outcomes import Outcome
from frostdock.plans.loads.rebuild import rebuild_table
from frostdock.plans.publishing.views import Deployment, deploy_views
from frostdock.plans.workforce.plant_activity import rebuild_report
from frostdock.queries import discover_queries
from frostdock.session import STREAMING_SETTINGS, build_session
from frostdock.sources.landing import LandingZone
from frostdock.sources.tables import StoredTable
from frostdock.sources.warehouse import Warehouse
from frostdock.streaming import (
    image_acceptance,
    line_match,
    net_hours,
    positions,
    sessions,
    throughput,
)
from frostdock.streaming.batches import read_input_stream
from frostdock.streaming.loads import start_history_load

HISTORIES = {"orders": history.ORDER_HISTORY, "moves": history.LOCATION_HISTORY}
REPAIRS = {"inventory": repair.INVENTORY_REPAIR, "locations": repair.LOCATION_REPAIR}

# Each streaming job with the input tables that it takes, in order.
STREAMS = {
    "net-hours": (net_hours.start, ["task_history"]),
    "throughput": (throughput.start, ["task_history"]),
    "sessions": (sessions.start, ["task_history"]),
    "line-match": (line_match.start, ["task_details", "task_history"]),
    "positions": (positions.start, ["locate_feed"]),
    "image-acceptance": (image_acceptance.start, ["image_tasks"]),
}

EXIT_REFUSED = 3

Command = Callable[[SparkSession, Namespace], int | None]

_SHARED_OPTIONS = {
    "--data": {
        "required": True,
        "help": "the folder of the input tables, or catalog:NAMESPACE for tables in the catalog",
    },
    "--landing": {
        "required": True,
        "help": "the folder that holds a landing folder per feed",
    },
    "--table": {"required": True, "help": "the folder of the stored table"},
    "--output": {"required": True, "help": "the folder under which results are stored"},
    "--now": {
        "type": RunClock.parse,
        "help": "the run's clock in ISO form; New York time if it has no offset (default: now)",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: run once)"
    },
}


def load(spark: SparkSession, args: Namespace) -> int | None:
    """Merge one landing file, or all new ones, into a history table. A refusal exits with 3."""
    target = HISTORIES[args.history]
    zone = LandingZone(spark, args.landing, target.feed)
    if args.file:
        outcome = history.load_file(
            target, zone, args.file, args.table, _get_run_clock(args), args.again
        )
        outcomes = {args.file: outcome}
    else:
        outcomes = history.load_new_files(
            target, zone, args.table, _get_run_clock(args)
        )
    for file_name, outcome in outcomes.items():
        print(file_name, outcome)
    return EXIT_REFUSED if Outcome.REFUSED in outcomes.values() else None


def watch(spark: SparkSession, args: Namespace) -> None:
    """Merge landing files into a history table as they arrive."""
    target = HISTORIES[args.history]
    zone = LandingZone(spark, args.landing, target.feed)
    query = start_history_load(
        target, zone, args.table, lambda: _get_run_clock(args), args.every
    )
    query.awaitTermination()


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Restore a history table from the archive of all its landing files."""
    target = HISTORIES[args.history]
    rebuild_table(
        target,
        _get_warehouse(spark, args).table(target.feed.name),
        args.table,
        _get_run_clock(args),
    )


def set_up(spark: SparkSession, args: Namespace) -> None:
    """Make a full extract the content of the inventory or location fact table."""
    target = REPAIRS[args.fact]
    extract = LandingZone(spark, args.landing, target.feed).read(args.file)
    repair.initialize_fact_table(target, extract, args.table)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Repair the inventory or location fact table from a backup snapshot."""
    target = REPAIRS[args.fact]
    zone = LandingZone(spark, args.landing, target.feed)
    repair.run_repair(
        target, zone, args.file, args.table, tuple(args.window), _get_run_clock(args)
    )


def cost_wms(spark: SparkSession, args: Namespace) -> None:
    """Turn one month of WMS tasks into hours and wages per worker and activity."""
    period = Period.month(args.year, args.month)
    costing.run_employee_costing(
        costing.WMS, _get_warehouse(spark, args), args.output, period
    )


def cost_ewm(spark: SparkSession, args: Namespace) -> None:
    """Turn one month of EWM tasks into hours and wages per worker and activity."""
    closed_at = args.closed_at and args.closed_at.wall_time
    system = costing.configure_ewm_rules(
        args.count_bulk_picks, args.inflate_replenishments, closed_at
    )
    period = Period.month(args.year, args.month)
    costing.run_employee_costing(
        system, _get_warehouse(spark, args), args.output, period
    )


def cost_customers(spark: SparkSession, args: Namespace) -> None:
    """Spread one month of stored WMS employee wages over customers."""
    period = Period.month(args.year, args.month)
    costing.run_customer_costing(_get_warehouse(spark, args), args.output, period)


def cost_ewm_customers(spark: SparkSession, args: Namespace) -> None:
    """Spread one month of stored EWM employee wages over customers."""
    period = Period.month(args.year, args.month)
    costing.run_ewm_customer_costing(_get_warehouse(spark, args), args.output, period)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Run both systems' employee costings for a range of months."""
    warehouse = _get_warehouse(spark, args)
    period = Period(args.first, args.last)
    costing.run_backfill(
        warehouse, args.output, args.run_id, period, args.months_per_step
    )


def plant_activity(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the trailing-year activity report of the automated plants."""
    today = args.today or RunClock.now().today
    rebuild_report(_get_warehouse(spark, args), args.moves, args.table, today)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current as files are added to the folders of its input tables."""
    start, tables = STREAMS[args.job]
    inputs = (read_input_stream(spark, args.arrivals, table) for table in tables)
    start(*inputs, args.table, args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write them all to a new Parquet folder."""
    result = discover_queries()[args.name](spark, args.folder)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(truncate=False)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the current rows of a stored table to a new folder of plain Parquet."""
    StoredTable(spark, args.table).read().write.parquet(args.to)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Give a stored table a name in the catalog, which every later job keeps current."""
    table = StoredTable(spark, args.table)
    if not table.exists():
        raise FileNotFoundError(f"no table has been written to {table.path}")
    table.publish(f"{args.namespace}.{args.name or table.path.rpartition('/')[2]}")


def publish_views(spark: SparkSession, args: Namespace) -> int | None:
    """Define the ledger and photo reports as permanent views. A refusal exits with 3."""
    outcomes = deploy_views(spark, args.namespace, args.today or RunClock.now().today)
    for view, outcome in outcomes.items():
        print(view, outcome)
    return EXIT_REFUSED if Deployment.REFUSED in outcomes.values() else None


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a stored table no longer uses. No job deletes them."""
    for path in StoredTable(spark, args.table).superseded_folders():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="frostdock", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, *shared: str, **settings: object) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **settings
        )
        command.set_defaults(run=run)
        for option in shared:
            command.add_argument(option, **_SHARED_OPTIONS[option])
        return command

    loading = add(load, "--landing", "--table", "--now")
    loading.add_argument(
        "--file", help="the landing file's name (default: all new files)"
    )
    loading.add_argument(
        "--again", action="store_true", help="load --file even if it is not new"
    )
    watching = add(watch, "--landing", "--table", "--now", "--every")
    for command in (loading, watching, add(rebuild, "--data", "--table", "--now")):
        command.add_argument("history", choices=HISTORIES)

    setting_up = add(set_up, "--landing", "--table")
    repairing = add(reconcile, "--landing", "--table", "--now")
    repairing.add_argument(
        "--window",
        required=True,
        nargs=2,
        type=int,
        metavar="YYMMDD",
        help="the first and last maintenance date of the rows that may be quarantined",
    )
    for command in (setting_up, repairing):
        command.add_argument("fact", choices=REPAIRS)
        command.add_argument("--file", required=True, help="the landing file's name")

    monthly = (cost_wms, cost_ewm, cost_customers, cost_ewm_customers)
    wms, ewm, *customers = (add(run, "--data", "--output") for run in monthly)
    for rule in ("--count-bulk-picks", "--inflate-replenishments"):
        ewm.add_argument(rule, action="store_true", help="apply this earlier rule")
    ewm.add_argument(
        "--closed-at",
        type=RunClock.parse,
        help="when the month was closed, which decides the inflation (default: at its end)",
    )
    for command in (wms, ewm, *customers):
        command.add_argument("--year", required=True, type=int)
        command.add_argument("--month", required=True, type=int, choices=range(1, 13))

    filling = add(backfill, "--data", "--output")
    filling.add_argument(
        "--run-id", required=True, help="give the same id to resume a stopped run"
    )
    filling.add_argument(
        "--first", type=Month.parse, metavar="YYYY-MM", help="default: no limit"
    )
    filling.add_argument(
        "--last", type=Month.parse, metavar="YYYY-MM", help="default: no limit"
    )
    filling.add_argument("--months-per-step", type=int, default=costing.MONTHS_PER_STEP)

    report = add(plant_activity, "--data", "--table")
    report.add_argument(
        "--moves", required=True, help="the folder of the stored location history"
    )
    naming = add(publish, "--table")
    deploying = add(publish_views)
    naming.add_argument("--name", help="default: the name of the table's folder")
    for command in (naming, deploying):
        command.add_argument(
            "--namespace", required=True, help="an existing schema of the catalog"
        )
    for command in (report, deploying):
        command.add_argument("--today", type=date.fromisoformat, metavar="YYYY-MM-DD")

    streaming = add(stream, "--table", "--every")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--arrivals", required=True, help="the folder of the input tables"
    )

    queries = discover_queries()
    menu = "\n".join(
        f"{name}\n    {inspect.getdoc(run)}" for name, run in queries.items()
    )
    querying = add(
        query, epilog=menu, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    querying.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    querying.add_argument("folder", help="the folder of the input tables")
    querying.add_argument("--to", help="a folder that does not exist yet")

    exporting = add(export, "--table")
    exporting.add_argument(
        "--to", required=True, help="a folder that does not exist yet"
    )
    add(superseded, "--table")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("frostdock").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=STREAMING_SETTINGS
    )
    return args.run(spark, args) or 0


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.data.startswith("catalog:"):
        return Warehouse.in_catalog(spark, args.data.removeprefix("catalog:"))
    return Warehouse.in_folder(spark, args.data)


def _get_run_clock(args: Namespace) -> RunClock:
    return args.now or RunClock.now()
