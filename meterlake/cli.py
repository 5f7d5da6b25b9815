"""Command-line interface with one subcommand per job, run against the lake given by ``--lake``."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning.prices import DEFAULT_RULES, PayloadRules
from meterlake.jobs.catch_up import catch_up
from meterlake.jobs.database_import import import_database
from meterlake.jobs.migration import migrate
from meterlake.jobs.price_load import rebuild_prices, replay_quarantine
from meterlake.jobs.run_due import publish_reports, run_due
from meterlake.jobs.trip_load import MonthResult, backfill, load_month
from meterlake.session import build_session
from meterlake.sources import event_files
from meterlake.sources.database import Database
from meterlake.sources.inbox import stream_inbox
from meterlake.sources.intake_logs import find_receipt
from meterlake.sources.lake import Lake
from meterlake.sources.snapshot import RESTORABLE_TABLES, Snapshot
from meterlake.sources.trip_files import find_deliveries, stream_deliveries
from meterlake.streaming import runner
from meterlake.streaming.aggregates import HourlyPrices, IntakeHealth, LatestPrice
from meterlake.streaming.alerts import PriceAlerts
from meterlake.streaming.distinct_totals import ProductSales, ZoneHourDemand
from meterlake.streaming.live_load import load_waiting_messages, start_live
from meterlake.streaming.sessions import CustomerSessions
from meterlake.streaming.views import LiveView

# JDBC URLs may contain passwords, so read them from the environment instead of CLI arguments.
JDBC_URL_VARIABLE = "METERLAKE_JDBC_URL"
IMPORT_URL_VARIABLE = "METERLAKE_IMPORT_JDBC_URL"

_PRICE_VIEWS = (LatestPrice, HourlyPrices, PriceAlerts, CustomerSessions)
_VIEWS = {
    view.name: view
    for view in (*_PRICE_VIEWS, ProductSales, IntakeHealth, ZoneHourDemand)
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    url = os.environ.get(JDBC_URL_VARIABLE)
    lake = Lake.at(
        spark or build_session(arguments.master),
        arguments.lake,
        catalog_database=arguments.database,
        gold_database=Database(url) if url else None,
    )
    try:
        arguments.run(lake, arguments)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _init(lake: Lake, arguments: Arguments) -> None:
    """Create any missing tables."""
    lake.create_tables()


def _migrate(lake: Lake, arguments: Arguments) -> None:
    """Add missing columns to tables with an older schema."""
    for table, columns in migrate(lake).items():
        print(
            f"{table}: " + (f"added {', '.join(columns)}" if columns else "up to date")
        )


def _restore(lake: Lake, arguments: Arguments) -> None:
    """Restore a snapshot folder into an empty lake."""
    snapshot = Snapshot(lake.spark, arguments.snapshot)
    snapshot.restore(lake, *arguments.tables, trust_times=arguments.trust_times)


def _import_database(lake: Lake, arguments: Arguments) -> None:
    """Import missing Gold and audit rows from a relational database."""
    url = os.environ.get(IMPORT_URL_VARIABLE)
    if not url:
        raise ValueError(f"Put the database's JDBC URL in {IMPORT_URL_VARIABLE}.")
    for table, count in import_database(lake, Database(url)).items():
        print(f"{table}: {count} rows imported")


def _load_trips(lake: Lake, arguments: Arguments) -> None:
    """Load one month's trip file."""
    _print_month(load_month(lake, arguments.file, arguments.periodo, arguments.force))


def _backfill(lake: Lake, arguments: Arguments) -> None:
    """Backfill pending months from a folder of trip files with YYYY-MM in their names."""
    for result in backfill(
        lake, find_deliveries(lake.spark, arguments.folder), arguments.force
    ):
        _print_month(result)


def _live(lake: Lake, arguments: Arguments) -> None:
    """Ingest messages from an inbox folder (one message body per file) into Gold."""
    messages_df = stream_inbox(lake.spark, arguments.inbox)
    if arguments.every:
        runner.finish(*start_live(lake, messages_df, arguments.every, arguments.rules))
    else:
        load_waiting_messages(lake, messages_df, arguments.rules)


def _receipt(lake: Lake, arguments: Arguments) -> None:
    """Print the stored receipt for a message as JSON."""
    receipt_df = find_receipt(lake, arguments.message_id, arguments.day).drop(
        "dt", "hour"
    )
    row = receipt_df.selectExpr("to_json(struct(*))").first()
    print(row[0] if row else "no such message has been taken in")


def _view(lake: Lake, arguments: Arguments) -> None:
    """Refresh a live view and show its first rows, or refresh it continuously."""
    lake.create_tables()
    view = _VIEWS[arguments.name](lake)
    runner.finish(
        view.start(_read_view_stream(view, arguments.folder), arguments.every)
    )
    view.read().show(truncate=False)


def _catch_up(lake: Lake, arguments: Arguments) -> None:
    """Load Bronze event files not yet fully processed by a catch-up run."""
    print(catch_up(lake, arguments.rules) or "no files are pending")


def _rebuild_prices(lake: Lake, arguments: Arguments) -> None:
    """Rebuild this lake's empty price table from a source lake's Bronze files."""
    source_lake = Lake.at(lake.spark, arguments.source) if arguments.source else lake
    lines_df = event_files.read_bronze(source_lake)
    print(
        rebuild_prices(
            lake, lines_df, event_files.get_line_sort_keys(), arguments.rules
        )
    )


def _replay(lake: Lake, arguments: Arguments) -> None:
    """Reprocess quarantined events into Gold using the rules given with --rules."""
    print(replay_quarantine(lake, arguments.rules))


def _publish(lake: Lake, arguments: Arguments) -> None:
    """Refresh the dashboard datasets."""
    lake.create_tables()
    print("published " + ", ".join(publish_reports(lake)))


def _run_due(lake: Lake, arguments: Arguments) -> None:
    """Run all loads that are due, then refresh the dashboard datasets."""
    deliveries = find_deliveries(lake.spark, arguments.trips) if arguments.trips else []
    messages_df = stream_inbox(lake.spark, arguments.inbox) if arguments.inbox else None
    print(
        "published "
        + ", ".join(run_due(lake, deliveries, messages_df, arguments.rules))
    )


def _sql(lake: Lake, arguments: Arguments) -> None:
    """Show the first rows of a Spark SQL query over the Gold and audit tables."""
    lake.create_tables()
    lake.sql(arguments.query).show(arguments.rows, truncate=False)


def _read_view_stream(view: LiveView, source_dir: str | None) -> DataFrame:
    if isinstance(view, ProductSales):
        return event_files.stream_bronze(view.lake)
    if isinstance(view, _PRICE_VIEWS):
        return view.lake.prices.stream()
    if not source_dir:
        raise ValueError(f"{view.name} needs --folder.")
    read_stream = stream_inbox if isinstance(view, IntakeHealth) else stream_deliveries
    return read_stream(view.lake.spark, source_dir)


def _print_month(result: MonthResult) -> None:
    print(
        f"{result.periodo}: {'skipped, loaded before' if result.skipped else result.counters}"
    )


def _read_rules(path: str) -> PayloadRules:
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    field_aliases = {
        key: tuple(value) for key, value in settings.items() if isinstance(value, list)
    }
    return PayloadRules(**settings | field_aliases)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Run a job on a lake."
    )
    parser.add_argument("--lake", required=True, help="the lake's root folder")
    parser.add_argument(
        "--database", help="the catalog database to register its tables in"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rules",
        type=_read_rules,
        default=DEFAULT_RULES,
        help="a JSON file that replaces some of the payload field names",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Lake, Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", _init)
    add_command("migrate", _migrate)

    restore_parser = add_command("restore", _restore)
    restore_parser.add_argument("snapshot")
    restore_parser.add_argument(
        "--tables", nargs="+", choices=RESTORABLE_TABLES, default=RESTORABLE_TABLES
    )
    restore_parser.add_argument(
        "--trust-times",
        action="store_true",
        help="the rows' times were read by this library's rules, so loads may prune by them",
    )

    add_command("import-database", _import_database)

    load_trips_parser = add_command("load-trips", _load_trips)
    load_trips_parser.add_argument("file")
    load_trips_parser.add_argument("periodo", help="the file's month, as YYYY-MM")
    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("folder")
    for batch_parser in (load_trips_parser, backfill_parser):
        batch_parser.add_argument(
            "--force", action="store_true", help="load finished months too"
        )

    live_parser = add_command("live", _live)
    live_parser.add_argument("inbox")
    view_parser = add_command("view", _view)
    view_parser.add_argument("name", choices=_VIEWS)
    view_parser.add_argument(
        "--folder", help="the inbox or the trip files, for the views that read them"
    )
    for stream_parser in (live_parser, view_parser):
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '30 seconds'"
        )

    receipt_parser = add_command("receipt", _receipt)
    receipt_parser.add_argument("message_id", type=int)
    receipt_parser.add_argument(
        "--day", help="its UTC day of arrival, to search only that"
    )

    add_command("catch-up", _catch_up)
    rebuild_parser = add_command("rebuild-prices", _rebuild_prices)
    rebuild_parser.add_argument(
        "--source", help="the lake whose Bronze is read; by default this one"
    )
    add_command("replay-quarantine", _replay)
    add_command("publish", _publish)

    run_due_parser = add_command("run-due", _run_due)
    run_due_parser.add_argument("--trips", help="the folder of trip files")
    run_due_parser.add_argument("--inbox", help="the folder of messages")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    return parser
