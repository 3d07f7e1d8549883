"""Command-line interface. Run with ``python -m tillwatch <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillwatch import catalog
from tillwatch.functions.dates import DateRange
from tillwatch.plans.models.activation import predict_activation
from tillwatch.plans.models.inactivity import predict_inactivity
from tillwatch.plans.models.renewal import predict_renewals
from tillwatch.plans.models.uplift import predict_uplift
from tillwatch.plans.quality.roster_checks import validate_roster
from tillwatch.plans.quality.sales_checks import screen_sales
from tillwatch.plans.reports import publish
from tillwatch.plans.reports.acquisition import (
    extract_and_publish,
    extract_new_merchants,
)
from tillwatch.plans.reports.backfill import backfill_history
from tillwatch.plans.reports.export import export_published
from tillwatch.plans.reports.repaired import write_repaired_roster
from tillwatch.plans.upkeep.database_extract import (
    extract_paid_sales,
    fetch_stores,
    fetch_window,
)
from tillwatch.plans.upkeep.merchant_days import update_merchant_daily_totals
from tillwatch.plans.upkeep.nightly import run_nightly_batch
from tillwatch.plans.upkeep.roster_merge import merge_acquisitions, upsert_roster_edits
from tillwatch.plans.upkeep.sales_load import IncrementalSalesTable
from tillwatch.plans.upkeep.sales_merge import merge_sales_changes
from tillwatch.plans.upkeep.sheets import ingest_worksheets, publish_worksheets
from tillwatch.plans.upkeep.status_history import StatusHistory
from tillwatch.session import build_session
from tillwatch.settings import Settings
from tillwatch.sources import schemas
from tillwatch.sources.csv_files import read_roster_csv
from tillwatch.sources.database import CONFIG_PREFIX, Database
from tillwatch.sources.sinks import write_snapshot
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import materialize
from tillwatch.streaming.cohorts import CohortActivity, OnboardingFunnel, ReportHistory
from tillwatch.streaming.feed_health import ArrivalMonitor, SalesCorrections
from tillwatch.streaming.payments import NewMerchants, SalesAfterPayment
from tillwatch.streaming.replay import replay
from tillwatch.streaming.store_days import ActivationDates, DailyTotals, SellingSessions

STREAMS = {
    "activation-dates": ActivationDates,
    "arrival-monitor": ArrivalMonitor,
    "cohort-activity": CohortActivity,
    "daily-totals": DailyTotals,
    "new-merchants": NewMerchants,
    "onboarding-funnel": OnboardingFunnel,
    "report-history": ReportHistory,
    "sales-after-payment": SalesAfterPayment,
    "sales-corrections": SalesCorrections,
    "selling-spells": SellingSessions,
}
MODELS = {
    "activation": predict_activation,
    "inactivity": predict_inactivity,
    "renewal": predict_renewals,
    "uplift": predict_uplift,
}

_Handler = Callable[[Tables, Settings, argparse.Namespace], None]


def _publish(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Overwrite the daily and merchant snapshots and append the cohort report to its history."""
    job = (
        publish.publish_latest_period
        if args.latest_period
        else publish.publish_all_periods
    )
    job(tables, args.out, settings, args.replace_history)


def _publish_sheets(
    tables: Tables, settings: Settings, args: argparse.Namespace
) -> None:
    """Publish directly from raw worksheets, keeping their extra columns in the summary."""
    publish_worksheets(tables, args.out, settings, args.replace_history)


def _run_nightly(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Apply new roster edits and sales changes to the stored tables, then publish from them."""
    run_nightly_batch(tables, args.out, settings)


def _acquire(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Write the roster of merchants who first paid in the three months up to the end date."""
    if args.publish:
        extract_and_publish(tables, args.out, settings, args.replace_history)
    else:
        extract_new_merchants(tables, args.out, settings.run_date)


def _backfill(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Backfill the report history from a start date through the run date."""
    run_dates = DateRange(
        args.first_date or settings.run_dates.first, settings.run_date
    )
    backfill_history(tables, args.out, run_dates, settings)


def _export(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Export the published tables as CSV for spreadsheets."""
    export_published(publish.ReportFolder(tables.spark, args.out, args.edition))


def _fetch_sales(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Extract roster stores' paid sales in the reporting window from the configured database."""
    database = Database.from_config(tables.spark.conf.getAll)
    extract_paid_sales(tables, database, args.out, settings)


def _load_sales(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Incrementally load new rows into the date-partitioned copy of the sales table."""
    IncrementalSalesTable(tables.spark, f"{args.out}/sales_copy").load(
        tables.sales, args.loaded_before
    )


def _merge_sales(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Merge the change log into the stored sales table."""
    merge_sales_changes(tables, f"{args.out}/merged_sales", compact=args.compact)


def _validate_sales(
    tables: Tables, settings: Settings, args: argparse.Namespace
) -> None:
    """Split the sales into valid and quarantined rows."""
    screen_sales(tables.sales, tables.stores, args.out)


def _ingest_sheets(
    tables: Tables, settings: Settings, args: argparse.Namespace
) -> None:
    """Parse raw worksheets into a typed roster and quarantine invalid rows."""
    ingest_worksheets(tables.roster_sheets, args.out)


def _check_roster(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """List roster entries with data quality issues that affect the report."""
    validate_roster(tables.roster, args.out)


def _repair_roster(
    tables: Tables, settings: Settings, args: argparse.Namespace
) -> None:
    """Write the roster with identifiers and payment months repaired."""
    write_repaired_roster(tables, args.out)


def _edit_roster(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Upsert the support team's edits into the stored roster."""
    upsert_roster_edits(tables, f"{args.out}/stored_roster")


def _extend_roster(
    tables: Tables, settings: Settings, args: argparse.Namespace
) -> None:
    """Merge newly acquired merchants into the stored roster."""
    merge_acquisitions(tables, f"{args.out}/stored_roster", settings.run_date)


def _refresh_days(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Refresh the stored merchant daily totals through the run date."""
    update_merchant_daily_totals(tables, f"{args.out}/merchant_days", settings)


def _extend_statuses(
    tables: Tables, settings: Settings, args: argparse.Namespace
) -> None:
    """Extend the merchant status history through the run date."""
    StatusHistory(tables.spark, f"{args.out}/status_history").extend(tables, settings)


def _stream(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Run a streaming job on the files in a landing directory."""
    job = STREAMS[args.job](tables, f"{args.out}/streams/{args.job}", settings)
    if args.replay:
        replay(job, args.landing)
    if args.every:
        job.follow(
            args.landing, args.every, today=None if "run_date" in args else date.today
        )
    else:
        job.catch_up(args.landing)
    if args.ended:
        job.finish()


def _predict(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Train and save a model, then score the cases that are open as of the run date."""
    scores_df = MODELS[args.model](tables, args.out, settings)
    write_snapshot(scores_df, f"{args.out}/{args.model}_scores")


def _query(tables: Tables, settings: Settings, args: argparse.Namespace) -> None:
    """Run a named query on the data directory and write its result as Parquet."""
    result_df = catalog.run_query(args.name, tables.spark, args.data, settings)
    write_snapshot(result_df, f"{args.out}/{args.name}")


def _rule_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--out", required=True, help="folder under which all outputs are kept"
    )
    group = parser.add_argument_group(
        "dates and rules", argument_default=argparse.SUPPRESS
    )
    group.add_argument(
        "--run-date",
        "--end-date",
        "--last-date",
        type=date.fromisoformat,
        help="last day to look at (default: today)",
    )
    group.add_argument(
        "--history-start", type=date.fromisoformat, help="first day with sales"
    )
    group.add_argument(
        "--lookback-days", type=int, help="window days before the run date"
    )
    group.add_argument("--max-low-sales", type=int, help="most orders on a low day")
    group.add_argument(
        "--min-low-days", type=int, help="fewest low days of an inactive merchant"
    )
    group.add_argument(
        "--max-few-products", type=int, help="most products of an unstocked merchant"
    )
    group.add_argument(
        "--corrected", action="store_true", help="use the corrected counting rules"
    )
    return parser


def _input_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("inputs")
    group.add_argument(
        "--data", help="folder that holds <table>.parquet for each input"
    )
    for table in schemas.BY_TABLE:
        group.add_argument(
            f"--{table.replace('_', '-')}", metavar="PATH", help=f"read {table} here"
        )
    group.add_argument(
        "--roster-csv", metavar="PATH", help="read the roster from CSV exports"
    )
    group.add_argument(
        "--crlf", action="store_true", help="the exports' records end in CR LF"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    rule_parser = _rule_options()
    input_parser = _input_options()

    def add_command(name: str, handler: _Handler, *parents: argparse.ArgumentParser):
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name, parents=parents or (rule_parser, input_parser), **help_kwargs
        )
        subparser.set_defaults(handler=handler)
        return subparser

    publish_parser = add_command("publish", _publish)
    acquire_parser = add_command("acquire", _acquire)
    publish_parser.add_argument(
        "--latest-period", action="store_true", help="newest roster period only"
    )
    acquire_parser.add_argument(
        "--publish", action="store_true", help="then report on that roster"
    )
    for subparser in (
        publish_parser,
        acquire_parser,
        add_command("publish-sheets", _publish_sheets),
    ):
        subparser.add_argument(
            "--replace-history",
            action="store_true",
            help="replace the run date's history rows",
        )
        subparser.add_argument(
            "--from-database",
            action="store_true",
            help=f"read sales and stores from the database named by {CONFIG_PREFIX}*",
        )
    add_command("nightly", _run_nightly)
    add_command("backfill", _backfill).add_argument(
        "--first-date", type=date.fromisoformat
    )
    add_command("export", _export).add_argument(
        "--edition", choices=publish.EDITIONS, default=publish.ALL_PERIODS
    )
    add_command("fetch-sales", _fetch_sales)
    add_command("load-sales", _load_sales).add_argument(
        "--loaded-before", type=datetime.fromisoformat
    )
    add_command("merge-sales", _merge_sales).add_argument(
        "--compact", action="store_true", help="then rewrite the table as one full copy"
    )
    add_command("screen-sales", _validate_sales)
    add_command("ingest-sheets", _ingest_sheets)
    add_command("check-roster", _check_roster)
    add_command("repair-roster", _repair_roster)
    add_command("edit-roster", _edit_roster)
    add_command("extend-roster", _extend_roster)
    add_command("refresh-days", _refresh_days)
    add_command("extend-statuses", _extend_statuses)
    add_command("predict", _predict).add_argument("model", choices=MODELS)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder with a subfolder per feed"
    )
    stream_parser.add_argument(
        "--replay", action="store_true", help="first land the stored tables there"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '10 minutes'"
    )
    stream_parser.add_argument(
        "--ended", action="store_true", help="nothing more will come for the run date"
    )

    query_parser = add_command("query", _query, rule_parser)
    query_parser.add_argument("name", choices=catalog.QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet for each input"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    options = {"run_date": date.today(), **vars(args)}
    return Settings(
        **{
            field.name: options[field.name]
            for field in fields(Settings)
            if field.name in options
        }
    )


def _tables(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> Tables:
    options = vars(args)
    sources = {
        table: options[table] for table in schemas.BY_TABLE if options.get(table)
    }
    if options.get("roster_csv"):
        # Parse once, eagerly, so an invalid header fails before any output is overwritten.
        roster_df = read_roster_csv(
            spark, args.roster_csv, "\r\n" if args.crlf else "\n"
        )
        sources["roster"] = materialize(roster_df, "roster")
    if options.get("from_database"):
        database = Database.from_config(spark.conf.getAll)
        sources["sales_daily"] = fetch_window(spark, database, settings)
        sources["stores"] = fetch_stores(spark, database)
    return Tables(spark, args.data, **sources)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name in catalog.QUERIES:
            print(f"{name}: {catalog.describe_query(name)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    settings = _settings(args)
    spark = build_session(f"tillwatch {args.command}")
    args.handler(_tables(spark, settings, args), settings, args)
