"""Command-line interface with one subcommand per job."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from curbline.functions.projection import Geographic, LambertConformalConic, Projection
from curbline.operators.cleaning import enrich_valid_trips
from curbline.operators.csv_lines import year_pattern
from curbline.plans.backfill import backfill_years
from curbline.plans.cleaning import (
    quarantine_rejected_trips,
    run_cleaning_job,
    write_clean_trips,
)
from curbline.plans.dashboard import refresh_dashboard
from curbline.plans.monthly_load import MonthlyLoad, describe_partitions
from curbline.plans.revisions import merge_revisions, stage_trips
from curbline.plans.settlement import reconcile_clean_trips
from curbline.plans.staging import run_feature_job, stage_inferred_csv
from curbline.queries.catalog import all_queries
from curbline.session import build_session
from curbline.settings import DateRange, Rules, Selection
from curbline.sources.codes import CodeLists
from curbline.sources.csv_files import read_csv_lines
from curbline.sources.geojson import scan_zones
from curbline.sources.parquet import publish, scan_parquet
from curbline.sources.tables import Tables
from curbline.streaming import ingest, reports

_OPTIONS = {
    "--query": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see list",
    },
    "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--csv": {"required": True, "help": "folder of headed CSV files"},
    "--codes": {"help": "folder with the code lists (default: the standard lists)"},
    "--pattern": {"help": "glob of the files to read (default: *<year>*.csv)"},
    "--year": {"type": int, "default": Rules.year},
    "--min-fare": {"type": float, "default": Rules.min_fare},
    "--meter-miles": {"type": float, "default": Rules.meter_miles},
    "--max-passengers": {"type": int, "default": Rules.max_passengers},
    "--min-minutes": {"type": float, "default": Rules.min_minutes},
    "--years": {"type": int, "nargs": "+", "required": True},
    "--rerun": {"action": "store_true", "help": "also run the years that are finished"},
    "--reload": {
        "type": date.fromisoformat,
        "nargs": "*",
        "default": [],
        "metavar": "FILE_MONTH",
    },
    "--staging": {"required": True, "help": "folder for the staged table"},
    "--output": {"required": True, "help": "folder to write to"},
    "--rejected": {"help": "folder for the rejected trips (default: do not keep them)"},
    "--clean": {"required": True, "help": "folder of the clean table"},
    "--zones": {
        "required": True,
        "help": "zone shapes: Parquet, or line-delimited *.geojson",
    },
    "--projection": {
        "default": "{}",
        "help": "'degrees', or the fields of a LambertConformalConic as a JSON object",
    },
    "--zoom": {
        "type": float,
        "help": "thin the outlines for this map zoom (default: keep all)",
    },
    "--vendors": {"nargs": "*", "help": "vendor labels (default: any)"},
    "--payments": {
        "nargs": "*",
        "default": Selection.payments,
        "help": "payment labels",
    },
    "--any-payment": {"dest": "payments", "action": "store_const", "const": None},
    "--passengers": {"type": int, "nargs": 2, "default": Selection.passengers},
    "--dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last pickup date",
    },
    "--every": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--job": {
        "required": True,
        "choices": [
            "clean",
            "dedupe",
            "revisions",
            "quality",
            "income",
            "demand",
            "spells",
        ],
    },
}


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a predefined query."""
    all_queries()[args.query](spark, args.data).show(truncate=40)


def save(spark: SparkSession, args: Namespace) -> None:
    """Write the full result of a predefined query as Parquet."""
    publish(all_queries()[args.query](spark, args.data), args.output)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Write the clean table from a data folder's raw trips."""
    tables = Tables(spark, args.data)
    rules = _build_rules(args)
    write_clean_trips(tables.raw, tables.codes, args.output, rules, keep=["trip_id"])
    if args.rejected:
        quarantine_rejected_trips(tables.raw, tables.codes, args.rejected, rules)


def clean_csv(spark: SparkSession, args: Namespace) -> None:
    """Stage, profile, audit and clean one year's CSV files."""
    lines = read_csv_lines(spark, args.csv, _resolve_pattern(args))
    codes = _codes(spark, args)
    result = run_cleaning_job(
        lines, codes, "*", args.year, args.staging, args.output, _build_rules(args)
    )
    for name in ("summary", "audits", "shapes"):
        result.reports[name].show(truncate=False)


def stage_csv(spark: SparkSession, args: Namespace) -> None:
    """Stage all columns of the matching CSV files with an inferred schema."""
    lines = read_csv_lines(spark, args.csv, _resolve_pattern(args))
    stage_inferred_csv(lines, "*", args.output).printSchema()


def settle(spark: SparkSession, args: Namespace) -> None:
    """Reconcile clean trips, writing duplicates, cancelled pairs and near-duplicates separately."""
    tables = Tables(spark, args.data)
    summary = reconcile_clean_trips(
        tables.raw, tables.codes, args.output, _build_rules(args)
    )
    summary.orderBy("pu_year", "pu_month", "fate").show(100)


def features(spark: SparkSession, args: Namespace) -> None:
    """Write the raw CSV trips for a pickup year, with basic features added."""
    lines = read_csv_lines(spark, args.csv, _resolve_pattern(args))
    publish(run_feature_job(lines, "*", args.year), args.output)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Stage and clean the CSV files for multiple years."""
    lines = read_csv_lines(spark, args.csv, "*.csv")
    codes = _codes(spark, args)
    backfill_years(
        lines, codes, args.years, args.output, _build_rules(args), args.rerun
    ).show()


def load_months(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new monthly batches into a partitioned clean table."""
    tables = Tables(spark, args.data)
    loader = MonthlyLoad(tables.raw, tables.codes, args.output, _build_rules(args))
    for month in args.reload:
        loader.load(month)
    describe_partitions(loader.run()).orderBy("pu_year", "pu_month").show()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge revisions into the staged trips, staging the trips first if needed."""
    tables = Tables(spark, args.data)
    merge_revisions(stage_trips(tables.raw, args.output), tables.read("trip_revisions"))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the five dashboard panels for the selected filters."""
    read_shapes = scan_zones if args.zones.endswith(".geojson") else scan_parquet
    dates = DateRange(*args.dates) if args.dates else None
    selection = Selection(args.vendors, args.payments, tuple(args.passengers), dates)
    shapes = read_shapes(spark, args.zones)
    view_args = selection, _build_projection(args), args.zoom
    refresh_dashboard(spark, args.clean, shapes, args.output, *view_args).show()


def watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Stage new CSV files from a landing folder."""
    csv_stream = ingest.watch_landing_folder(spark, args.csv, _resolve_pattern(args))
    ingest.stream_csv_staging(csv_stream, args.output, args.every).awaitTermination()
    ingest.summarise_staged_files(spark, args.output).show(truncate=False)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table with new trips or revisions."""
    tables = Tables(spark, args.data)
    rules = _build_rules(args)
    raw = tables.stream("raw_trips")
    codes = tables.codes
    sink_options = {"table_dir": args.output, "every": args.every}
    match args.job:
        case "clean":
            query = ingest.stream_clean_trips(raw, codes, rules=rules, **sink_options)
        case "dedupe":
            query = ingest.stream_dedupe_trips(raw, **sink_options)
        case "revisions":
            revisions = tables.stream("trip_revisions")
            query = ingest.stream_apply_revisions(
                tables.raw, revisions, codes, rules=rules, **sink_options
            )
        case "quality":
            query = reports.stream_quality_counts(
                raw, codes, rules=rules, **sink_options
            )
        case "income":
            query = reports.stream_income_report(
                enrich_valid_trips(raw, codes, rules), **sink_options
            )
        case "demand":
            query = reports.stream_zone_demand_windows(
                enrich_valid_trips(raw, codes, rules), **sink_options
            )
        case "spells":
            query = reports.stream_zone_busy_spells(
                enrich_valid_trips(raw, codes, rules), **sink_options
            )
    query.awaitTermination()


_THRESHOLD_OPTIONS = [
    "--min-fare",
    "--meter-miles",
    "--max-passengers",
    "--min-minutes",
]
_FILTER_OPTIONS = [
    "--vendors",
    "--payments",
    "--any-payment",
    "--passengers",
    "--dates",
]
_COMMANDS = {
    show: ["--query", "--data"],
    save: ["--query", "--data", "--output"],
    clean: ["--data", "--year", "--output", "--rejected", *_THRESHOLD_OPTIONS],
    clean_csv: [
        "--csv",
        "--pattern",
        "--year",
        "--staging",
        "--output",
        "--codes",
        *_THRESHOLD_OPTIONS,
    ],
    stage_csv: ["--csv", "--pattern", "--year", "--output"],
    settle: ["--data", "--year", "--output", *_THRESHOLD_OPTIONS],
    features: ["--csv", "--pattern", "--year", "--output"],
    backfill: [
        "--csv",
        "--years",
        "--output",
        "--codes",
        "--rerun",
        *_THRESHOLD_OPTIONS,
    ],
    load_months: ["--data", "--year", "--output", "--reload", *_THRESHOLD_OPTIONS],
    merge: ["--data", "--output"],
    dashboard: [
        "--clean",
        "--zones",
        "--projection",
        "--zoom",
        "--output",
        *_FILTER_OPTIONS,
    ],
    watch_csv: ["--csv", "--pattern", "--year", "--output", "--every"],
    stream: ["--job", "--data", "--year", "--output", "--every", *_THRESHOLD_OPTIONS],
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        prog="curbline", description="Clean and report on taxi trip records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    args.run(build_session(), args)


def _build_rules(args: Namespace) -> Rules:
    return Rules(
        **{f.name: getattr(args, f.name) for f in fields(Rules) if f.name in args}
    )


def _build_projection(args: Namespace) -> Projection:
    if args.projection == "degrees":
        return Geographic()
    return LambertConformalConic(**json.loads(args.projection))


def _resolve_pattern(args: Namespace) -> str:
    return args.pattern or year_pattern(args.year)


def _codes(spark: SparkSession, args: Namespace) -> CodeLists:
    return Tables(spark, args.codes).codes if args.codes else CodeLists.standard(spark)
