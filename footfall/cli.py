"""CLI with one subcommand per job. Exits with code 1 if a quality gate, parity check or SQL statement fails."""

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import marts
from footfall.operators.quality import Anchors
from footfall.plans import counts, maintenance, modelling
from footfall.plans.analysis import run_analysis
from footfall.plans.dashboard import PANEL_PREFIX, refresh_dashboard
from footfall.plans.gate import GateClosed, check_parity, read_expected_counts, run_gate
from footfall.plans.ingest import ingest_lines
from footfall.plans.loads import GatedDetail, update_category_mart
from footfall.plans.nightly import run_nightly
from footfall.plans.recovery import recover_delivery
from footfall.plans.scripts import StatementFailed, run_script
from footfall.plans.warehouse import Warehouse
from footfall.queries.index import all_queries
from footfall.schema import EVENT_SCHEMA, FEED_SCHEMA
from footfall.session import build_session, session_settings
from footfall.sources import files
from footfall.sources.detail import DETAIL_TABLE, DetailTable
from footfall.sources.metastore import register_release
from footfall.sources.raw import land_lines, get_zone_stats, read_lines, read_raw
from footfall.sources.scratch import temporary_folders
from footfall.sources.sinks import log_preview, write_table
from footfall.streaming.ingest import LiveDetail, RawIngest
from footfall.streaming.marts import (
    HotItems,
    LiveDailyMart,
    LiveUserTotals,
    QualityMonitor,
)
from footfall.streaming.visits import CartFollowUp, LiveVisits
from footfall.window import DEFAULT_WINDOW, WINDOW_CONFIG_KEY, BusinessWindow

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

STREAM_JOBS = {
    "ingest": RawIngest,
    "detail": LiveDetail,
    "daily-mart": LiveDailyMart,
    "user-totals": LiveUserTotals,
    "hot-items": HotItems,
    "quality": QualityMonitor,
    "visits": LiveVisits,
    "carts": CartFollowUp,
}

MODEL_JOBS = {
    "purchases": modelling.predict_purchases,
    "lapses": modelling.predict_lapses,
    "carts": modelling.predict_cart_outcomes,
    "segments": modelling.learn_segments,
    "recommendations": modelling.recommend_items,
    "alternatives": modelling.find_alternatives,
    "forecast": modelling.forecast_traffic,
    "anomalies": modelling.find_anomalies,
}

_ARGUMENT_CHOICES = {"job": STREAM_JOBS, "model": MODEL_JOBS, "name": all_queries()}
_WINDOW_OPTIONS = ("--first-date", "--last-date")
_COUNT_OPTIONS = tuple(f"--{field.name.replace('_', '-')}" for field in fields(Anchors))
_EXPECTED_COUNT_OPTIONS = ("--anchors", *_COUNT_OPTIONS)
_ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "a text file, a folder of text files or a raw zone",
    },
    "--feed": {"required": True, "help": "Parquet rows of the feed"},
    "--log": {"required": True, "help": "Parquet rows of the typed log"},
    "--detail": {
        "required": True,
        "help": "the detail table, or a warehouse for its published one",
    },
    "--warehouse": {
        "required": True,
        "help": "the output of nightly, warehouse or recover",
    },
    "--output": {"required": True, "help": "where the job keeps its results"},
    "--first-date": {
        "type": date.fromisoformat,
        "default": DEFAULT_WINDOW.first_date,
        "help": "of the window",
    },
    "--last-date": {
        "type": date.fromisoformat,
        "default": DEFAULT_WINDOW.last_date,
        "help": "of the window",
    },
    **{
        option: {"type": int, "help": "the expected count; unchecked if left out"}
        for option in _COUNT_OPTIONS
    },
    "--anchors": {"help": "a JSON file of expected counts, as written by recover"},
    "--database": {
        "help": "declare the published tables in this database of the catalog"
    },
    "--raw": {"required": True, "help": "the raw layer"},
    "--raw-format": {"choices": ("csv", "parquet"), "default": "csv"},
    "--funnel": {"help": "the stored funnel mart; built from the detail if left out"},
    "--days": {"required": True, "nargs": "+", "metavar": "yyyy-MM-dd"},
    "--sql": {
        "required": True,
        "help": f"a statement over {DETAIL_TABLE}, or over all tables of a warehouse",
    },
    "--file": {
        "required": True,
        "type": Path,
        "help": "SQL statements separated by semicolons",
    },
    "--parameters": {
        "type": json.loads,
        "default": {},
        "help": "values for the :name markers, as a JSON object",
    },
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day to leave alone",
    },
    "--file-rows": {
        "type": int,
        "default": 1_000_000,
        "help": "the most rows in one file",
    },
    "--landing": {"required": True, "help": "the folder in which files arrive"},
    "--interval": {
        "help": "such as '1 minute'; without it the job stops once it has caught up"
    },
    "--max-files": {"type": int, "help": "the most files in one batch"},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--save-to": {"help": "write the whole result as Parquet here"},
    "by": {"choices": ("day", "user")},
    **{
        name: {"choices": choices, "metavar": name, "help": "one of those below"}
        for name, choices in _ARGUMENT_CHOICES.items()
    },
}

_COMMANDS: dict[Command, dict[str, dict]] = {}


def _register_command(
    *arguments: str, required: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given arguments from ``_ARGUMENTS``.

    Arguments in ``required`` must be passed explicitly, so destructive commands never fall back to default dates.
    """

    def register(function: Command) -> Command:
        required_arguments = {
            name: _ARGUMENTS[name] | {"required": True} for name in required
        }
        _COMMANDS[function] = {
            name: _ARGUMENTS[name] for name in arguments
        } | required_arguments
        return function

    return register


def _get_business_window(args: Namespace) -> BusinessWindow:
    return BusinessWindow(args.first_date, args.last_date)


def _load_expected_counts(spark: SparkSession, args: Namespace) -> Anchors:
    overrides = {field.name: getattr(args, field.name) for field in fields(Anchors)}
    stored_counts = (
        read_expected_counts(spark, args.anchors) if args.anchors else Anchors()
    )
    return replace(
        stored_counts,
        **{name: count for name, count in overrides.items() if count is not None},
    )


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(args.feed)


def _get_detail_table(spark: SparkSession, args: Namespace) -> DetailTable:
    parent_warehouse = Warehouse(spark, args.detail)
    return (
        parent_warehouse.detail
        if parent_warehouse.is_published()
        else DetailTable(spark, args.detail)
    )


def _read_detail(spark: SparkSession, args: Namespace) -> DataFrame:
    if not files.exists(spark, args.detail):
        raise FileNotFoundError(args.detail)
    return _get_detail_table(spark, args).read()


def _register_tables(spark: SparkSession, args: Namespace) -> None:
    if args.database:
        Warehouse(spark, args.output).declare(args.database)


@_register_command(
    "--source", "--output", "--database", *_WINDOW_OPTIONS, *_EXPECTED_COUNT_OPTIONS
)
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Land, count, build the warehouse, analyse, validate, and publish the marts if the quality gate passes."""
    run = run_nightly(
        read_lines(spark, args.source),
        args.output,
        _get_business_window(args),
        _load_expected_counts(spark, args),
    )
    log_preview("nightly run", run.summary)
    run.report.enforce()
    _register_tables(spark, args)


@_register_command("--source", "--output")
def land(spark: SparkSession, args: Namespace) -> None:
    """Copy delivered files into a raw zone, replacing earlier copies of the same files."""
    land_lines(read_lines(spark, args.source), args.output)
    log_preview("raw zone", get_zone_stats(spark, args.output))


@_register_command("--source", "--output")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Parse raw lines into a typed table and quarantine the invalid ones."""
    ingest_lines(read_lines(spark, args.source), args.output)


@_register_command("by", "--source", "--output")
def count(spark: SparkSession, args: Namespace) -> None:
    """Count the behaviours in raw lines by day or by user, and write the counts as TSV."""
    export = (
        counts.export_daily_counts if args.by == "day" else counts.export_user_counts
    )
    export(spark, args.source, args.output)


@_register_command("by", "--source", "--output")
def subtotals(spark: SparkSession, args: Namespace) -> None:
    """Aggregate subtotals from other collectors by day or by user."""
    merge_subtotals = (
        counts.merge_daily_subtotals if args.by == "day" else counts.fold_user_subtotals
    )
    merge_subtotals(read_lines(spark, args.source), args.output)


@_register_command("--source", "--output", "--database", *_WINDOW_OPTIONS)
def warehouse(spark: SparkSession, args: Namespace) -> None:
    """Build the detail table and the marts from raw CSV, without running the quality gate."""
    Warehouse(spark, args.output).build(args.source, _get_business_window(args))
    _register_tables(spark, args)


@_register_command("--source", "--output", *_WINDOW_OPTIONS)
def analyse(spark: SparkSession, args: Namespace) -> None:
    """Compute the funnel, RFM segments and daily metrics from raw CSV, and write them as JSON."""
    run_analysis(spark, args.source, args.output, _get_business_window(args))


@_register_command(
    "--raw",
    "--raw-format",
    "--detail",
    "--funnel",
    "--output",
    *_WINDOW_OPTIONS,
    *_EXPECTED_COUNT_OPTIONS,
)
def gate(spark: SparkSession, args: Namespace) -> None:
    """Run the twelve quality checks and write their report."""
    raw_df = (
        read_raw(spark, args.raw)
        if args.raw_format == "csv"
        else spark.read.schema(EVENT_SCHEMA).parquet(args.raw)
    )
    detail_df = _read_detail(spark, args)
    if args.funnel:
        funnel_df = spark.read.parquet(args.funnel)
    else:
        funnel_df = write_table(marts.funnel(detail_df), f"{args.output}/funnel")
    run_gate(
        raw_df,
        detail_df,
        funnel_df,
        _get_business_window(args),
        _load_expected_counts(spark, args),
        f"{args.output}/dq_report.json",
    ).enforce()


@_register_command("--feed", "--detail", "--output", *_WINDOW_OPTIONS)
def parity(spark: SparkSession, args: Namespace) -> None:
    """Check that daily metrics from the feed match those of the detail table."""
    if not check_parity(
        _read_feed(spark, args),
        _read_detail(spark, args),
        _get_business_window(args),
        args.output,
    ).holds:
        raise GateClosed("the detail table differs from its source")


@_register_command("--detail", "--output", "--database", *_WINDOW_OPTIONS)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's three tables."""
    panels = refresh_dashboard(
        _read_detail(spark, args), args.output, _get_business_window(args)
    )
    if args.database:
        register_release(args.database, panels, PANEL_PREFIX)


@_register_command("--warehouse", required=["--database"])
def catalog(spark: SparkSession, args: Namespace) -> None:
    """Register a warehouse's raw table, detail table, marts and dashboard panels in the catalog."""
    Warehouse(spark, args.warehouse).declare(args.database)


@_register_command("--source", "--output", "--database", *_WINDOW_OPTIONS)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Quarantine a failed delivery's bad lines, rebuild from the rest, and publish if the quality gate passes."""
    recovery = recover_delivery(
        read_lines(spark, args.source), args.output, _get_business_window(args)
    )
    log_preview("recovered days", recovery.days.orderBy("dt"))
    recovery.after.enforce()
    _register_tables(spark, args)


@_register_command("--feed", "--output", *_WINDOW_OPTIONS)
def loads(spark: SparkSession, args: Namespace) -> None:
    """Validate new loads, publish those that pass and quarantine the rest."""
    table = GatedDetail(spark, args.output, _get_business_window(args))
    table.take(_read_feed(spark, args))
    log_preview("latest loads", table.reports().orderBy("load_dt", ascending=False))


@_register_command("--feed", "--output", *_WINDOW_OPTIONS)
def category_mart(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored category mart with new loads."""
    update_category_mart(
        _read_feed(spark, args), args.output, _get_business_window(args)
    )


@_register_command("--feed", "--detail", *_WINDOW_OPTIONS)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert feed rows into the detail table."""
    maintenance.merge_loads(
        _get_detail_table(spark, args),
        _read_feed(spark, args),
        _get_business_window(args),
    )


@_register_command("--feed", "--detail", "--days", required=_WINDOW_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the given days of the detail table from the feed."""
    maintenance.backfill_days(
        _get_detail_table(spark, args),
        _read_feed(spark, args),
        args.days,
        _get_business_window(args),
    )


@_register_command("--detail", required=_WINDOW_OPTIONS)
def drop_stale(spark: SparkSession, args: Namespace) -> None:
    """Drop the detail table's partitions outside the window."""
    log_preview(
        "partitions",
        maintenance.drop_stale_days(
            _get_detail_table(spark, args), _get_business_window(args)
        ).orderBy("dt"),
    )


@_register_command("--detail", "--output", required=_WINDOW_OPTIONS)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and repartition the detail table; rows outside the window are quarantined in the output."""
    maintenance.repair(
        _get_detail_table(spark, args), args.output, _get_business_window(args)
    )


@_register_command("--detail", "--before", "--file-rows")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the detail table's partitions before the given date."""
    days = maintenance.compact_before(
        _get_detail_table(spark, args), args.before.isoformat(), args.file_rows
    )
    log.info("compacted days: %s", ", ".join(days) or "none")


@_register_command("--warehouse", "--file", "--parameters", "--output")
def script(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script over all layers of a warehouse, and write each query's result as TSV."""
    tables = Warehouse(spark, args.warehouse).tables()
    run_script(
        spark, tables, args.file.read_text("utf-8"), args.parameters, args.output
    )


@_register_command("--detail", "--sql", "--output", *_WINDOW_OPTIONS)
def export(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over a date range of the detail table and a warehouse's other tables, and write the result as TSV."""
    if (parent_warehouse := Warehouse(spark, args.detail)).is_published():
        parent_warehouse.register()
    maintenance.export_sql(
        _get_detail_table(spark, args),
        args.sql,
        _get_business_window(args),
        args.output,
    )


@_register_command(
    "job", "--landing", "--output", "--interval", "--max-files", *_WINDOW_OPTIONS
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a landing directory."""
    STREAM_JOBS[args.job](
        spark, args.landing, args.output, _get_business_window(args), args.max_files
    ).run(args.interval)


@_register_command("model", "--log", "--output", *_WINDOW_OPTIONS)
def learn(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on the typed event log, save it and write its results."""
    MODEL_JOBS[args.model](
        spark.read.schema(EVENT_SCHEMA).parquet(args.log),
        _get_business_window(args),
        args.output,
    )


@_register_command("name", "--data", "--save-to", *_WINDOW_OPTIONS)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of input tables and show its first rows."""
    with session_settings(
        spark, {WINDOW_CONFIG_KEY: f"{args.first_date}/{args.last_date}"}
    ):
        result = all_queries()[args.name](spark, args.data)
    (write_table(result, args.save_to) if args.save_to else result).show(truncate=False)


def _format_choices_help(arguments: Sequence[str]) -> str:
    """Format a help line for each of a subcommand's jobs or queries, using the first line of its docstring."""
    choices = (
        choice
        for argument in arguments
        for choice in _ARGUMENT_CHOICES.get(argument, {}).items()
    )
    return "\n".join(
        f"  {name}: {runner.__doc__.splitlines()[0]}" for name, runner in choices
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="footfall", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_choices_help(arguments),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument, options in arguments.items():
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"footfall {args.command.__name__}"
    )
    try:
        with temporary_folders(spark):
            args.command(spark, args)
    except (GateClosed, StatementFailed) as error:
        log.error("%s", error)
        return 1
    return 0
