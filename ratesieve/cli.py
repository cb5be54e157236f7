"""The command line: run a job or a ready-made query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratesieve.plans import reports
from ratesieve.plans.cleaning import write_repaired_table
from ratesieve.plans.extract_run import ExtractRun
from ratesieve.plans.ingest import load_flat_files, load_new_files
from ratesieve.plans.maintenance import apply_fixes
from ratesieve.plans.staged_cleaning import LAST_STAGE, run_cleaning
from ratesieve.plans.stored_reports import repair_and_report
from ratesieve.policy import CleaningPolicy
from ratesieve.queries import catalog, common
from ratesieve.schema import QUOTE_COLUMNS
from ratesieve.session import build_session
from ratesieve.sources.inputs import read_input, working_table
from ratesieve.sources.table import Table
from ratesieve.streaming import feed, outliers
from ratesieve.streaming.extracts import ExtractImport
from ratesieve.streaming.inputs import read_feed_stream, read_lines_stream

_FEED_JOBS = {
    "clean": feed.CleanFeed,
    "first-quotes": feed.FirstQuotes,
    "latest-rates": feed.LatestRates,
    "monthly-averages": feed.MonthlyAverages,
    "quality": feed.FeedQuality,
}
_HISTORY_JOBS = {"alerts": outliers.OutlierAlerts, "repairs": outliers.NeighborRepairs}

_OPTIONS = {
    "--data": {"required": True, "help": "folder that holds the input"},
    "--output": {"required": True, "help": "folder for the tables and exports"},
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "day of the extract",
    },
    "--currency": {
        "default": "US DOLLAR",
        "help": "currency to repair (default: %(default)s)",
    },
}
_IGNORE_OPTION = {
    "action": "append",
    "default": [],
    "metavar": "PATTERN",
    "help": "files to leave out",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return
    if args.command == "stream" and args.job in _HISTORY_JOBS and not args.history:
        parser.error(f"the job {args.job} needs --history")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ratesieve").setLevel(logging.INFO)
    args.run(build_session(), args).show(truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query, and with --output store its rows as the table result."""
    query = catalog()[args.name]
    spark = spark.newSession()
    for conf_key, value in (
        (common.AS_OF_CONF_KEY, args.as_of),
        (common.CURRENCY, args.currency),
    ):
        if value:
            spark.conf.set(conf_key, str(value))
    if not args.output:
        return query(spark, args.data)
    kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return Table(spark, f"{args.output}/result").replace(
        query(spark, args.data, **kwargs)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load comma-separated files into a working table; its output is the next job's --data."""
    loader = load_new_files if args.new_only else load_flat_files
    return loader(
        spark, args.data, args.output, args.source_id, args.ignore, args.buckets
    )


def _fix(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the change requests in --data to the working table that load stored in --output."""
    fixes = read_input(spark, args.data, "quote_fixes")
    table = working_table(spark, f"{args.output}/rate_quotes")
    return apply_fixes(table, fixes, Table(spark, f"{args.output}/fix_log"))


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the quotes stage by stage, continuing an earlier run in the same output folder."""
    quotes = _read_quotes(spark, args.data)
    return run_cleaning(
        quotes, CleaningPolicy(args.as_of), args.output, args.stop_after
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean all quotes and repair those of one currency."""
    quotes = _read_quotes(spark, args.data)
    return write_repaired_table(
        quotes, CleaningPolicy(args.as_of), args.currency, args.output
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the monthly average rates of one currency."""
    quotes = _read_quotes(spark, args.data)
    return reports.monthly_report(quotes, args.currency, args.as_of, args.output)


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and repair once, and export all monthly and yearly reports from that table."""
    quotes = _read_quotes(spark, args.data)
    return repair_and_report(quotes, args.currency, args.as_of, args.output)


def _extract_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from scraped files to the monthly report, continuing an earlier run if there is one."""
    return ExtractRun(
        spark, args.data, args.output, args.as_of, args.currency, args.ignore
    ).run()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process the files that have arrived in a folder since the last run."""
    if args.job == "import":
        job = ExtractImport(spark, args.output)
        stream = read_lines_stream(spark, args.data)
    elif args.job in _HISTORY_JOBS:
        history = _read_quotes(spark, args.history)
        job = _HISTORY_JOBS[args.job](spark, args.output, history)
        stream = read_feed_stream(spark, args.data)
    else:
        job = _FEED_JOBS[args.job](spark, args.output)
        stream = read_feed_stream(spark, args.data)
    if not args.every:
        return job.catch_up(stream, args.snapshot)
    job.start(stream, processingTime=args.every).awaitTermination()
    return job.result()


def _read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read quotes from a job's output table, falling back to the folder's input data."""
    table = Table(spark, folder)
    if table.exists():
        return table.read().select("id", "source_id", *QUOTE_COLUMNS)
    return read_input(spark, folder, "rate_quotes")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratesieve", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, run: Callable[..., DataFrame], *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    query = add_command("query", _query, "--data")
    query.add_argument(
        "name", choices=catalog(), metavar="NAME", help="a name that list prints"
    )
    query.add_argument("--output", help=_OPTIONS["--output"]["help"])
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="another day than the query's own"
    )
    query.add_argument("--currency", help="another currency than the query's own")

    load = add_command("load", _load, "--data", "--output")
    load.add_argument(
        "--source-id", type=int, default=0, help="for files outside source_id=N/"
    )
    load.add_argument(
        "--buckets", type=int, default=1, help="partitions of the table per year"
    )
    load.add_argument("--ignore", **_IGNORE_OPTION)
    load.add_argument(
        "--new-only", action="store_true", help="append the files not yet loaded"
    )

    add_command("fix", _fix, "--data", "--output")

    clean = add_command("clean", _clean, "--data", "--output", "--as-of")
    clean.add_argument(
        "--stop-after", type=int, default=LAST_STAGE, help="last stage to run"
    )

    add_command("repair", _repair, *_OPTIONS)
    add_command("report", _report, *_OPTIONS)
    add_command("reports", _reports, *_OPTIONS)
    add_command("extract-run", _extract_run, *_OPTIONS).add_argument(
        "--ignore", **_IGNORE_OPTION
    )

    stream = add_command("stream", _stream, "--data", "--output")
    stream.add_argument("job", choices=["import", *_FEED_JOBS, *_HISTORY_JOBS])
    stream.add_argument(
        "--history", help="data folder whose quotes set the outlier fences"
    )
    run_mode = stream.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--every", help="keep running, with a batch at this interval: '1 minute'"
    )
    run_mode.add_argument(
        "--snapshot", action="store_true", help="end by storing one row per key"
    )
    return parser


def _get_docstring_summary(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).splitlines()[0]
