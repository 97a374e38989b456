"""The command line. Run ``python -m tallychain --help`` for an overview."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallychain.jobs import charts, merges, staging
from tallychain.jobs.archiving import archive_export
from tallychain.jobs.reports import REPORTS, Exports, run_reports
from tallychain.jobs.scam_takings import refresh_scam_takings
from tallychain.jobs.series import load_monthly_series
from tallychain.plans.series import PREVIEW_MONTH_LIMIT
from tallychain.queries import discover_queries
from tallychain.session import create_session
from tallychain.sources.inbox import Inbox
from tallychain.sources.ledger import SCHEMAS, Ledger
from tallychain.sources.saved_series import SERIES
from tallychain.storage.runs import FORMATS, RunFolder, default_run_id
from tallychain.streaming.activity import MonthlyActivity, TopContracts
from tallychain.streaming.block_match import BlockTransactionMatch
from tallychain.streaming.gas_windows import GasPriceWindows
from tallychain.streaming.ingest import TransactionIngest
from tallychain.streaming.scam_alerts import ScamAlerts, TakingsThresholds
from tallychain.streaming.sessions import SenderSessions

Command = Callable[[SparkSession, argparse.Namespace], None]

CHART_JOBS = {
    "monthly-activity": charts.run_monthly_activity,
    "top-contracts": charts.run_top_contracts,
    "top-miners": charts.run_top_miners,
    "gas-trends": charts.run_gas_trends,
    "scam-value": charts.run_scam_value,
}
STAGING_JOBS = {
    "transaction_lines": staging.stage_transactions,
    "block_lines": staging.stage_blocks,
    "contract_lines": staging.stage_contract_catalog,
    "scam_lines": staging.stage_scam_reports,
}
# Each merge with the tables whose deliveries it takes.
MERGE_JOBS = {
    "transactions": (merges.upsert_transactions, ["transaction_lines"]),
    "monthly-totals": (merges.refresh_monthly_totals, ["transaction_lines"]),
    "scam-registry": (merges.merge_scam_registry, ["scam_feed"]),
    "scam-takings": (refresh_scam_takings, ["transaction_lines", "scam_feed"]),
}
# Each stream with the tables that it watches.
STREAM_JOBS = {
    "monthly-activity": (MonthlyActivity, ["transaction_lines"]),
    "ingest": (TransactionIngest, ["transaction_lines"]),
    "top-contracts": (TopContracts, ["transaction_lines", "contract_lines"]),
    "scam-alerts": (ScamAlerts, ["transaction_lines"]),
    "scam-thresholds": (TakingsThresholds, ["transaction_lines"]),
    "gas-windows": (GasPriceWindows, ["transaction_lines"]),
    "block-match": (BlockTransactionMatch, ["transaction_lines", "block_lines"]),
    "sessions": (SenderSessions, ["transaction_lines"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallychain").setLevel(logging.INFO)
    try:
        args.run(
            spark or create_session(f"tallychain {args.command}", dict(args.conf)), args
        )
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"tallychain: {error}", file=sys.stderr)
        return 1
    return 0


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the standard reports from text exports; repeat a run id to resume it."""
    exports = _exports_from_args(args)
    reports = args.only or tuple(REPORTS)
    _show_preview(
        run_reports(
            spark, exports, args.output, args.run_id, reports, args.format, args.strict
        )
    )
    _print_output_path(args)


def _chart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make one theme's reports from text exports, with JSON arrays for charts."""
    _show_preview(
        CHART_JOBS[args.job](
            spark, _exports_from_args(args), args.output, args.run_id, args.strict
        )
    )
    _print_output_path(args)


def _series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview saved arrays of [month, number], or save them whole, typed and in order."""
    saved = load_monthly_series(spark, dict.fromkeys(args.paths, args.series))
    if args.output:
        run = RunFolder(spark, args.output, args.run_id)
        run.write(saved.whole(), f"{args.series}_series", args.format)
        _print_output_path(args)
        return
    months = (
        saved.previews().filter("preview = 'sorted'").orderBy("file_id", "position")
    )
    months.drop("file_id", "preview").show(
        PREVIEW_MONTH_LIMIT * len(args.paths), truncate=False
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a text export to a line table of the archive."""
    lines = archive_export(spark, args.export, args.archive, args.table, args.delivery)
    print(f"delivery {args.delivery} holds {lines.count()} lines")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over the archive, and show the start of its result or save all of it."""
    query = discover_queries()[args.name]
    if args.output is None:
        query(spark, args.archive).show(truncate=False)
        return
    run = RunFolder(spark, args.output, args.run_id)
    if not run.is_finished(args.name, args.format):
        run.write(query(spark, args.archive), args.name, args.format)
    _print_output_path(args)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a line table of the archive as typed rows and a quarantine."""
    staged = STAGING_JOBS[args.table](
        Ledger(spark, args.archive).table(args.table), args.output
    )
    _show_preview(staged.table.read().groupBy("outcome").count())


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the archive's new deliveries into a stored table."""
    ledger = Ledger(spark, args.archive)
    merge, tables = MERGE_JOBS[args.job]
    batches = [
        Inbox(spark, ledger.path(table), SCHEMAS[table]).batches() for table in tables
    ]
    print(f"the table holds {merge(spark, *batches, args.output).count()} rows")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the deliveries that arrive in the archive."""
    ledger = Ledger(spark, args.archive)
    job_class, tables = STREAM_JOBS[args.job]
    fixed_inputs = (
        [ledger.scams] if job_class in (ScamAlerts, TakingsThresholds) else []
    )
    job = job_class(spark, args.output, *fixed_inputs)
    streams = [Inbox(spark, ledger.path(table)).stream() for table in tables]
    job.run(*streams, interval=args.interval)
    job.result().show(truncate=False)


def _exports_from_args(args: argparse.Namespace) -> Exports:
    return Exports(
        **{field.name: getattr(args, field.name) for field in fields(Exports)}
    )


def _show_preview(rows: DataFrame) -> None:
    rows.orderBy(*rows.columns).show(PREVIEW_MONTH_LIMIT, truncate=False)


def _print_output_path(args: argparse.Namespace) -> None:
    print(f"saved under {args.output.rstrip('/')}/{args.run_id}")


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallychain", description="Ledger analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Command, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=options
        )
        added.set_defaults(run=run)
        return added

    exports, archive, output, run_id, file_format = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    for field in fields(Exports):
        exports.add_argument(
            f"--{field.name}", metavar="PATH", help="text file, folder or glob"
        )
    exports.add_argument(
        "--strict", action="store_true", help="stop on an unreadable measure"
    )
    archive.add_argument(
        "--archive", required=True, help="folder of raw Parquet tables"
    )
    output.add_argument("--output", required=True, help="folder for the results")
    run_id.add_argument(
        "--run-id", default=default_run_id(), help="default: the UTC time"
    )
    file_format.add_argument("--format", choices=FORMATS, default="parquet")

    reports = command(_reports, exports, output, run_id, file_format)
    reports.add_argument(
        "--only", nargs="+", choices=REPORTS, help="default: all eight"
    )
    command(_chart, exports, output, run_id).add_argument("job", choices=CHART_JOBS)
    series = command(_series, run_id, file_format)
    series.add_argument("series", choices=SERIES)
    series.add_argument("paths", nargs="+", help="files, folders or globs of any name")
    series.add_argument("--output", help="folder for the whole series")
    archiving = command(_archive, archive)
    archiving.add_argument("table", choices=STAGING_JOBS)
    archiving.add_argument("export", help="text file, folder or glob")
    archiving.add_argument(
        "--delivery", required=True, help="a name such as the delivery's date"
    )
    query = command(_query, archive, run_id, file_format)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--output", help="folder for the result")
    command(_stage, archive, output).add_argument("table", choices=STAGING_JOBS)
    command(_merge, archive, output).add_argument("job", choices=MERGE_JOBS)
    stream = command(_stream, archive, output)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and stop"
    )
    return parser
