"""Load, check and analyse a feed of daily diagnosis files."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.validation import MissingColumnsError
from caseloom.plans.audit import FeedAudit
from caseloom.plans.daily import REJECTED, Attempt, DailyJob, reconcile
from caseloom.plans.erasure import erase_patients
from caseloom.queries import (
    daily,
    epidemiology,
    estimates,
    exchange,
    intake,
    patients,
    predictions,
    quality,
)
from caseloom.session import build_session
from caseloom.sources.documents import DocumentTarget
from caseloom.sources.export import write_daily_csv
from caseloom.sources.feed import Feed
from caseloom.sources.inspection import check_feed, infer_column_types
from caseloom.sources.store import Store
from caseloom.sources.synthetic import generate_diagnoses
from caseloom.streaming.base import AVAILABLE_NOW_TRIGGER
from caseloom.streaming.ingest import FileIngestStream

QUERY_MODULES = (
    intake,
    daily,
    exchange,
    quality,
    patients,
    epidemiology,
    estimates,
    predictions,
)

Command = Callable[[SparkSession, argparse.Namespace], int]


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a file is rejected or missing, or follow-up is needed."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caseloom").setLevel(logging.INFO)
    try:
        return args.command(build_session(args.local), args)
    except (FileNotFoundError, MissingColumnsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    return Feed(spark, args.feed, args.multiline)


def _build_daily_job(spark: SparkSession, args: argparse.Namespace) -> DailyJob:
    mirror = None
    if args.mirror:
        mirror = DocumentTarget(
            args.mirror, args.mirror_format, dict(args.mirror_option)
        )
    return DailyJob(_feed(spark, args), Store(spark, args.output), mirror)


def _report_attempts(job: DailyJob, attempts: list[Attempt]) -> int:
    reconcile(job.store, attempts).orderBy("batch_date").show(len(attempts))
    return int(any(attempt.status == REJECTED for attempt in attempts))


def _daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the next day's file."""
    job = _build_daily_job(spark, args)
    if args.catch_up:
        return _report_attempts(job, job.catch_up(args.start))
    job.run(args.start)
    return 0


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load all delivered days in one run, skipping gaps and rejected files."""
    job = _build_daily_job(spark, args)
    return _report_attempts(job, job.backfill())


def _erase(spark: SparkSession, args: argparse.Namespace) -> int:
    """Erase patients from the stored tables and list superseded folders to delete manually."""
    patient_ids_df = spark.read.text(args.ids).filter("value != ''").toDF("patient_id")
    erased_counts, stale_dirs = erase_patients(
        Store(spark, args.output), patient_ids_df, _feed(spark, args)
    )
    print(
        f"{sum(erased_counts.values())} records of {len(erased_counts)} days have been erased so far"
    )
    if stale_dirs:
        print(
            "remove these superseded folders to complete the erasure:",
            *stale_dirs,
            sep="\n",
        )
    return int(bool(stale_dirs))


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile the stored tables against the current feed files."""
    audit = FeedAudit(Store(spark, args.output), _feed(spark, args))
    mismatches = [finding for finding in audit.findings if finding.is_fault]
    for day, table, stored, missing, surplus in mismatches:
        print(
            f"{table} {day or 'in all'}: {stored} stored, {missing} missing, {surplus} surplus"
        )
    if args.repair:
        audit.repair()
    print(
        f"{len(mismatches)} of {len(audit.findings)} {'were repaired' if args.repair else 'differ'}"
    )
    return int(bool(mismatches) and not args.repair)


def _watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Clean and store daily files as they land."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    for query in FileIngestStream(
        _feed(spark, args), Store(spark, args.output), trigger
    ).start():
        query.awaitTermination()
    return 0


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show each delivered file's columns and malformed lines."""
    feed = _feed(spark, args)
    report_df = infer_column_types(feed) if args.types else check_feed(feed)
    report_df.orderBy(*report_df.columns[:2]).show(args.rows, truncate=False)
    return 0


def _generate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write a mock feed."""
    records_df = generate_diagnoses(
        spark, args.start, args.days, args.per_day, args.seed
    )
    print(f"wrote {len(write_daily_csv(records_df, args.feed))} daily files")
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query over a folder of tables."""
    result_df = get_named_queries()[args.name](spark, args.tables)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows)
    return 0


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseloom", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    feed, output, mirror, display = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    feed.add_argument("--feed", required=True, help="the folder of daily CSV files")
    feed.add_argument(
        "--multiline", action="store_true", help="cells may hold line breaks"
    )
    output.add_argument("--output", required=True, help="the folder of stored tables")
    mirror.add_argument(
        "--mirror", metavar="LOCATION", help="also publish documents here"
    )
    mirror.add_argument(
        "--mirror-format", default="json", help="json, or a connector: mongodb"
    )
    mirror.add_argument(
        "--mirror-option",
        type=_key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    display.add_argument("--rows", type=int, default=50, help="how many rows to show")

    subparser = add_command("daily", _daily, feed, output, mirror)
    subparser.add_argument(
        "--start", type=date.fromisoformat, required=True, help="the first day"
    )
    subparser.add_argument(
        "--catch-up", action="store_true", help="go on while there are files"
    )

    add_command("backfill", _backfill, feed, output, mirror)

    subparser = add_command("erase", _erase, feed, output)
    subparser.add_argument(
        "--ids", required=True, help="a text file with one patient id a line"
    )

    subparser = add_command("audit", _audit, feed, output)
    subparser.add_argument(
        "--repair", action="store_true", help="store again whatever differs"
    )

    subparser = add_command("watch", _watch, feed, output)
    subparser.add_argument(
        "--every", metavar="INTERVAL", help="keep looking, e.g. '1 minute'"
    )

    subparser = add_command("check", _check, feed, display)
    subparser.add_argument(
        "--types", action="store_true", help="show the columns' types instead"
    )

    subparser = add_command("generate", _generate)
    subparser.add_argument("--feed", required=True, help="the folder to write to")
    subparser.add_argument(
        "--start", type=date.fromisoformat, required=True, help="the first day"
    )
    subparser.add_argument("--days", type=int, default=5)
    subparser.add_argument("--per-day", type=int, default=100)
    subparser.add_argument("--seed", type=int, default=0)

    subparser = add_command("query", _query, display)
    subparser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    subparser.add_argument(
        "--tables", required=True, help="the folder of Parquet tables"
    )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet"
    )

    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
