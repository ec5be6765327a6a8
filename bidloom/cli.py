"""The command line: `python -m bidloom <command>`, or the same through `spark-submit`."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.erasure import erase_accounts, obsolete_folders
from bidloom.jobs.ingest import ingest_folders
from bidloom.jobs.migration import migrate_snapshot_dirs
from bidloom.jobs.nightly import NightlyImport
from bidloom.jobs.report import run_report_job
from bidloom.plans import catalogue
from bidloom.runtime import build_session
from bidloom.sources.drop_folders import list_deliveries, stream_deliveries
from bidloom.sources.files import write_table
from bidloom.sources.history import History
from bidloom.sources.reports import FORMAT_OPTIONS, ReportFolder
from bidloom.sources.tables import StoredHistory
from bidloom.streaming.ingest import IngestStream

_FOLDERS = {
    "drop": "folder that holds a drop folder for each account",
    "history": "folder of the dated history",
    "output": "folder that the report is exported to",
    "trees": "folder that holds a tree of Parquet snapshots for each account",
}


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import the drop folders, analyse each account's newest export and write its report."""
    return run_report_job(
        list_deliveries(spark, args.drop),
        History(spark, args.history),
        ReportFolder(spark, args.output, args.format, args.folder_per_account),
        args.run_date,
        incremental=args.incremental,
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load every dated workbook of the drop folders into the history."""
    return ingest_folders(spark, args.drop, args.history)


def nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the workbooks that earlier runs have not consumed, in the order of their arrival."""
    job = NightlyImport(History(spark, args.history))
    job.catch_up(list_deliveries(spark, args.drop))
    return job.runs()


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load arriving workbooks as a stream."""
    job = IngestStream(spark, args.history)
    job.start(stream_deliveries(spark, args.drop), every=args.every).awaitTermination()
    return job.manifest()


def migrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the daily Parquet snapshots that another tool saved."""
    return migrate_snapshot_dirs(spark, args.trees, args.history)


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the history without its replaced days."""
    history = History(spark, args.history)
    history.compact()
    return history.sizes()


def erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the history without some accounts. Remove what `obsolete` lists afterwards."""
    return erase_accounts(spark, args.history, args.accounts).orderBy("report_date")


def obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the history's folders that are no longer read, one to a line."""
    for folder in obsolete_folders(spark, args.history):
        print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    return catalogue()[args.name](spark, args.data)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="bidloom")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *folders: str, table: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
        if table:
            options.add_argument(
                "--save", help="new Parquet folder for the whole table shown"
            )
        return options

    options = command(report, "drop", "history", "output")
    options.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="date under which a fallback workbook is stored (default: today)",
    )
    options.add_argument(
        "--incremental",
        action="store_true",
        help="take only files that no earlier report took",
    )
    options.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    options.add_argument("--folder-per-account", action="store_true")
    for run in (ingest, nightly):
        command(run, "drop", "history")
    command(migrate, "trees", "history")
    options = command(watch, "drop", "history")
    options.add_argument(
        "--every", help="poll at this interval, e.g. '1 minute', until stopped"
    )
    command(compact, "history")
    command(erase, "history").add_argument(
        "accounts", type=int, nargs="+", metavar="account_id"
    )
    command(obsolete, "history", table=False)

    options = command(query)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of input tables")
    source.add_argument(
        "--history", dest="data", type=StoredHistory, help=_FOLDERS["history"]
    )
    options.add_argument("name", choices=catalogue(), metavar="name")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name:31}{_get_docstring_summary(q)}" for name, q in catalogue().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the beginning of its result."""
    args = build_parser().parse_args(argv)
    result = args.run(build_session(), args)
    if result is None:
        return
    if args.save:
        result = write_table(result, args.save)
    result.show(truncate=40)
