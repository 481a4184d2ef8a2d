"""Hospital-coding performance analytics on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyward import jobs
from tallyward.functions.periods import PeriodError
from tallyward.plans.delivery import load_delivery
from tallyward.plans.histories import expire_histories, write_history_reports
from tallyward.plans.legacy_import import compute_control_totals, import_history
from tallyward.plans.monthly_listings import load_monthly_listings
from tallyward.plans.publishing import publish_history, publish_visit_tables
from tallyward.plans.quarterly import (
    HISTORY_NAMES,
    HistoryConsolidator,
    ReportFailedError,
    run_quarter,
)
from tallyward.plans.query_exports import load_query_exports
from tallyward.plans.workbook_listings import load_workbook_listings
from tallyward.plans.workbook_run import run_from_files
from tallyward.reports.quality.completeness import (
    IncompleteQuarterError,
    missing_files,
    require_complete,
)
from tallyward.reports.quality.duplicates import duplicate_files
from tallyward.reports.visits.billing import coder_feed_severity, read_billing_feeds
from tallyward.session import build_session
from tallyward.sources.extracts import Extracts
from tallyward.sources.printed_tables import (
    UnreadableFileError,
    naming_unreadable_files,
    refuse,
)
from tallyward.sources.typed_csv import CSV_WRITE_OPTIONS
from tallyward.storage.catalog import Catalog
from tallyward.storage.evolution import RenameError, TypeClashError
from tallyward.storage.files import Folder
from tallyward.storage.history import History
from tallyward.storage.plain_table import WORK_DIR, PlainTable
from tallyward.storage.table import StoredTable
from tallyward.streaming import FILE_STREAMS, LIVE_TABLES

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}
_STREAMING_JOBS = LIVE_TABLES | FILE_STREAMS
_MAX_DISPLAY_ROWS = 200
_ARGUMENTS = {
    "qtr": {"help": "the quarter, such as 2018.2, or month, such as 2018.05"},
    "job": {"choices": JOBS, "metavar": "job", "help": "a name from the list command"},
    "history": {
        "choices": HISTORY_NAMES,
        "metavar": "history",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": _STREAMING_JOBS},
    "files": {
        "help": "the folder with the hubs' report files and any new lookup tables"
    },
    "folder": {"help": "a data or output folder"},
    "feeds": {
        "nargs": "+",
        "help": "the billing system's CSV files, or folders of them",
    },
    "csv": {"help": "a CSV file with a heading line, or a folder of such files"},
    "name": {"help": "the history's name, which is its subfolder of the output folder"},
    "renamings": {
        "nargs": "+",
        "metavar": "old=new",
        "help": "a column's stored name and its new one",
    },
    "query": {"help": "a SQL query over the published names"},
    "--period": {
        "default": "qtr",
        "help": "the column that holds the quarter or month",
    },
    "--catalog": {"required": True, "help": "the folder of published tables"},
    "--histories": {
        "help": "also publish the sixteen histories that are stored in this folder"
    },
    "--data": {"required": True, "help": "the folder of extract and lookup tables"},
    "--inbox": {
        "required": True,
        "help": "the folder of raw report files, or of a Parquet subfolder per extract table",
    },
    "--output": {"required": True, "help": "the folder of stored tables"},
    "--store": {"help": "where a job that stores a history or an export puts it"},
    "--qtr": {
        "help": "the one quarter that a job with a history runs; by default it runs all"
    },
    "keep_thru": {"help": "the oldest quarter to keep"},
    "reports": {"help": "the folder for the report tables"},
    "--keep-thru": {
        "help": "the oldest quarter that a history keeps; by default it keeps all"
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the reports that the last attempt finished",
    },
    "--every": {
        "help": "keep running, and look for files at this interval, such as '10 minutes'"
    },
    "--where": {
        "default": "true",
        "help": "keep only the rows that meet this SQL condition",
    },
    "--largest-first": {
        "metavar": "COLUMN",
        "help": "sort the rows by this column, descending",
    },
    "--to": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--format": {"choices": ("csv", "parquet"), "default": "csv"},
}
_INPUT_ERRORS = (
    IncompleteQuarterError,
    PeriodError,
    RenameError,
    TypeClashError,
    UnreadableFileError,
    FileNotFoundError,
)
_OUTPUT_OPTIONS = ("--where", "--largest-first", "--to", "--format")


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    df = df.filter(args.where)
    if args.largest_first:
        df = df.orderBy(args.largest_first, ascending=False)
    if args.to is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        df.write.save(
            args.to, args.format, **(CSV_WRITE_OPTIONS if args.format == "csv" else {})
        )


def _load(args: argparse.Namespace) -> None:
    """Load report files and lookup tables into the data folder."""
    print(
        "loaded",
        ", ".join(load_delivery(build_session(args.master), args.files, args.data)),
    )


def _check(args: argparse.Namespace) -> None:
    """Check that a quarter is complete and show duplicate files. Fail with the hubs and reports of any missing files."""
    extracts = Extracts.in_folder(build_session(args.master), args.data)
    require_complete(missing_files(extracts), args.qtr)
    files_df = duplicate_files(extracts)
    if not (
        duplicates_df := files_df.filter(
            (files_df["qtr"] == args.qtr) & (files_df["n_twins"] > 0)
        )
    ).isEmpty():
        print(
            "these files hold the same lines as others, and may have been saved under the wrong name"
        )
        duplicates_df.orderBy("hub", "report").show(_MAX_DISPLAY_ROWS, truncate=False)
    print(f"quarter {args.qtr} is complete")


def _quarter(args: argparse.Namespace) -> None:
    """Add one complete quarter to the sixteen history tables."""
    counts_df = run_quarter(
        build_session(args.master),
        args.qtr,
        args.keep_thru,
        args.data,
        args.output,
        args.resume,
    )
    counts_df.orderBy("history", "qtr").show(_MAX_DISPLAY_ROWS, truncate=False)


def _run(args: argparse.Namespace) -> None:
    """Add one complete quarter to the sixteen history tables directly from a folder of workbooks or CSV files."""
    consolidator = run_from_files(
        build_session(args.master), args.qtr, args.keep_thru, args.files, args.output
    )
    consolidator.stored_counts().orderBy("history", "qtr").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _backfill(args: argparse.Namespace) -> None:
    """Backfill the sixteen history tables with every complete quarter."""
    spark = build_session(args.master)
    consolidator = HistoryConsolidator(
        spark, Extracts.in_folder(spark, args.data), args.output, args.keep_thru
    )
    consolidator.backfill(args.resume)
    consolidator.stored_counts().orderBy("history", "qtr").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _history(args: argparse.Namespace) -> None:
    """Show or export a history table."""
    _show_or_write(
        History(build_session(args.master), f"{args.output}/{args.history}").read(),
        args,
    )


def _import(args: argparse.Namespace) -> None:
    """Import an untyped CSV history and show its inferred schema and control totals."""
    spark = build_session(args.master)
    path = f"{args.output}/{args.name}"
    for column, inferred_type in import_history(
        spark, args.csv, args.period, path
    ).items():
        print(f"{column:32}{inferred_type}")
    compute_control_totals(History(spark, path).read()).orderBy(
        "qtr", "column_name"
    ).show(_MAX_DISPLAY_ROWS, truncate=False)


def _rename(args: argparse.Namespace) -> None:
    """Rename columns of a history table. Renaming a column to an existing name merges the two."""
    column_mapping = {
        old: new
        for old, _, new in (pair.rpartition("=") for pair in args.renamings)
        if old and new
    }
    if len(column_mapping) < len(args.renamings):
        raise RenameError("name each column once, as old=new")
    history = History(build_session(args.master), f"{args.output}/{args.name}")
    history.rename_columns(column_mapping)
    print("the columns are now", ", ".join(history.schema().names))


def _publish(args: argparse.Namespace) -> None:
    """Publish the visit-level tables, and optionally the history tables, to the catalog for SQL queries."""
    spark = build_session(args.master)
    catalog = Catalog(spark, args.catalog)
    quarters = [args.qtr] if args.qtr else []
    publish_visit_tables(
        spark, catalog, Extracts.in_folder(spark, args.data), args.qtr, args.keep_thru
    )
    for name in HISTORY_NAMES if args.histories else ():
        history_df = History(spark, f"{args.histories}/{name}").read(
            lambda qtr: args.qtr in (None, qtr)
        )
        publish_history(catalog, name, history_df, quarters, args.keep_thru)
    print("published", ", ".join(catalog.names()))


def _sql(args: argparse.Namespace) -> None:
    """Run a query over the published tables."""
    spark = build_session(args.master)
    Catalog(spark, args.catalog).register_all()
    _show_or_write(spark.sql(args.query), args)


def _expire(args: argparse.Namespace) -> None:
    """Expire quarters older than the retention cutoff from the sixteen history tables."""
    expire_histories(build_session(args.master), args.output, args.keep_thru)


def _trends(args: argparse.Namespace) -> None:
    """Write the profile, chart and trend reports using only the history tables."""
    print(
        "wrote",
        ", ".join(
            write_history_reports(build_session(args.master), args.output, args.reports)
        ),
    )


def _monthly(args: argparse.Namespace) -> None:
    """Combine full-period and monthly visit listings into one table of cleaned visits."""
    visits_df = load_monthly_listings(
        build_session(args.master), args.files, f"{args.output}/visits"
    )
    visits_df.groupBy("qtr", "hub").count().orderBy("qtr", "hub").show(
        _MAX_DISPLAY_ROWS
    )


def _workbooks(args: argparse.Namespace) -> None:
    """Load visit listings from Excel workbooks into one table and report any unreadable files."""
    lines_df, unreadable_files = load_workbook_listings(
        build_session(args.master), args.files, f"{args.output}/workbook_lines"
    )
    lines_df.groupBy("qtr", "hub").count().orderBy("qtr", "hub").show(_MAX_DISPLAY_ROWS)
    refuse(unreadable_files, "left out; the other workbooks are loaded")


def _queries(args: argparse.Namespace) -> None:
    """Load raw, untrimmed physician-query exports into one table, excluding patient details."""
    queries_df = load_query_exports(
        build_session(args.master), args.files, f"{args.output}/physician_queries"
    )
    queries_df.groupBy("qtr", "hub", "heading_row").count().orderBy("qtr", "hub").show(
        _MAX_DISPLAY_ROWS
    )


def _unused(args: argparse.Namespace) -> None:
    """List orphaned folders from expired, overwritten or incomplete writes that no table references."""
    spark = build_session(args.master)
    root = Folder(spark, args.folder)
    for versions_dir in root.glob("*/_versions") + root.glob("*/*/_versions"):
        table = StoredTable(spark, root / versions_dir.removesuffix("/_versions"))
        for folder in table.unused_folders():
            print(table.folder / folder)
    for work_dir in root.glob(f"{WORK_DIR}/*"):
        for folder in PlainTable(
            spark, root / work_dir.partition("/")[2]
        ).unused_folders():
            print(folder)


def _list(args: argparse.Namespace) -> None:
    """List the jobs available to the report command."""
    for name, job in JOBS.items():
        print(f"{name:32}{job.__doc__}")


def _report(args: argparse.Namespace) -> None:
    """Run one job over the data folder."""
    job = JOBS[args.job]
    supported_params = set(inspect.signature(job).parameters)
    supported_params |= {"qtr", "keep_thru"} if "run" in supported_params else set()
    cli_options = {
        "output_dir": args.store,
        "qtr": args.qtr,
        "keep_thru": args.keep_thru,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := sorted(options.keys() - supported_params):
        sys.exit(f"{args.job} takes no {' and no '.join(unsupported)}")
    if "output_dir" in supported_params and not args.store:
        print(
            f"what {args.job} stores is discarded at the end; name a folder with --store to keep it",
            file=sys.stderr,
        )
    _show_or_write(job(build_session(args.master), args.data, **options), args)


def _billing(args: argparse.Namespace) -> None:
    """Report severity and length of stay per coder and DRG from the billing feeds."""
    spark = build_session(args.master)
    _show_or_write(
        coder_feed_severity(
            Extracts.in_folder(spark, args.data), read_billing_feeds(spark, args.feeds)
        ),
        args,
    )


def _follow(args: argparse.Namespace) -> None:
    """Update a streaming table from its inbox folder, once or at a fixed trigger interval."""
    retention = {"keep_thru": args.keep_thru} if args.keep_thru else {}
    if retention and args.table not in ("precision_history", "quarter_files"):
        sys.exit(
            f"{args.table} keeps all quarters; --keep-thru applies to precision_history and quarter_files"
        )
    table = _STREAMING_JOBS[args.table](
        build_session(args.master),
        args.inbox,
        f"{args.output}/{args.table}",
        **retention,
    )
    if args.every:
        table.start(processingTime=args.every).awaitTermination()
    else:
        table.catch_up()
        _show_or_write(table.read(), args)


_COMMANDS: dict[Callable[[argparse.Namespace], None], tuple[str, ...]] = {
    _load: ("files", "--data"),
    _check: ("qtr", "--data"),
    _quarter: ("qtr", "--data", "--output", "--keep-thru", "--resume"),
    _run: ("qtr", "files", "--output", "--keep-thru"),
    _backfill: ("--data", "--output", "--keep-thru", "--resume"),
    _history: ("history", "--output", *_OUTPUT_OPTIONS),
    _import: ("csv", "name", "--output", "--period"),
    _rename: ("name", "renamings", "--output"),
    _publish: ("--data", "--catalog", "--histories", "--qtr", "--keep-thru"),
    _sql: ("query", "--catalog", *_OUTPUT_OPTIONS),
    _expire: ("keep_thru", "--output"),
    _trends: ("reports", "--output"),
    _monthly: ("files", "--output"),
    _workbooks: ("files", "--output"),
    _queries: ("files", "--output"),
    _unused: ("folder",),
    _list: (),
    _report: ("job", "--data", "--store", "--qtr", "--keep-thru", *_OUTPUT_OPTIONS),
    _billing: ("feeds", "--data", *_OUTPUT_OPTIONS),
    _follow: (
        "table",
        "--inbox",
        "--output",
        "--keep-thru",
        "--every",
        *_OUTPUT_OPTIONS,
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On invalid input, print a one-line error and return exit code 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    try:
        with naming_unreadable_files():
            args.run(args)
    except _INPUT_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    except ReportFailedError as error:
        print(
            f"{error}; repeat with --resume once this is fixed: {error.__cause__}",
            file=sys.stderr,
        )
        return 1
    return 0
