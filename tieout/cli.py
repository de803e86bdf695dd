"""Command-line interface: ``python -m tieout close | close-month | load-ledger | restate | run | jobs``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.analytics import jobs as analytics
from tieout.controls import jobs as controls
from tieout.errors import CloseError
from tieout.incremental import jobs as incremental
from tieout.incremental import master_data
from tieout.incremental.exports import load_export
from tieout.incremental.package import close_months, package_table
from tieout.intercompany import jobs as intercompany
from tieout.layouts import NULL_MARKERS
from tieout.plans import close, from_files, steps
from tieout.plans.books import Books
from tieout.plans.close import (
    ENRICHED_LEDGER,
    LEDGER_REJECTS,
    MONTHLY_PACKAGE,
    Mode,
    run_close,
)
from tieout.plans.deliveries import FILE_PROBLEMS, Deliveries
from tieout.reports import jobs as reports
from tieout.session import session_builder
from tieout.settings import FULL_YEAR, MONTHS, Settings
from tieout.sources.tables import create_alias_table
from tieout.storage.outputs import OutputFolder
from tieout.storage.scratch import scratch_scope
from tieout.streaming import jobs as streaming

_JOB_MODULES = (
    close,
    from_files,
    controls,
    reports,
    intercompany,
    analytics,
    incremental,
    streaming,
    steps,
)
_SETTING_NAMES = (
    "year",
    "last_month",
    "zeroed_period",
    "grain",
    "null_marks",
    "yearly_numbers",
)

# Directory options required by each mode when reading from files.
_FOLDERS_BY_MODE = {
    Mode.FULL: ("package_files", "scope_workbooks", "ledger_workbooks", "map_files"),
    Mode.PACKAGE: ("package_files", "scope_workbooks"),
    Mode.LEDGER: ("scope_workbooks", "ledger_workbooks", "map_files"),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public job functions that accept ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        with scratch_scope():
            options.command(options)
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except CloseError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    return 0


def _close(options: argparse.Namespace) -> None:
    folders = {name: getattr(options, name) for name in _FOLDERS_BY_MODE[options.mode]}
    missing = [
        f"--{name.replace('_', '-')}" for name, path in folders.items() if not path
    ]
    if missing and not options.tables:
        raise argparse.ArgumentError(
            None, f"mode {options.mode} needs --tables, or else {' and '.join(missing)}"
        )

    spark = _get_session()
    settings = _build_settings(options, FULL_YEAR)
    if options.tables:
        published = run_close(
            spark,
            Books.open(spark, options.tables, settings),
            options.mode,
            options.output,
        )
    else:
        deliveries = Deliveries.in_folders(
            spark,
            create_alias_table(spark, dict(options.alias)),
            options.staging,
            **folders,
        )
        published = deliveries.close(options.mode, settings, options.output)
    for output_name, df in published.items():
        print(OutputFolder(spark, options.output, settings.year).path(output_name))
        if output_name in (LEDGER_REJECTS, FILE_PROBLEMS) and (count := df.count()):
            print(f"warning: {count} rows in {output_name}", file=sys.stderr)


def _close_month(options: argparse.Namespace) -> None:
    spark = _get_session()
    books = Books.open(spark, options.tables, _build_settings(options, FULL_YEAR))
    package = package_table(
        spark, f"{options.store}/{MONTHLY_PACKAGE}_{books.settings.year}"
    )
    close_months(books, package, options.months)


def _load_ledger(options: argparse.Namespace) -> None:
    tables = load_export(
        _get_session(), options.folder, options.store, options.null_marks
    )
    if count := tables[FILE_PROBLEMS].count():
        print(f"warning: {count} rows in {FILE_PROBLEMS}", file=sys.stderr)


def _restate(options: argparse.Namespace) -> None:
    spark = _get_session()
    table = master_data.ledger_table(spark, f"{options.store}/{ENRICHED_LEDGER}")
    if not table.exists() and not options.tables:
        raise argparse.ArgumentError(
            None, "the store has no ledger yet; give --tables to start it"
        )
    master_data.initialize_ledger(table, Books.open(spark, options.tables))
    previous_ledger = table.read()
    folder = OutputFolder(spark, options.output)
    master_data.apply_master_data(table, Books.open(spark, options.corrected))
    folder.publish_table(
        "moved_figures", master_data.moved_figures(previous_ledger, table.read())
    )
    print(folder.path("moved_figures"))


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_params = inspect.signature(job).parameters
    dir_options = {
        "output_dir": options.output,
        "store_dir": options.store,
        "staging_dir": options.staging,
    }
    kwargs = {name: value for name, value in dir_options.items() if name in job_params}
    if "settings" in job_params:
        kwargs["settings"] = _build_settings(options, job_params["settings"].default)
    elif any(name in options for name in _SETTING_NAMES):
        raise argparse.ArgumentError(None, f"{options.job} takes no settings")

    spark = _get_session()
    folder = OutputFolder(spark, options.output)
    output_name = f"{options.job}_result"
    folder.publish_table(output_name, job(spark, options.tables, **kwargs))
    print(folder.path(output_name))


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _get_session() -> SparkSession:
    return session_builder().getOrCreate()


def _build_settings(options: argparse.Namespace, defaults: Settings) -> Settings:
    return replace(
        defaults,
        **{name: getattr(options, name) for name in _SETTING_NAMES if name in options},
    )


def _alias(text: str) -> tuple[str, str]:
    name, code = text.rsplit("=", 1)
    return name, code


def _null_marks(text: str) -> tuple[str, ...]:
    return *NULL_MARKERS, *text.split(",")


def _optional_date(text: str) -> date | None:
    return None if text == "none" else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    year_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    year_parser.add_argument("--year", type=int, help="the reporting year")
    year_parser.add_argument(
        "--zeroed-period",
        type=_optional_date,
        metavar="DATE|none",
        help="a month that counts as zero",
    )

    common_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS, parents=[year_parser]
    )
    common_parser.add_argument(
        "--last-month",
        type=int,
        choices=MONTHS,
        metavar="1..12",
        help="the last month to close",
    )
    common_parser.add_argument(
        "--grain", choices=("day", "month"), help="how the reconciliation nets postings"
    )
    common_parser.add_argument(
        "--null-marks",
        type=_null_marks,
        metavar="A,B",
        help="further texts that mean a missing value",
    )
    common_parser.add_argument(
        "--yearly-numbers",
        action="store_true",
        help="document numbers start again every year",
    )
    common_parser.add_argument(
        "--output", required=True, metavar="DIR", help="where the results are published"
    )
    common_parser.add_argument(
        "--staging",
        default=None,
        metavar="DIR",
        help="where workbooks are kept as CSV between runs",
    )

    parser = argparse.ArgumentParser(
        prog="tieout", description="A group's monthly financial close on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    close_parser = subparsers.add_parser(
        "close", parents=[common_parser], help="publish the outputs of a close"
    )
    close_parser.set_defaults(command=_close)
    close_parser.add_argument(
        "--mode",
        type=int,
        choices=(0, 1, 2),
        default=0,
        help="0: everything, 1: package, 2: ledger",
    )
    close_parser.add_argument(
        "--tables",
        metavar="DIR",
        help="a folder of input tables, instead of the files below",
    )
    file_group = close_parser.add_argument_group("delivered files")
    file_group.add_argument(
        "--package-files", metavar="DIR", help="the monthly CSV snapshots"
    )
    file_group.add_argument(
        "--scope-workbooks", metavar="DIR", help="the monthly unit masters"
    )
    file_group.add_argument(
        "--ledger-workbooks", metavar="DIR", help="the ledger exports"
    )
    file_group.add_argument(
        "--map-files",
        metavar="PATH",
        help="the account map's CSV file, or a folder of them",
    )
    file_group.add_argument(
        "--alias",
        type=_alias,
        action="append",
        default=[],
        metavar="SCOPE=CODE",
        help="a scope's alias",
    )

    month_parser = subparsers.add_parser(
        "close-month",
        parents=[year_parser],
        help="close single months into a stored package",
    )
    month_parser.set_defaults(command=_close_month)
    month_parser.add_argument(
        "months", type=int, choices=MONTHS, nargs="+", metavar="MONTH"
    )
    month_parser.add_argument(
        "--tables", required=True, metavar="DIR", help="the folder of input tables"
    )
    month_parser.add_argument(
        "--store", required=True, metavar="DIR", help="where the stored package is kept"
    )

    load_parser = subparsers.add_parser(
        "load-ledger", help="load CSV exports of any size into a stored table"
    )
    load_parser.set_defaults(command=_load_ledger)
    load_parser.add_argument("folder", metavar="DIR", help="the exported files")
    load_parser.add_argument(
        "--store",
        required=True,
        metavar="DIR",
        help="where the lines and the problems are kept",
    )
    load_parser.add_argument(
        "--null-marks",
        type=_null_marks,
        default=NULL_MARKERS,
        metavar="A,B",
        help="further null marks",
    )

    restate_parser = subparsers.add_parser(
        "restate", help="apply corrected master data to a stored enriched ledger"
    )
    restate_parser.set_defaults(command=_restate)
    restate_parser.add_argument(
        "corrected",
        metavar="DIR",
        help="the tables account_map, scope_rows and scope_aliases",
    )
    restate_parser.add_argument(
        "--store", required=True, metavar="DIR", help="where the stored ledger is kept"
    )
    restate_parser.add_argument(
        "--tables", metavar="DIR", help="the input tables from which a new store starts"
    )
    restate_parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="where the moved figures are published",
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser],
        help="run one job and publish its result as Parquet",
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "job", choices=jobs(), metavar="JOB", help="see the jobs command"
    )
    run_parser.add_argument(
        "--tables", required=True, metavar="DIR", help="the folder of input tables"
    )
    run_parser.add_argument(
        "--store",
        metavar="DIR",
        help="where stored tables and checkpoints are kept between runs",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
