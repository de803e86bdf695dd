"""Run the close end to end, from source CSV snapshots and workbooks to published outputs."""

from collections.abc import Callable
from functools import cache, cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.plans.books import Books
from tieout.plans.close import Mode, run_close
from tieout.session import run_concurrently
from tieout.settings import FULL_YEAR, Settings
from tieout.sources import readers
from tieout.sources.blocks import PROBLEM_COLUMNS
from tieout.sources.files import read_delivery
from tieout.sources.periods import build_file_inventory
from tieout.sources.staging import StagingArea
from tieout.sources.tables import read_table
from tieout.storage.outputs import OutputFolder
from tieout.storage.scratch import scratch_scope

FILE_PROBLEMS = "file_problems"

_INPUTS = {
    Mode.FULL: ("ledger_lines", "package_lines", "scope_rows", "account_map"),
    Mode.PACKAGE: ("package_lines", "scope_rows"),
    Mode.LEDGER: ("ledger_lines", "scope_rows", "account_map"),
}


class CloseInput(NamedTuple):
    """The accepted rows of one close input, and the file and record problems found while reading it."""

    rows: DataFrame
    problems: DataFrame


class Deliveries:
    """Source files for a close, with one subfolder per division if there are several divisions.

    The inputs are ``package_files``, ``scope_workbooks``, ``ledger_workbooks`` and ``map_files``, plus
    a staging area and the ``scope_aliases`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame | None],
        staging_dir: str | None = None,
    ):
        self._spark = spark
        self._staging_dir = staging_dir
        self._load = load
        self.input = cache(load)

    @classmethod
    def archived(
        cls, spark: SparkSession, data_dir: str, staging_dir: str | None = None
    ) -> "Deliveries":
        """Load files archived in a data folder's Parquet tables, treating ``staged_files`` as already staged."""
        return cls(spark, partial(read_table, spark, data_dir), staging_dir)

    @classmethod
    def in_folders(
        cls,
        spark: SparkSession,
        scope_aliases: DataFrame,
        staging_dir: str | None = None,
        **folders: str
    ) -> "Deliveries":
        """Load files from folders keyed by input name. Only the inputs that the mode reads are required."""
        tables = {"scope_aliases": scope_aliases, "staged_files": None}

        def load(name: str) -> DataFrame | None:
            return (
                tables[name] if name in tables else read_delivery(spark, folders[name])
            )

        return cls(spark, load, staging_dir)

    @cached_property
    def staging(self) -> StagingArea:
        return StagingArea(self._spark, self._staging_dir, self.input("staged_files"))

    def close(
        self, mode: int, settings: Settings = FULL_YEAR, output_dir: str | None = None
    ) -> dict[str, DataFrame]:
        """Decode the files required by the mode, then run the close with ``run_close``.

        Missing, duplicate and unreadable files and rejected records are always published as
        ``file_problems``, so the report is available even if the close fails on a missing month.
        """
        if mode not in _INPUTS:
            return {}
        folder = OutputFolder(self._spark, output_dir, settings.year)
        with scratch_scope():
            # Use a copy so this instance caches no references to scratch data that is cleaned up on exit.
            books, problems = Deliveries(
                self._spark, self._load, self._staging_dir
            ).decode(mode, settings)
            outputs, problem_report = run_concurrently(
                self._spark,
                partial(run_close, self._spark, books, mode, folder.root),
                partial(folder.publish_table, FILE_PROBLEMS, problems),
            )
        return outputs | {FILE_PROBLEMS: problem_report}

    def decode(
        self, mode: int, settings: Settings = FULL_YEAR
    ) -> tuple[Books, DataFrame]:
        """Decode the mode's input files once, and return the resulting ``Books`` and all problems found."""
        input_readers = {
            "package_lines": self._package_lines,
            "scope_rows": self._scope_rows,
            "ledger_lines": self.ledger_lines,
            "account_map": self._account_map,
        }
        names = _INPUTS[mode]
        decoded = dict(
            zip(
                names,
                run_concurrently(
                    self._spark,
                    *(partial(input_readers[name], settings) for name in names)
                ),
            )
        )
        inputs = {name: decoded[name].rows for name in names}
        problems = (
            decoded[name].problems.select(F.lit(name).alias("input"), *PROBLEM_COLUMNS)
            for name in names
        )
        books = Books.of(settings, scope_aliases=self.input("scope_aliases"), **inputs)
        return books, reduce(DataFrame.union, problems)

    def ledger_lines(self, settings: Settings = FULL_YEAR) -> CloseInput:
        """Stage new workbooks, then read all staged files."""
        failed = self.staging.stage_new(self.input("ledger_workbooks")).filter(
            F.isnotnull("error")
        )
        unreadable = failed.select(
            "file_path",
            F.lit("unreadable").alias("problem"),
            F.col("error").alias("detail"),
        )
        decoded = readers.read_staged_ledger(
            self.staging.files(), settings.null_marks
        ).stored()
        problems = decoded.problems.unionByName(unreadable, allowMissingColumns=True)
        return CloseInput(
            decoded.accepted.withColumnRenamed("file_path", "source_file"), problems
        )

    def _package_lines(self, settings: Settings) -> CloseInput:
        files = self.input("package_files")
        decoded = readers.read_packages(
            files, settings.months, settings.null_marks
        ).stored()
        return CloseInput(
            decoded.accepted, _with_month_problems(decoded.problems, files, settings)
        )

    def _scope_rows(self, settings: Settings) -> CloseInput:
        files = self.input("scope_workbooks")
        decoded = readers.read_scopes(
            files, settings.months, settings.null_marks
        ).stored()
        return CloseInput(
            decoded.accepted, _with_month_problems(decoded.problems, files, settings)
        )

    def _account_map(self, settings: Settings) -> CloseInput:
        decoded = readers.read_account_map(
            self.input("map_files"), settings.null_marks
        ).stored()
        return CloseInput(decoded.accepted, decoded.problems)


def _with_month_problems(
    problems: DataFrame, files: DataFrame, settings: Settings
) -> DataFrame:
    """Append problem rows for months in which a folder has a missing or duplicate file."""
    invalid_months = build_file_inventory({"file": files}, settings.months).filter(
        F.col("status") != "ok"
    )
    month_problems = invalid_months.select(
        F.coalesce("file_path", "folder").alias("file_path"),
        F.concat("status", F.lit("_file")).alias("problem"),
        F.format_string("%d files for month %d", "file_count", "file_month").alias(
            "detail"
        ),
    )
    return problems.unionByName(month_problems, allowMissingColumns=True)
