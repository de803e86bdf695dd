"""Run the financial close in one of three modes, from input tables to published CSV files."""

from collections.abc import Sequence
from dataclasses import replace
from enum import IntEnum
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.layouts import LINE_ID, POSTING_COLUMNS
from tieout.operators import reconcile
from tieout.plans.books import Books
from tieout.session import run_concurrently
from tieout.settings import FULL_YEAR, Settings
from tieout.storage.outputs import OutputFolder
from tieout.storage.scratch import materialize, create_scratch_folder, scratch_scope


class Mode(IntEnum):
    FULL = 0
    PACKAGE = 1
    LEDGER = 2


MONTHLY_PACKAGE = "monthly_package"
ENRICHED_LEDGER = "enriched_ledger"
RECONCILIATION = "reconciliation"
LEDGER_REJECTS = "ledger_rejects"

OUTPUTS = {
    Mode.FULL: (MONTHLY_PACKAGE, ENRICHED_LEDGER, RECONCILIATION),
    Mode.PACKAGE: (MONTHLY_PACKAGE,),
    Mode.LEDGER: (ENRICHED_LEDGER,),
}

_OUTPUT_STATS_TYPE = pa.struct(
    {
        "run_no": pa.int32(),
        "output_name": pa.string(),
        "row_count": pa.int64(),
        "amount": pa.decimal128(38, 6),
    }
)


def run_close(
    spark: SparkSession, books: Books, mode: int, output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Publish the outputs of a mode and return them, read back from their files and keyed by output name.

    Each output fully overwrites its previous version; outputs of other modes are left unchanged. Invalid
    ledger lines are written to the ``ledger_rejects`` table. An unknown mode is a no-op.

    Shared intermediate results are materialized once in typed scratch tables, which are cleaned up on exit.

    Raises:
        MissingMonthsError: A required month has no package or scope rows. Raised before anything is written.
    """
    output_names = OUTPUTS.get(mode, ())
    if MONTHLY_PACKAGE in output_names:
        books.require_package_months()
    elif ENRICHED_LEDGER in output_names:
        books.require_ledger_months()

    folder = OutputFolder(spark, output_dir, books.settings.year)
    # Use a copy so its cached results are discarded along with the scratch tables they reference.
    books = books.replacing()
    with scratch_scope():
        if mode == Mode.PACKAGE:
            return {
                MONTHLY_PACKAGE: folder.publish_csv(
                    MONTHLY_PACKAGE, books.monthly_package
                )
            }
        if mode == Mode.LEDGER:
            return _publish(spark, folder, _build_ledger_outputs(books))
        if mode == Mode.FULL:
            outputs, package = run_concurrently(
                spark,
                partial(_build_ledger_outputs, books),
                lambda: materialize(books.monthly_package, "package"),
            )
            ledger = outputs[ENRICHED_LEDGER]
            reconciled = reconcile.union_ledger_and_differences(
                ledger,
                reconcile.compute_differences(package, ledger, books.settings.grain),
            )
            return _publish(
                spark,
                folder,
                outputs | {MONTHLY_PACKAGE: package, RECONCILIATION: reconciled},
            )
    return {}


def _build_ledger_outputs(books: Books) -> dict[str, DataFrame]:
    rows = materialize(books.ledger_and_rejects, "ledger")
    is_valid = F.isnull("reject.reason")
    return {
        ENRICHED_LEDGER: rows.filter(is_valid).drop("reject"),
        LEDGER_REJECTS: rows.filter(~is_valid).select("reject.*"),
    }


def _publish(
    spark: SparkSession, folder: OutputFolder, outputs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    def publish_output(name: str) -> DataFrame:
        return (folder.publish_table if name == LEDGER_REJECTS else folder.publish_csv)(
            name, outputs[name]
        )

    return dict(
        zip(
            outputs,
            run_concurrently(
                spark, *(partial(publish_output, name) for name in outputs)
            ),
        )
    )


def monthly_package(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert year-to-date snapshots to monthly movements and publish them (mode 1)."""
    return run_close(
        spark, Books.open(spark, data_dir, settings), Mode.PACKAGE, output_dir
    )[MONTHLY_PACKAGE]


def monthly_package_other_year(
    spark: SparkSession, data_dir: str, year: int = 2021, output_dir: str | None = None
) -> DataFrame:
    """Run mode 1 for a year with no zeroed period, so January has its own movements."""
    return monthly_package(spark, data_dir, Settings(year=year), output_dir)


def enriched_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the postings, enrich them with group accounts and master data, and publish them (mode 2)."""
    return run_close(
        spark, Books.open(spark, data_dir, settings), Mode.LEDGER, output_dir
    )[ENRICHED_LEDGER]


def reconciliation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the package, the ledger, and the ledger plus the rows that reconcile it to the package (mode 0)."""
    return run_close(
        spark, Books.open(spark, data_dir, settings), Mode.FULL, output_dir
    )[RECONCILIATION]


def normalize_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots as signed reportable amounts, split into named partners and third parties."""
    return Books.open(spark, data_dir).snapshots


def clean_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Return valid ledger lines with typed columns, and quarantine invalid lines with their reject reason."""
    books = Books.open(spark, data_dir, settings)
    OutputFolder(spark, output_dir, settings.year).publish_table(
        LEDGER_REJECTS, books.ledger_rejects
    )
    return books.postings.select(*LINE_ID, *POSTING_COLUMNS, "entered_on")


def run_close_modes(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[int, int]] = ((1, 6), (2, 9), (0, 3), (7, 12)),
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a close for each ``(mode, last_month)`` pair into one folder, collecting output stats after each run.

    Returns, per run, the row count and total amount of every output published so far, read back from its
    files. The default sequence covers a rerun with fewer months and an unknown (no-op) mode.
    """
    output_dir = output_dir or create_scratch_folder(spark, "outputs")
    folder = OutputFolder(spark, output_dir, settings.year)
    books = Books.open(spark, data_dir, settings)
    schemas, stats = {}, []

    def collect_stats(run_no: int, name: str) -> tuple:
        return (
            run_no,
            name,
            *folder.read_csv(name, schemas[name])
            .agg(F.count("*"), total("p_amount"))
            .first(),
        )

    for run_no, (mode, last_month) in enumerate(runs, start=1):
        outputs = run_close(
            spark,
            books.replacing(replace(settings, last_month=last_month)),
            mode,
            output_dir,
        )
        schemas |= {name: outputs[name].schema for name in OUTPUTS.get(mode, ())}
        stats += run_concurrently(
            spark,
            *(
                partial(collect_stats, run_no, name)
                for name in schemas
                if folder.holds(name)
            ),
        )
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(stats, _OUTPUT_STATS_TYPE))
    )
