"""Jobs that run the incremental steps on a year's tables, starting from an empty store.

Some repeat a step to simulate a retry, so they also serve as smoke tests for a new store or
file system. In production, call the steps directly as data arrives.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.incremental import differences, package, postings
from tieout.layouts import LINE_ID, POSTING_COLUMNS
from tieout.operators.ledger import clean_ledger_lines
from tieout.operators.reconcile import prepare_ledger_side
from tieout.plans.books import Books
from tieout.session import run_concurrently
from tieout.settings import FULL_YEAR, THIRD_QUARTER, Settings
from tieout.storage.scratch import create_scratch_folder


def incremental_month_close(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the package table with the earlier months, close the last two one at a time, and return the table.

    The first attempt at the last month is staged but never committed, and the previous month is closed
    twice. Neither affects the table's contents.
    """
    books = Books.open(spark, data_dir, settings)
    table = package.package_table(
        spark, f"{_store(spark, store_dir)}/monthly_package_{settings.year}"
    )
    if settings.last_month < 3:
        raise ValueError(
            "a stored package and two further months take a last month of 3 or later"
        )
    *earlier_months, previous_month, last_month = settings.months
    package.close_months(books, table, earlier_months)
    package.close_months(books, table, [previous_month])
    package.stage_months(books, table, [last_month])
    package.close_months(books, table, [last_month])
    package.close_months(books, table, [previous_month])
    return table.read()


def merge_resubmissions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the units' corrected snapshots into the snapshot table and return the restated movements."""
    books = Books.open(spark, data_dir, settings)
    store_dir = _store(spark, store_dir)
    stored_snapshots = package.snapshot_table(
        spark, f"{store_dir}/snapshots_{settings.year}"
    )
    stored_package = package.package_table(
        spark, f"{store_dir}/monthly_package_{settings.year}"
    )
    run_concurrently(
        spark,
        lambda: stored_snapshots.start_with(books.input("package_lines")),
        lambda: stored_package.start_with(books.monthly_package),
    )
    return package.restate(
        books, books.input("package_resubmissions"), stored_snapshots, stored_package
    )


def upsert_resent_postings(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (
        datetime(2020, 5, 1, tzinfo=UTC),
        datetime(2020, 10, 1, tzinfo=UTC),
    ),
    replayed: Sequence[int] = (1,),
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert postings in batches split by arrival time, replay selected batches, and return the stored table."""
    lines = Books.open(spark, data_dir).raw_lines
    batches = [
        _filter_by_received_at(lines, start, end)
        for start, end in pairwise([None, *cuts, None])
    ]
    table = postings.posting_table(spark, f"{_store(spark, store_dir)}/postings")
    for batch in (*batches, *(batches[index] for index in replayed)):
        postings.upsert(
            table,
            clean_ledger_lines(batch).select(*LINE_ID, *POSTING_COLUMNS, "received_at"),
        )
    return table.read().drop("received_at")


def refresh_differences(
    spark: SparkSession,
    data_dir: str,
    closed_at: datetime = datetime(2020, 10, 15, tzinfo=UTC),
    settings: Settings = THIRD_QUARTER,
    store_dir: str | None = None,
) -> DataFrame:
    """Store the differences as of ``closed_at``, merge late-arriving lines, and return the changes."""
    books = Books.open(spark, data_dir, settings)
    lines = books.input("ledger_lines")
    table = differences.differences_table(
        spark, f"{_store(spark, store_dir)}/monthly_differences_{settings.year}"
    )
    table.start_with(
        books.replacing(
            ledger_lines=_filter_by_received_at(lines, None, closed_at)
        ).monthly_differences
    )
    late_postings = books.replacing(
        ledger_lines=_filter_by_received_at(lines, closed_at, None)
    ).scoped_postings
    return differences.merge_batch(
        table,
        prepare_ledger_side(late_postings, "month"),
        f"received from {closed_at.isoformat()}",
    )


def _store(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or create_scratch_folder(spark, "store")


def _filter_by_received_at(
    lines: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start is not None:
        lines = lines.filter(F.col("received_at") >= start)
    return lines if end is None else lines.filter(F.col("received_at") < end)
