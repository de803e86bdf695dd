"""Backfill entry points. Each replays an input table through a streaming job and returns the job's output."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.books import Books
from tieout.settings import FULL_YEAR, Settings
from tieout.sources.tables import read_table
from tieout.storage.scratch import create_scratch_folder
from tieout.streaming.base import StreamingJob, replay_table
from tieout.streaming.ingest import LedgerEnrichment, WorkbookStaging
from tieout.streaming.matching import PostingDeduplication, IntercompanyMatching
from tieout.streaming.totals import (
    DeliveryMonitor,
    LedgerReconciliation,
    MonthlyPackageAggregation,
)


def stream_stage_workbooks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode incoming ledger workbooks that have not been staged yet."""
    staged_files = read_table(spark, data_dir, "staged_files")
    return _backfill(
        spark, data_dir, "ledger_workbooks", store_dir, WorkbookStaging, staged_files
    )


def stream_enriched_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Clean and enrich postings as they arrive, quarantining invalid records."""
    books = Books.open(spark, data_dir, settings)
    return _backfill(
        spark, data_dir, "ledger_lines", store_dir, LedgerEnrichment, books
    )


def stream_monthly_package(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate monthly movements from snapshot rows that may arrive out of order."""
    books = Books.open(spark, data_dir, settings)
    return _backfill(
        spark, data_dir, "package_lines", store_dir, MonthlyPackageAggregation, books
    )


def stream_differences(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the reconciliation differences per key and month as postings arrive."""
    books = Books.open(spark, data_dir, settings)
    return _backfill(
        spark, data_dir, "ledger_lines", store_dir, LedgerReconciliation, books
    )


def stream_distinct_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate postings across redelivered lines and files."""
    return _backfill(spark, data_dir, "ledger_lines", store_dir, PostingDeduplication)


def stream_intercompany_pairs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match intercompany postings to their offsetting lines as each unit's files arrive."""
    return _backfill(spark, data_dir, "ledger_lines", store_dir, IntercompanyMatching)


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track daily delivery metrics: volume, rejected lines and late-arriving lines."""
    return _backfill(spark, data_dir, "ledger_lines", store_dir, DeliveryMonitor)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    store_dir: str | None,
    job: type[StreamingJob],
    *fixed_inputs
) -> DataFrame:
    folder = store_dir or create_scratch_folder(spark, "stream")
    return job(
        replay_table(spark, data_dir, table, folder, job.reads), folder, *fixed_inputs
    ).catch_up()
