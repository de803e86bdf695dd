"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    file_row,
    make_files_df,
    ledger_line,
    make_ledger_workbook,
    make_table,
)
from tests.support import assert_same_rows, run_sql, sorted_tuples
from tieout import Books
from tieout.definitions import load_definition
from tieout.sources.tables import SCHEMAS, table_path
from tieout.streaming.base import replay_table
from tieout.streaming.ingest import LedgerEnrichment, WorkbookStaging
from tieout.streaming.jobs import stream_distinct_postings
from tieout.streaming.matching import PostingDeduplication, IntercompanyMatching
from tieout.streaming.totals import (
    DeliveryMonitor,
    LedgerReconciliation,
    MonthlyPackageAggregation,
)

# Maps each job class to its input table and the SQL definition of its expected result.
JOBS = {
    LedgerEnrichment: ("ledger_lines", "enriched_postings"),
    MonthlyPackageAggregation: ("package_lines", "monthly_package"),
    LedgerReconciliation: ("ledger_lines", "monthly_differences"),
    PostingDeduplication: ("ledger_lines", "stream_distinct_postings"),
    IntercompanyMatching: ("ledger_lines", "stream_intercompany_pairs"),
    DeliveryMonitor: ("ledger_lines", "stream_delivery_monitor"),
}


class StreamHarness:
    """Writes slices of a table to a streaming source directory and creates a new job instance for each run."""

    def __init__(self, spark, data_dir, folder, job):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.job_type = job
        self.name, self.result = JOBS[job]
        self.rows = pq.read_table(table_path(data_dir, self.name))
        self.delivered = 0
        (folder / "inbox").mkdir()

    def deliver(self, num_rows):
        pq.write_table(
            self.rows.slice(self.delivered, num_rows),
            self.folder / "inbox" / f"{self.delivered}.parquet",
        )
        self.delivered += num_rows

    def job(self):
        stream = self.spark.readStream.schema(SCHEMAS[self.name]).parquet(
            str(self.folder / "inbox")
        )
        needs_books = self.job_type in (
            LedgerEnrichment,
            MonthlyPackageAggregation,
            LedgerReconciliation,
        )
        static_inputs = [Books.open(self.spark, self.data_dir)] if needs_books else []
        return self.job_type(stream, str(self.folder / "store"), *static_inputs)

    def check(self):
        expected = run_sql(
            load_definition(self.result),
            self.data_dir,
            **{self.name: self.rows.slice(0, self.delivered)},
        )
        assert_same_rows(self.job().catch_up(), expected)


def test_unparseable_streamed_lines_are_quarantined(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, awkward_dir, tmp_path, LedgerEnrichment)
    harness.deliver(5000)
    job = harness.job()
    job.catch_up()
    expected = run_sql(load_definition("ledger_rejects"), awkward_dir)
    assert_same_rows(job.rejects().select(*expected.column_names), expected)


def test_workbooks_are_parsed_once_and_invalid_files_are_reported(spark, tmp_path):
    workbook = make_ledger_workbook([ledger_line(), ledger_line()])
    batches = [
        [
            file_row("a.xlsx", workbook),
            file_row("cut off.xlsx", workbook[:50]),
            file_row("staged.xlsx", workbook),
        ],
        [
            file_row("b.xlsx", workbook),
            file_row(
                "no text.xlsx",
                make_ledger_workbook([ledger_line()], without=["line_text"]),
            ),
        ],
    ]
    (tmp_path / "inbox").mkdir()
    for batch_id, files in enumerate(batches):
        pq.write_table(
            make_table("ledger_workbooks", files),
            tmp_path / "inbox" / f"{batch_id}.parquet",
        )
        stream = spark.readStream.schema(SCHEMAS["ledger_workbooks"]).parquet(
            str(tmp_path / "inbox")
        )
        job = WorkbookStaging(
            stream, str(tmp_path / "store"), make_files_df(spark, {"staged.csv": b""})
        )
        job.catch_up()
    assert sorted_tuples(job.result(), "file_path", "row_idx") == [
        ("a.xlsx", 0),
        ("a.xlsx", 1),
        ("b.xlsx", 0),
        ("b.xlsx", 1),
    ]
    assert sorted_tuples(job.problems(), "file_path", "problem") == [
        ("cut off.xlsx", "unreadable"),
        ("no text.xlsx", "missing_columns"),
    ]


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, small_dir, tmp_path
):
    first_result = stream_distinct_postings(spark, small_dir, str(tmp_path))
    assert_same_rows(
        stream_distinct_postings(spark, small_dir, str(tmp_path)), first_result
    )
    assert sorted(
        path.name for path in tmp_path.glob("checkpoints/postings/commits/[0-9]")
    ) == ["0", "1", "2"]


def test_multi_file_table_is_replayed_in_place(spark, small_dir, tmp_path):
    lines = spark.read.parquet(table_path(small_dir, "ledger_lines"))
    lines.repartition(5).write.parquet(table_path(str(tmp_path), "ledger_lines"))
    store = tmp_path / "store"
    daily_totals = DeliveryMonitor(
        replay_table(spark, str(tmp_path), "ledger_lines", str(store)), str(store)
    ).catch_up()
    assert daily_totals.groupBy().sum("line_count").first()[0] == lines.count()
    assert not (store / "landing").exists()
