"""Tests that a single-row batch does not rewrite or rescan its entire month. All rows are synthetic."""

from contextlib import contextmanager
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    RECEIVED_AT,
    ledger_line,
    scope_row,
    snapshot_row,
    make_table,
    write_tables,
)
from tests.support import spark_conf
from tieout import Books, Settings
from tieout.incremental import differences, package, postings
from tieout.operators.reconcile import prepare_ledger_side
from tieout.sources.tables import SCHEMAS
from tieout.storage.stored_table import StoredTable
from tieout.streaming.matching import PostingDeduplication, IntercompanyMatching
from tieout.streaming.totals import LedgerReconciliation, MonthlyPackageAggregation

NUM_KEYS = 30_000


def make_line(key, **overrides):
    return (
        ledger_line(
            partner=f"P{key}", document_number=str(key), reference_no="A", row_idx=key
        )
        | overrides
    )


def make_snapshot(key, amount="1"):
    return snapshot_row(2, f"3{key}", "R1", "F99", None, amount)


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Yield one month of data with many keys, using one shuffle partition so the Parquet files have many pages."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("month"),
        ledger_lines=[make_line(key) for key in range(NUM_KEYS)],
        package_lines=[make_snapshot(key) for key in range(NUM_KEYS)],
        scope_rows=[scope_row(2, "3001")],
        account_map=[{"sap_local": "600", "sap_cons": "R1"}],
    )
    with spark_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield Books.open(spark, data_dir, Settings(last_month=2))


@contextmanager
def costing_little(store):
    """Assert limits on the rows the block writes to stored tables and the Parquet rows decoded by each scan."""
    existing_files = set(store.rglob("*.parquet"))
    scanned_row_counts = []
    original_scan = StoredTable._scan

    def instrumented_scan(*args):
        df = original_scan(*args)
        plan = original_scan(*args)._jdf.queryExecution().executedPlan()
        plan.execute().count()
        scanned_row_counts.append(
            plan.collectLeaves().head().metrics().apply("numOutputRows").value()
        )
        return df

    with patch.object(StoredTable, "_scan", instrumented_scan):
        yield
    assert (
        0
        < sum(
            pq.read_metadata(path).num_rows
            for path in set(store.rglob("*.parquet")) - existing_files
        )
        <= 4
    )
    assert max(scanned_row_counts, default=0) <= NUM_KEYS / 7


def test_document_upsert_has_bounded_io(spark, books, tmp_path):
    table = postings.posting_table(spark, str(tmp_path))
    postings.upsert(table, books.postings)
    resent_df = spark.createDataFrame(
        make_table("ledger_lines", [make_line(7, source_file="resent.csv")])
    )
    with costing_little(tmp_path):
        postings.upsert(table, books.replacing(ledger_lines=resent_df).postings)
    assert dict(table.read().groupBy("source_file").count().collect()) == {
        "gl.csv": NUM_KEYS - 1,
        "resent.csv": 1,
    }


def test_late_line_merge_has_bounded_io(spark, books, tmp_path):
    table = differences.differences_table(spark, str(tmp_path))
    table.start_with(books.monthly_differences)
    late_books = books.replacing(
        ledger_lines=spark.createDataFrame(make_table("ledger_lines", [make_line(7)]))
    )
    with costing_little(tmp_path):
        (change,) = differences.merge_batch(
            table, prepare_ledger_side(late_books.scoped_postings, "month"), "late"
        ).collect()
    assert (change.t1, change.old_difference, change.new_difference) == ("P7", -1, -2)


def test_resubmission_merge_has_bounded_io(spark, books, tmp_path):
    snapshots = package.snapshot_table(spark, f"{tmp_path}/a")
    published = package.package_table(spark, f"{tmp_path}/b")
    snapshots.start_with(books.input("package_lines"))
    published.start_with(books.monthly_package)
    correction = make_table(
        "package_resubmissions",
        [make_snapshot(7, "5") | {"submission_id": 1, "submitted_at": RECEIVED_AT}],
    )
    with costing_little(tmp_path):
        (change,) = package.restate(
            books, spark.createDataFrame(correction), snapshots, published
        ).collect()
    assert (change.ru, change.old_amount, change.new_amount) == ("37", -1, -5)
    assert published.read().agg(F.sum("p_amount")).first()[0] == -NUM_KEYS - 4


@pytest.mark.parametrize(
    ("job", "name", "late_row"),
    [
        (MonthlyPackageAggregation, "package_lines", make_snapshot(7)),
        (LedgerReconciliation, "ledger_lines", make_line(7)),
        (PostingDeduplication, "ledger_lines", make_line(7, amount_local="2")),
        (
            IntercompanyMatching,
            "ledger_lines",
            make_line(7, company_code="P7", trading_partner="3001", amount_doc="-1"),
        ),
    ],
)
def test_single_row_micro_batch_has_bounded_io(
    spark, books, tmp_path, job, name, late_row
):
    def write_and_process(table, file_name):
        pq.write_table(table, input_dir / file_name)
        stream_df = spark.readStream.schema(SCHEMAS[name]).parquet(str(input_dir))
        static_inputs = (
            [books] if job in (MonthlyPackageAggregation, LedgerReconciliation) else []
        )
        for query in job(stream_df, str(store_dir), *static_inputs).start(
            availableNow=True
        ):
            query.awaitTermination()

    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    write_and_process(books.input(name).toArrow(), "month.parquet")
    with costing_little(store_dir):
        write_and_process(make_table(name, [late_row]), "late.parquet")
