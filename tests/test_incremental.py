"""Tests that incremental steps are resumable, idempotent and order-independent."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import ledger_line, make_table
from tests.support import assert_same_rows, spark_conf, sorted_tuples
from tieout import Books, MissingMonthsError
from tieout.incremental.package import close_months
from tieout.incremental.postings import posting_table, upsert
from tieout.operators.ledger import clean_ledger_lines
from tieout.storage.stored_table import StoredTable


def test_month_close_requires_only_current_and_previous_snapshots(
    spark, awkward_dir, tmp_path
):
    books = Books.open(spark, awkward_dir)
    table = StoredTable(spark, str(tmp_path))
    recent_books = books.replacing(
        **{
            name: books.input(name).filter("file_month IN (6, 7)")
            for name in ("package_lines", "scope_rows")
        }
    )
    close_months(recent_books, table, [7])
    with pytest.raises(
        MissingMonthsError,
        match="no package rows for month 5; no scope rows for month 5",
    ):
        close_months(recent_books, table, [6])
    assert_same_rows(table.read(), books.monthly_package.filter("month(pe) = 7"))


def make_delivery(spark, month_received, *lines):
    metadata = {
        "source_file": f"{month_received}.csv",
        "received_at": datetime(2020, month_received, 9, tzinfo=UTC),
    }
    rows = [
        ledger_line(day=day, document_number=document_number, **metadata)
        for document_number, day in lines
    ]
    return clean_ledger_lines(spark.createDataFrame(make_table("ledger_lines", rows)))


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0, 1)])
def test_upsert_keeps_latest_document_version_regardless_of_order(
    spark, tmp_path, order
):
    batches = [
        make_delivery(
            spark,
            3,
            ("1", "2020/1/5"),
            ("1", "2020/2/5"),
            ("1", "2019/12/5"),
            ("2", "2020/1/5"),
            (None, "2020/1/5"),
        ),
        make_delivery(
            spark, 6, ("1", "2020/5/5"), ("1", "2020/5/5"), (None, "2020/1/5")
        ),
    ]
    table = posting_table(spark, str(tmp_path))
    for batch_idx in order:
        upsert(table, batches[batch_idx])
    expected = [
        ("3.csv", 2),
        ("3.csv", 3),
        ("3.csv", 4),
        ("6.csv", 0),
        ("6.csv", 1),
        ("6.csv", 2),
    ]
    assert sorted_tuples(table.read(), "source_file", "row_idx") == expected


def test_upsert_moves_document_between_months_without_rewriting_target_partition(
    spark, tmp_path
):
    table = posting_table(spark, str(tmp_path))
    upsert(table, make_delivery(spark, 3, ("1", "2020/1/5"), ("2", "2020/2/5")))
    february_files = set(table.read([2]).inputFiles())
    upsert(table, make_delivery(spark, 4, ("1", "2020/2/6")))
    assert february_files < set(table.read([2]).inputFiles())
    assert table.read([1]).isEmpty()


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_detects_replay_using_only_key_columns(spark, tmp_path, threshold):
    first_df = make_delivery(
        spark, 3, ("1", "2020/1/5"), ("2", "2020/1/5"), (None, "2020/1/5")
    )
    second_df = make_delivery(spark, 4, ("1", "2020/1/6"), ("3", "2020/1/6")).union(
        make_delivery(spark, 5, ("3", "2020/1/7"))
    )
    table = posting_table(spark, str(tmp_path))
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        upsert(table, first_df)
        upsert(table, second_df)
        paths_before_replay = set(tmp_path.rglob("*"))
        upsert(
            table,
            first_df.union(second_df).withColumn(
                "line_text", F.raise_error("was read").cast("string")
            ),
        )
    assert set(tmp_path.rglob("*")) == paths_before_replay
    expected = [(None, "3.csv"), ("1", "4.csv"), ("2", "3.csv"), ("3", "5.csv")]
    assert sorted_tuples(table.read(), "document_number", "source_file") == expected
