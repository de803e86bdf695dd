"""Tests that duplicate posting detection scales its partition count with input size. All rows are synthetic."""

from datetime import timedelta

from tests.builders import RECEIVED_AT, ledger_line, write_tables
from tests.support import sorted_tuples
from tieout import Books
from tieout.controls.ledger_checks import find_duplicate_postings
from tieout.storage import sizes


def test_scales_partitions_and_counts_duplicates_across_them(
    spark, tmp_path, monkeypatch, as_if_large
):
    lines = [ledger_line(document_number="1")] * 20 + [ledger_line(document_number="2")]
    lines += [
        ledger_line(
            document_number="1",
            source_file="z.csv",
            received_at=RECEIVED_AT - timedelta(1),
        )
    ] * 7
    postings = Books.open(spark, write_tables(tmp_path, ledger_lines=lines)).postings
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizes,
        "HELD_BYTES_PER_TASK",
        sizes.estimate_source_bytes(postings) // min_partitions,
        raising=False,
    )

    duplicates = find_duplicate_postings(postings)
    assert duplicates.rdd.getNumPartitions() >= min_partitions
    columns = ("document_number", "copies", "file_count", "first_file", "excess_amount")
    assert sorted_tuples(duplicates, *columns) == [("1", 27, 2, "z.csv", 26)]
