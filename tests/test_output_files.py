"""Tests that published CSV files stay small, since each is read by a single task. All rows are synthetic."""

import csv

import pytest
from pyspark.sql import functions as F

from tests.builders import ledger_line, scope_row, snapshot_row, write_tables
from tieout import Settings
from tieout.cli import jobs
from tieout.storage import outputs

JANUARY = Settings(last_month=1)


def records_per_file(output_dir):
    counts = []
    for path in output_dir.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            counts.append(sum(1 for _ in csv.DictReader(csv_file)))
    return counts


@pytest.fixture
def publish(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on seven postings with a limit of two rows per output file."""
    monkeypatch.setattr(outputs, "ROWS_PER_CSV_FILE", 2, raising=False)
    data_dir = write_tables(
        tmp_path / "tables",
        ledger_lines=[ledger_line(day="2020/01/05", line_text="two\nlines")] * 7,
        package_lines=[snapshot_row(1, "3001", "R1", "F99", None, "1")],
        scope_rows=[scope_row(1, "3001")],
        account_map=[{"sap_local": "600", "sap_cons": "R1"}],
    )
    return lambda name, **kwargs: jobs()[name](
        spark, data_dir, settings=JANUARY, output_dir=str(tmp_path), **kwargs
    )


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    df = spark.range(0, 250_000, 1, 1).withColumn("note", F.lit('a "b",\nc'))
    published_df = outputs.OutputFolder(spark, str(tmp_path)).publish_csv("notes", df)
    assert sorted(records_per_file(tmp_path)) == [50_000, 100_000, 100_000]
    assert published_df.count() == 250_000 and df.exceptAll(published_df).isEmpty()


def test_full_close_limits_rows_per_file(publish, tmp_path):
    assert publish("reconciliation").filter("row_source = 'SAP'").count() == 7
    assert max(records_per_file(tmp_path)) == 2


def test_write_reconciliation_limits_rows_per_file(publish, tmp_path):
    assert publish("write_reconciliation").filter("row_source = 'SAP'").count() == 7
    assert max(records_per_file(tmp_path)) == 2


def test_ledger_mode_limits_rows_per_file(publish, tmp_path):
    assert publish("enriched_ledger").count() == 7
    assert max(records_per_file(tmp_path)) == 2


def test_write_ledger_limits_rows_per_file(publish, tmp_path):
    assert publish("write_ledger").count() == 7
    assert max(records_per_file(tmp_path)) == 2


def test_output_summary_includes_all_part_files(publish, tmp_path):
    summary_df = publish("run_close_modes", runs=[(2, 1), (2, 1)])
    assert [(row.row_count, row.amount) for row in summary_df.collect()] == [
        (7, 7),
        (7, 7),
    ]
    assert max(records_per_file(tmp_path)) == 2
