"""Tests that master data joins use more tasks, not larger ones, as the ledger grows. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import ledger_line, scope_row, snapshot_row, write_tables
from tests.support import spark_conf, sorted_tuples
from tieout import Books, Settings
from tieout.layouts import OUTPUT_HEADERS
from tieout.plans import close
from tieout.storage import sizes

JANUARY = Settings(last_month=1)
NUM_LINES = 600


@pytest.fixture
def tables(spark, tmp_path, monkeypatch, as_if_large):
    """Write a skewed ledger (half from one unit) sized for 20 tasks, and configure two shuffle partitions."""
    units = [str(3001 + i % 2 * i) for i in range(NUM_LINES)]
    data_dir = write_tables(
        tmp_path,
        ledger_lines=[
            ledger_line(day="2020/01/05", line_text="rent") | {"company_code": unit}
            for unit in units
        ],
        package_lines=[snapshot_row(1, "3001", "R1", "F99", None, "1")],
        scope_rows=[scope_row(1, unit) for unit in sorted(set(units))[::2]],
        account_map=[{"sap_local": "600", "sap_cons": "R1"}],
    )
    monkeypatch.setattr(
        sizes,
        "HELD_BYTES_PER_TASK",
        (tmp_path / "ledger_lines.parquet").stat().st_size // 20,
    )
    with spark_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield data_dir


@pytest.fixture
def written_shares(monkeypatch):
    """Record the largest fraction of postings in any one partition when they are first written."""
    shares = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        if not shares and {"line_text", OUTPUT_HEADERS["line_text"]} & set(df.columns):
            shares.append(max_task_share(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return shares


def max_task_share(df):
    rows_per_task = Counter(
        row.task
        for row in df.withColumn("task", F.spark_partition_id()).collect()
        if "rent" in [*row]
    )
    assert rows_per_task.total() == NUM_LINES
    return max(rows_per_task.values()) / NUM_LINES


@pytest.mark.parametrize("step", ["mapped_postings", "scoped_postings"])
def test_each_lookup_join_keeps_partitions_small(spark, tables, step):
    assert max_task_share(getattr(Books.open(spark, tables, JANUARY), step)) < 0.2


def test_full_mode_enrichment_keeps_partitions_small(spark, tables, written_shares):
    summary_df = close.run_close_modes(spark, tables, runs=[(0, 1)])
    assert (1, "enriched_ledger", NUM_LINES, NUM_LINES) in sorted_tuples(summary_df)
    assert written_shares[0] < 0.2
