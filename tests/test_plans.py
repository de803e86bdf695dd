"""Tests for the physical plan properties that the close relies on to scale."""

import re
import subprocess
import sys
from unittest.mock import patch

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from tests.support import physical_plan, spark_conf
from tieout import Books, Mode, Settings, run_close
from tieout.cli import jobs
from tieout.operators import graph
from tieout.sources import delimited, staging, workbooks
from tieout.storage.sizes import repartition_small_table

REPORT_MODULES = (
    "tieout.controls.jobs",
    "tieout.reports.jobs",
    "tieout.intercompany.jobs",
)


@pytest.fixture(scope="module")
def books(spark, small_dir):
    return Books.open(spark, small_dir)


def count_fact_shuffles(df):
    """Count the shuffles between the plan's first scan and its output, excluding lookup-side shuffles."""
    return physical_plan(df).partition("FileScan")[0].count("Exchange hashpartitioning")


def test_monthly_package_uses_one_scan_and_one_shuffle(books):
    assert count_fact_shuffles(books.monthly_package) == 1
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*d_ru", physical_plan(books.monthly_package)
            )
        )
        == 1
    )


def test_plan_size_is_independent_of_month_count(books):
    two_month_books = books.replacing(Settings(last_month=2))
    assert physical_plan(two_month_books.monthly_package).count("\n") == physical_plan(
        books.monthly_package
    ).count("\n")


def test_enrichment_does_not_shuffle_postings(books):
    assert count_fact_shuffles(books.enriched_ledger) == 0


@pytest.mark.parametrize(("threshold", "passes"), [("10m", 1), ("-1", 2)])
def test_full_close_has_no_csv_scan_and_at_most_two_ledger_scans(
    spark, medium_dir, threshold, passes
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.tieout.rowsPerTask": "500",
    }
    with spark_conf(spark, settings), patch.object(
        DataFrameWriter, "__init__", capture_plan
    ):
        run_close(spark, Books.open(spark, medium_dir), Mode.FULL)
    assert "FileScan csv" not in "".join(plans)
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*amount_local", "".join(plans)))
        == passes
    )


def test_reporting_filters_are_pushed_down(books, capsys):
    books.monthly_package.explain("formatted")
    pushed_filters = " ".join(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "IsNull(d_clientes)",
            "IsNull(d_pmu)",
            "StringStartsWith(d_ru,3)",
            "In(file_month",
        )
    )


def test_reconciliation_prunes_free_text_column(books):
    assert "line_text" not in physical_plan(books.monthly_differences)


def test_repartition_is_skipped_for_table_with_many_files(spark, data_root, tmp_path):
    lines = Books.open(spark, str(data_root / "sf0.1")).input("ledger_lines")
    lines.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "split")
    )
    multi_file_df = spark.read.parquet(str(tmp_path / "split"))
    assert repartition_small_table(multi_file_df, "row_idx") is multi_file_df


def test_executor_functions_unpickle_without_tieout_installed(tmp_path):
    executor_funcs = (
        workbooks._read_record_batches,
        staging._convert_workbook,
        delimited._iter_blocks,
        graph._find_local_roots,
    )
    script = "import pickle, sys; sys.modules['tieout'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_funcs),
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    "name", [name for name, job in jobs().items() if job.__module__ in REPORT_MODULES]
)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_dir, name
):
    plan = physical_plan(jobs()[name](spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
