"""Tests for the close and its published outputs, using a hand-calculated example."""

import csv
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import ledger_line, scope_row, snapshot_row, write_tables
from tests.support import assert_same_rows, read_folder_contents, sorted_tuples
from tieout import (
    Books,
    MissingColumnsError,
    MissingMonthsError,
    Mode,
    OutOfBalanceError,
    Settings,
    run_close,
)
from tieout.plans.close import run_close_modes
from tieout.reports.differences import verify_reconciliation
from tieout.storage.outputs import OutputFolder

FIRST_QUARTER = Settings(last_month=3)
FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)

EXAMPLE_TABLES = {
    "package_lines": [
        snapshot_row(1, "3001", "R100", "F99", None, -100),
        snapshot_row(1, "3001", "R100", "F99", "3002", -30),
        snapshot_row(2, "3001", "R100", "F99", None, -250),
        snapshot_row(2, "3001", "R100", "F99", "3002", -80),
        snapshot_row(2, "3001", "R100", "F99", "S9999", -999),
        snapshot_row(2, "3002", "A100", "F20", None, 40),
        snapshot_row(2, "3002", "A100", "F99", None, 40),
        snapshot_row(3, "3001", "R100", "F99", None, -300),
        snapshot_row(3, "3002", "A100", "F20", None, 40),
        snapshot_row(3, "3003", "P200", "F20", "3001", -10),
        snapshot_row(3, "3001", "P8800000", "F10", None, -7),
        snapshot_row(3, "4001", "A100", "F20", None, 5),
    ],
    "scope_rows": [
        *(scope_row(month, "3001") for month in (1, 2, 3)),
        *(scope_row(month, "3002") for month in (1, 2)),
        scope_row(3, "3002", "GRP-S"),
    ],
    "ledger_lines": [
        ledger_line(
            "3001", "600", None, "2020/02/01", "170.00", line_text=' a "b",\r\nc\\ '
        ),
        ledger_line("3001", "600", "3002.0", "2020/02/15", "80.00"),
        ledger_line("3001", "999", None, "05/03/2020", "1,000.50"),
        ledger_line("3001", "600", None, "2020/04/02", "9.00"),
        ledger_line("3001", "600", None, "31/02/2020", "1.00"),
    ],
    "account_map": [{"sap_local": "600", "sap_cons": "R100"}],
}
EXPECTED_PACKAGE = [
    (FEBRUARY, "3001", "R100", "F10", "3002", "N", 80),
    (FEBRUARY, "3001", "R100", "F10", "S9999", "N", 170),
    (FEBRUARY, "3002", "A100", "F20", "S9999", "N", 40),
    (MARCH, "3001", "R100", "F10", "3002", "N", -80),
    (MARCH, "3001", "R100", "F10", "S9999", "N", 130),
    (MARCH, "3002", "A100", "F20", "S9999", "N", -40),
    (MARCH, "3002", "A100", "F20", "S9999", "S", 40),
    (MARCH, "3003", "P200", "F20", "3001", "OTHER", 10),
    (MARCH, "3003", "P200", "F20", "S9999", "OTHER", -10),
]
PACKAGE_COLUMN_ORDER = ("pe", "ru", "ac", "fl", "t1", "scope_code", "p_amount")


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    return Books.open(
        spark,
        write_tables(tmp_path_factory.mktemp("worked"), **EXAMPLE_TABLES),
        FIRST_QUARTER,
    )


def totals_by_source(reconciliation_df):
    return sorted_tuples(
        reconciliation_df.groupBy("row_source").agg(F.count("*"), F.sum("p_amount"))
    )


def test_monthly_package(books):
    assert (
        sorted_tuples(books.monthly_package, *PACKAGE_COLUMN_ORDER) == EXPECTED_PACKAGE
    )


def test_daily_reconciliation_keeps_zeros_and_does_not_offset_unmapped_lines(books):
    assert totals_by_source(books.reconciliation) == [
        ("Differences", 10, 90),
        ("SAP", 3, Decimal("1250.50")),
    ]


def test_monthly_reconciliation_nets_postings_across_days(books):
    monthly_books = books.replacing(Settings(last_month=3, grain="month"))
    assert totals_by_source(monthly_books.reconciliation)[0] == ("Differences", 9, 90)
    assert sorted_tuples(
        monthly_books.difference_rows.filter("ac = 'R100' AND month(pe) = 2"),
        "p_amount",
    ) == [(0,), (0,)]


@pytest.mark.parametrize(
    ("zeroed", "totals"),
    [
        (None, [(1, 100), (2, 190), (3, 50)]),
        (FEBRUARY, [(1, 100), (2, -100), (3, 340)]),
    ],
)
def test_zeroed_period_is_configurable(books, zeroed, totals):
    package_df = books.replacing(
        Settings(last_month=3, zeroed_period=zeroed)
    ).monthly_package
    assert sorted_tuples(package_df.groupBy(F.month("pe")).sum("p_amount")) == totals


def test_publishes_standard_csv_with_business_headers(spark, books, tmp_path):
    outputs = run_close(spark, books, Mode.FULL, str(tmp_path))

    def read_output_rows(output_name):
        rows = []
        for part_file in (tmp_path / f"{output_name}_2020").glob("*.csv"):
            with part_file.open(newline="", encoding="utf-8") as csv_file:
                rows += csv.DictReader(csv_file)
        return rows

    assert list(read_output_rows("monthly_package")[0]) == [
        "RU",
        "AC",
        "FL",
        "AU",
        "T1",
        "P_AMOUNT",
        "Scope",
        "PE",
    ]
    assert ' a "b",\r\nc\\ ' in [
        row["Text"] for row in read_output_rows("enriched_ledger")
    ]
    assert sorted(
        row["T1 Revised method (Closing)"]
        for row in read_output_rows("enriched_ledger")
    ) == [
        "External",
        "External",
        "Full",
    ]
    assert [len(row) for row in read_output_rows("reconciliation")] == [44] * 13
    assert sorted_tuples(
        outputs["ledger_rejects"], "reason", "bad_value", "gl_account"
    ) == [("bad_date", "31/02/2020", "600")]
    assert_same_rows(outputs["reconciliation"], books.reconciliation)


def test_rerun_replaces_only_its_own_outputs_and_archives_previous_version(
    spark, books, tmp_path
):
    run_close(spark, books, Mode.FULL, str(tmp_path))
    package_files = read_folder_contents(tmp_path / "monthly_package_2020")
    ledger_files = read_folder_contents(tmp_path / "enriched_ledger_2020")

    rerun_outputs = run_close(
        spark, books.replacing(Settings(last_month=2)), Mode.PACKAGE, str(tmp_path)
    )
    assert (
        sorted_tuples(rerun_outputs["monthly_package"], *PACKAGE_COLUMN_ORDER)
        == EXPECTED_PACKAGE[:3]
    )
    assert read_folder_contents(tmp_path / "enriched_ledger_2020") == ledger_files
    assert [
        read_folder_contents(version)
        for version in (tmp_path / "_superseded").iterdir()
    ] == [package_files]


def test_failed_write_preserves_previous_output(spark, books, tmp_path):
    folder = OutputFolder(spark, str(tmp_path), 2020)
    published_df = folder.publish_csv("monthly_package", books.monthly_package)
    failing_df = books.monthly_package.withColumn(
        "ru", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        folder.publish_csv("monthly_package", failing_df)
    assert (
        sorted_tuples(
            folder.read_csv("monthly_package", published_df.schema),
            *PACKAGE_COLUMN_ORDER,
        )
        == EXPECTED_PACKAGE
    )


def test_unknown_mode_is_noop(spark, books, tmp_path):
    assert run_close(spark, books, 7, str(tmp_path)) == {}
    assert read_folder_contents(tmp_path) == {}


def test_missing_months_are_reported_before_any_write(spark, books, tmp_path):
    without_february = books.replacing(
        Settings(last_month=4),
        package_lines=books.input("package_lines").filter("file_month != 2"),
    )
    with pytest.raises(
        MissingMonthsError,
        match="no package rows for month 2, 4; no scope rows for month 4",
    ):
        run_close(spark, without_february, Mode.FULL, str(tmp_path))
    assert read_folder_contents(tmp_path) == {}


def test_ledger_mode_requires_unit_masters_only_through_latest_posting(spark, books):
    full_year = books.replacing(Settings())
    with pytest.raises(MissingMonthsError) as exc_info:
        run_close(spark, full_year, Mode.LEDGER)
    assert exc_info.value.missing == {"scope": [4]}
    through_march = full_year.replacing(
        ledger_lines=books.input("ledger_lines").filter("row_idx != 3")
    )
    assert run_close(spark, through_march, Mode.LEDGER)["enriched_ledger"].count() == 3


def test_conforms_dataframes_with_numeric_codes_and_missing_optional_columns(books):
    lines_df = (
        books.input("ledger_lines")
        .drop("item_no", "received_at")
        .withColumn("company_code", F.lit(3001))
    )
    lookups = {
        name: books.input(name)
        for name in ("scope_rows", "scope_aliases", "account_map")
    }
    ledger_df = Books.of(
        FIRST_QUARTER, ledger_lines=lines_df, **lookups
    ).enriched_ledger
    assert (
        sorted_tuples(ledger_df, "ru", "item_no", "scope_code")
        == [("3001", "", "N")] * 3
    )
    with pytest.raises(MissingColumnsError, match="ledger_lines lacks gl_account"):
        Books.of(ledger_lines=lines_df.drop("gl_account")).input("ledger_lines")


def test_close_raises_on_missing_column(spark, books, tmp_path):
    books.input("package_lines").drop("d_clientes").write.parquet(
        str(tmp_path / "package_lines.parquet")
    )
    with pytest.raises(MissingColumnsError, match="package_lines lacks d_clientes"):
        run_close(spark, Books.open(spark, str(tmp_path)), Mode.PACKAGE)


def test_verify_reconciliation_reports_unbalanced_scope_and_month(books):
    incomplete_df = books.difference_rows.filter("scope_code != 'S'")
    with pytest.raises(
        OutOfBalanceError, match="scope S is out of balance by -40.0* in 2020-03"
    ):
        verify_reconciliation(
            books.monthly_package, books.scoped_postings, incomplete_df
        )


@pytest.mark.parametrize(
    "wrong", [{"last_month": 0}, {"last_month": 13}, {"grain": "week"}]
)
def test_settings_are_validated(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
