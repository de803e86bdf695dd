"""Data quality jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tieout.controls import ledger_checks, master_checks, package_checks, reversals
from tieout.layouts import LINE_ID
from tieout.plans.books import Books
from tieout.plans.close import LEDGER_REJECTS
from tieout.settings import FULL_YEAR, THIRD_QUARTER, Settings
from tieout.sources.tables import read_table
from tieout.storage.outputs import OutputFolder


def control_totals(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Compare each month's unrounded package total with the sum of the published rows."""
    return package_checks.control_totals(
        Books.open(spark, data_dir, settings).movements, settings
    )


def package_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all raw package rows by the filter rule that drops them, if any."""
    return package_checks.filter_funnel(read_table(spark, data_dir, "package_lines"))


def third_party_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported third-party amounts that differ from those computed by the close."""
    return package_checks.check_third_party_amounts(
        read_table(spark, data_dir, "package_lines")
    )


def breakdown_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breakdowns by client, product or another dimension that do not match their total."""
    return package_checks.find_breakdown_mismatches(
        read_table(spark, data_dir, "package_lines")
    )


def flow_rollforward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing balances that do not reconcile with their flows."""
    return package_checks.find_rollforward_mismatches(
        read_table(spark, data_dir, "package_lines")
    )


def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each unit's balance sheet balances and reports the correct net result."""
    return package_checks.check_balance_sheets(
        read_table(spark, data_dir, "package_lines")
    )


def vanished_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys dropped between snapshots, whose balances the close fully reverses."""
    return package_checks.find_dropped_balances(Books.open(spark, data_dir).snapshots)


def ledger_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of every ledger workbook and staged file before a run."""
    workbooks = read_table(spark, data_dir, "ledger_workbooks")
    staged = read_table(spark, data_dir, "staged_files")
    return ledger_checks.check_layouts(workbooks, staged)


def ledger_audit(
    spark: SparkSession, data_dir: str, settings: Settings = THIRD_QUARTER
) -> DataFrame:
    """Track each ledger file's row count through cleaning, account mapping and the cut-off."""
    books = Books.open(spark, data_dir)
    return ledger_checks.stage_counts(
        books.raw_lines, books.input("account_map"), settings.last_month
    )


def ledger_file_codes(
    spark: SparkSession, data_dir: str, settings: Settings = THIRD_QUARTER
) -> DataFrame:
    """List each ledger file's companies and orders, with line counts before and after filtering."""
    return ledger_checks.file_codes(
        Books.open(spark, data_dir).raw_lines, settings.last_month
    )


def posting_months(
    spark: SparkSession, data_dir: str, settings: Settings = THIRD_QUARTER
) -> DataFrame:
    """List the posting months in each ledger file."""
    return ledger_checks.posting_months(Books.open(spark, data_dir).raw_lines, settings)


def ledger_rejects(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine ledger lines with unparseable dates or amounts, and return the rejection reasons."""
    rejects = Books.open(spark, data_dir, settings).ledger_rejects
    quarantined = OutputFolder(spark, output_dir, settings.year).publish_table(
        LEDGER_REJECTS, rejects
    )
    return quarantined.select(
        *LINE_ID, "company_code", "document_number", "reason", "bad_value"
    )


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings that the close would double-count."""
    return ledger_checks.find_duplicate_postings(Books.open(spark, data_dir).postings)


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off test: count the postings entered after their month had closed."""
    return ledger_checks.count_late_postings(Books.open(spark, data_dir).postings)


def document_number_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Completeness check: find gaps in each company's document number sequence."""
    return ledger_checks.find_number_gaps(
        read_table(spark, data_dir, "ledger_lines"), settings.yearly_numbers
    )


def exchange_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose implied exchange rate is an outlier, e.g. due to a misparsed decimal comma."""
    return ledger_checks.find_rate_outliers(Books.open(spark, data_dir).postings)


def reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into reversal chains and report each chain's net effect on the ledger."""
    return reversals.find_reversal_chains(Books.open(spark, data_dir).postings)


def duplicate_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate account and unit lookup keys, and report how much they inflate the outputs."""
    books = Books.open(spark, data_dir)
    return master_checks.find_duplicate_keys(
        books.input("account_map"),
        books.input("scope_rows"),
        books.postings,
        books.snapshots,
    )


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped local accounts, which the reconciliation does not cover."""
    books = Books.open(spark, data_dir)
    return master_checks.find_unmapped_accounts(
        books.postings, books.input("account_map")
    )


def unit_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness check: report missing unit master entries, packages or postings per unit and month."""
    books = Books.open(spark, data_dir)
    return master_checks.unit_month_coverage(
        books.input("package_lines"), books.postings, books.input("scope_rows")
    )
